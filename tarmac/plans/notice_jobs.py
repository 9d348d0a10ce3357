"""Jobs that apply flight notices to the stored live flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import notices as N
from tarmac.operators.ranking import with_positions
from tarmac.plans.history_jobs import FLIGHT_LIVE_STATE_SQL, LIVE_SCHEMA, LIVE_TABLE, store_live_state
from tarmac.sources.store import Store, data_store
from tarmac.sources.tables import read_table

CHANGES_TABLE = "flight_notice_changes"

FLIGHT_NOTICE_UPDATES_SQL = """
WITH live AS (""" + FLIGHT_LIVE_STATE_SQL + """),
hit AS (
  SELECT l.flight_id, l.etd, l.status_code AS live_status, n.notice_id, n.delay_minutes, n.status_code, n.issued_at, n.issued_by
  FROM live l JOIN flight_notices n USING (flight_number, op_date)),
seen AS (
  SELECT *, etd + to_minutes(coalesce(sum(delay_minutes) OVER w, 0)::BIGINT) AS new_etd,
         count(status_code) OVER w AS labels FROM hit
  WINDOW w AS (PARTITION BY flight_id ORDER BY issued_at, notice_id)),
labelled AS (
  SELECT *, coalesce(max(status_code) OVER (PARTITION BY flight_id, labels), live_status) AS new_status FROM seen),
steps AS (
  SELECT *, lag(new_etd, 1, etd) OVER w AS old_etd, lag(new_status, 1, live_status) OVER w AS old_status FROM labelled
  WINDOW w AS (PARTITION BY flight_id ORDER BY issued_at, notice_id))
SELECT flight_id, notice_id, new_etd AS etd, new_status AS status_code,
       CASE WHEN new_etd IS DISTINCT FROM old_etd THEN 'ETD_CHANGE'
            WHEN new_status IS DISTINCT FROM old_status THEN 'STATUS_CHANGE' ELSE 'OTHER_UPDATE' END AS change_reason,
       issued_at AS change_ts, issued_by AS changed_by
FROM steps
"""


def apply_notices(store: Store, notices: DataFrame, last_seq: int) -> DataFrame:
    """Update the stored live flights and store every change as a full flight record; return the stored changes.

    The records have the columns of the change feed, with seq going on from `last_seq` in the order of the notices, so the
    history merge takes them like any other batch of changes.
    """
    live = store.read(LIVE_TABLE, LIVE_SCHEMA)
    matched = N.matched_notices(live, notices)
    changes = with_positions(N.notice_changes(matched), ["change_ts", "notice_id", "flight_id"], "seq", after=last_seq)
    store.write(changes, CHANGES_TABLE)
    store.write(N.live_after_notices(live, matched), LIVE_TABLE)
    return store.read(CHANGES_TABLE, changes.schema)


def flight_notice_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all notices, in the order they were issued, to the live flights that the change feed gives."""
    store_live_state(spark, data_dir)
    last_seq = read_table(spark, data_dir, "flight_changes").agg(F.max("seq")).first()[0] or 0
    changes = apply_notices(data_store(spark, data_dir), read_table(spark, data_dir, "flight_notices"), last_seq)
    return changes.select("flight_id", "notice_id", "etd", "status_code", "change_reason", "change_ts", "changed_by")
