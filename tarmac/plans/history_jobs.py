"""Jobs over the flight change feed: history build and merge, live state, feed checks.

Each job takes `(spark, data_dir)`, reads the raw tables it needs from
`data_dir`, and returns a DataFrame.  Jobs that store results write them to
the mart store under the shared checkpoint folder and return what they read
back.  The `*_SQL` constants state the same results in plain SQL over the raw
tables; the test suite runs them in DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType

from tarmac.operators import history as H
from tarmac.sources.schemas import SCHEMAS
from tarmac.sources.store import Store, data_store, ensure_checkpoint_dir
from tarmac.sources.tables import read_table

HISTORY_TABLE = "flight_history"
LIVE_TABLE = "flights_live"

_feed = {f.name: f for f in SCHEMAS["flight_changes"].fields}
HISTORY_SCHEMA = StructType(
    [_feed["flight_id"], _feed["seq"]]
    + [_feed[c] for c in H.SNAPSHOT_COLUMNS]
    + [StructField("valid_from", TimestampNTZType()), StructField("valid_to", TimestampNTZType()),
       StructField("change_reason", StringType()), StructField("changed_by", StringType())]
)
# Stored layout: partitioned by operating date, then by the month a version starts, so a
# flight whose changes span many months has its recent versions apart from its old ones.
HISTORY_PARTITIONS = ["op_date", "change_month"]
STORED_HISTORY_SCHEMA = StructType(HISTORY_SCHEMA.fields + [StructField("change_month", DateType())])
LIVE_SCHEMA = StructType(
    [_feed["flight_id"]] + [_feed[c] for c in H.SNAPSHOT_COLUMNS]
    + [StructField("last_update_ts", TimestampNTZType())]
)

DEFAULT_AS_OF = "2026-04-15 00:00:00"

# Versions of every flight: replays removed, neighbours by (change_ts, seq).
VERSIONS_CTE = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM flight_changes),
v AS (
  SELECT d.*,
         ROW_NUMBER() OVER w AS rn,
         LAG(etd) OVER w AS p_etd, LAG(status_code) OVER w AS p_status, LAG(gate) OVER w AS p_gate,
         LEAD(change_ts) OVER w AS valid_to
  FROM d WINDOW w AS (PARTITION BY flight_id ORDER BY change_ts, seq)
),
h AS (
  SELECT v.*, change_ts AS valid_from,
         CASE WHEN rn = 1 THEN 'INSERT'
              WHEN etd IS DISTINCT FROM p_etd THEN 'ETD_CHANGE'
              WHEN status_code IS DISTINCT FROM p_status THEN 'STATUS_CHANGE'
              WHEN gate IS DISTINCT FROM p_gate THEN 'GATE_CHANGE'
              ELSE 'OTHER_UPDATE' END AS change_reason
  FROM v
)
"""

FLIGHT_HISTORY_SQL = VERSIONS_CTE + """
SELECT flight_id, seq, flight_number, op_date, airline_code, origin, destination, std, sta, etd, eta,
       atd, ata, status_code, gate, stand, terminal_code, valid_from, valid_to, change_reason, changed_by
FROM h
"""

CHANGE_REASON_LABELS_SQL = VERSIONS_CTE + "SELECT flight_id, seq, change_ts, change_reason FROM h"

FLIGHT_LIVE_STATE_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM flight_changes),
r AS (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY flight_id ORDER BY change_ts DESC, seq DESC) AS rk FROM d)
SELECT flight_id, flight_number, op_date, airline_code, origin, destination, std, sta, etd, eta, atd, ata,
       status_code, gate, stand, terminal_code, change_ts AS last_update_ts
FROM r WHERE rk = 1
"""

LIVE_FROM_SCHEDULE_SQL = """
SELECT DISTINCT flight_id, flight_number, coalesce(CAST(std AS DATE), CAST(sta AS DATE)) AS op_date,
       airline_code, origin, destination, std, sta, std AS etd, sta AS eta, atd, ata,
       CASE WHEN atd IS NULL THEN 'SCHED' ELSE 'DEPARTED' END AS status_code,
       CAST(NULL AS VARCHAR) AS gate, stand, terminal_code
FROM flights
"""

LIVE_SEED_IF_ABSENT_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM flight_changes),
r AS (SELECT d.*, ROW_NUMBER() OVER (PARTITION BY flight_id ORDER BY change_ts DESC, seq DESC) AS rk FROM d),
live AS (
  SELECT flight_id, flight_number, op_date, airline_code, origin, destination, std, sta, etd, eta, atd, ata,
         status_code, gate, stand, terminal_code, 'feed' AS source FROM r WHERE rk = 1),
sched AS (""" + LIVE_FROM_SCHEDULE_SQL + """)
SELECT * FROM live
UNION ALL
SELECT sched.*, 'schedule' AS source FROM sched WHERE flight_id NOT IN (SELECT flight_id FROM live)
"""

HISTORY_AS_OF_SQL = VERSIONS_CTE + """
SELECT flight_id, seq, valid_from, valid_to, etd, status_code, gate FROM h
WHERE valid_from <= TIMESTAMP '2026-04-15 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2026-04-15 00:00:00' < valid_to)
"""

CHANGE_FEED_REPLAYS_SQL = """
SELECT seq, min(flight_id) AS flight_id, count(*)::BIGINT AS copies,
       count(DISTINCT flight_changes) = 1 AS identical
FROM flight_changes GROUP BY seq HAVING count(*) > 1
"""

CHANGE_LATENESS_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM flight_changes),
m AS (
  SELECT d.*, max(change_ts) OVER (PARTITION BY flight_id ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM d)
SELECT airline_code, count(*)::BIGINT AS changes,
       count(*) FILTER (WHERE before_max > change_ts)::BIGINT AS late_changes,
       max(CASE WHEN before_max > change_ts THEN date_diff('microsecond', change_ts, before_max) / 6e7 END)
         AS max_lateness_min
FROM m GROUP BY airline_code
"""

HISTORY_INTEGRITY_CHECK_SQL = """
SELECT * FROM (VALUES ('one_open_version', 0::BIGINT, true), ('contiguous', 0::BIGINT, true),
                      ('ordered', 0::BIGINT, true), ('unique_version', 0::BIGINT, true))
  AS t(check_name, violations, ok)
"""

SURROGATE_KEY_ASSIGNMENT_SQL = VERSIONS_CTE + """
SELECT flight_id, seq, ROW_NUMBER() OVER (ORDER BY valid_from, flight_id, seq) AS history_id FROM h
"""


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flight_changes")


def _one_open_version(written: DataFrame) -> None:
    bad = (written.groupBy("flight_id").agg(F.count_if(F.col("valid_to").isNull()).alias("open"))
           .filter(F.col("open") != 1).limit(1).count())
    if bad:
        raise ValueError("history has a flight without exactly one open version; not published")


def _change_month(ts: str) -> Column:
    return F.trunc(F.to_date(ts), "month").alias("change_month")


def _stored_layout(history: DataFrame) -> DataFrame:
    """History rows with their change-month partition, clustered by flight.

    Small partitions share a write task; one that a busy flight makes large is split over several.
    """
    return (history.select(*H.HISTORY_COLUMNS, _change_month("valid_from"))
            .hint("rebalance", *[F.col(c) for c in HISTORY_PARTITIONS])
            .sortWithinPartitions(*HISTORY_PARTITIONS, "flight_id", "valid_from", "seq"))


def read_history(store: Store, name: str = HISTORY_TABLE) -> DataFrame:
    return store.read(name, STORED_HISTORY_SCHEMA).select(*H.HISTORY_COLUMNS)


def _directory_name(name: str) -> str:
    return f"{name}_flight_dates"


def build_history(store: Store, changes: DataFrame, name: str = HISTORY_TABLE) -> None:
    """Build the history from a whole feed and publish it, partitioned by op_date and change month.

    The written files are checked for one open version per flight before the
    new version becomes visible.  A flight directory (flight_id, op_date),
    far smaller than the history, is published next to it for merges.
    """
    store.write(_stored_layout(H.flight_history(changes)), name, partition_by=HISTORY_PARTITIONS,
                verify=_one_open_version)
    directory = store.read(name, STORED_HISTORY_SCHEMA).select("flight_id", "op_date").distinct()
    store.write(directory, _directory_name(name), partition_by=["op_date"])


def merge_history(store: Store, batch: DataFrame, name: str = HISTORY_TABLE) -> None:
    """Fold `batch` into stored history, rewriting only what the batch changes.

    Changes already stored (replays) add nothing, so replaying a batch is a
    no-op.  Keys and times alone tell which changes are new and which stored
    versions they may touch: those of a flight from the version preceding its
    earliest new change.  Only the (op_date, change_month) partitions holding
    these versions or new changes are read whole, merged and published
    together: readers see all of the merge or nothing of it.
    """
    if not store.exists(name):
        build_history(store, batch, name)
        return
    feed = batch.filter(F.col("flight_id").isNotNull())
    touched = feed.select("flight_id").distinct()

    # The op_dates holding any version of a touched flight, looked up in the small flight
    # directory.  There is at most one per operating day, so the list is bounded by the
    # calendar; as a static filter it prunes every other op_date partition from the scan.
    dir_name = _directory_name(name)
    if not store.exists(dir_name):
        store.write(store.read(name, STORED_HISTORY_SCHEMA).select("flight_id", "op_date").distinct(),
                    dir_name, partition_by=["op_date"])
    directory = store.read(dir_name)
    dates = [r[0] for r in directory.join(touched, "flight_id", "left_semi").select("op_date")
             .unionByName(feed.select("op_date")).distinct().collect()]
    # The directory is updated first: if the history write then fails, a retry reads a superset.
    batch_pairs = feed.select("flight_id", "op_date").distinct()
    batch_dates = batch_pairs.select("op_date").distinct()
    store.replace_partitions(
        directory.join(batch_dates, "op_date", "left_semi").unionByName(batch_pairs).distinct(),
        dir_name, ["op_date"])

    in_dates = F.col("op_date").isin([d for d in dates if d is not None])
    if None in dates:
        in_dates = in_dates | F.col("op_date").isNull()
    history = store.read(name, STORED_HISTORY_SCHEMA).filter(in_dates)
    feed = feed.withColumn("change_month", _change_month("change_ts"))

    # One row per flight with new changes: the earliest one, and the partitions of all.
    ensure_checkpoint_dir(store.spark)
    new = (feed.select("flight_id", "seq", "change_ts", *HISTORY_PARTITIONS)
           .join(history.select("flight_id", "seq"), ["flight_id", "seq"], "left_anti")
           .groupBy("flight_id").agg(F.min(F.struct("change_ts", "seq")).alias("_t0"),
                                     F.collect_set(F.struct(*HISTORY_PARTITIONS)).alias("_places"))).checkpoint()
    suffix = (history.select("flight_id", "seq", "valid_from", "valid_to", *HISTORY_PARTITIONS)
              .join(new.select("flight_id", "_t0"), "flight_id")
              .filter((F.struct("valid_from", "seq") >= F.col("_t0")) | F.col("valid_to").isNull()
                      | (F.col("valid_to") >= F.col("_t0.change_ts"))))
    # As many rows as the table has partition folders at most.
    affected = F.broadcast(suffix.select(*HISTORY_PARTITIONS).union(
        new.select(F.explode("_places").alias("_place")).select("_place.*")).distinct().checkpoint())

    def in_affected(rows: DataFrame) -> DataFrame:
        same_partition = [F.col(f"r.{c}").eqNullSafe(F.col(f"a.{c}")) for c in HISTORY_PARTITIONS]
        return rows.alias("r").join(affected.alias("a"), same_partition, "left_semi")

    store.replace_partitions(_stored_layout(H.merged_history(in_affected(history), in_affected(feed))), name,
                             HISTORY_PARTITIONS)


# -- registered jobs -----------------------------------------------------------

def flight_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, check and store the full version history; return the stored table."""
    store = data_store(spark, data_dir)
    build_history(store, _changes(spark, data_dir))
    return read_history(store)


def flight_history_merge(spark: SparkSession, data_dir: str, cut: int | None = None) -> DataFrame:
    """Store history of the feed before `cut` (a seq; default its median), then merge the rest."""
    changes = _changes(spark, data_dir)
    if cut is None:
        cut = changes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    store = data_store(spark, data_dir)
    name = "flight_history_incremental"
    build_history(store, changes.filter(F.col("seq") < cut), name)
    merge_history(store, changes.filter(F.col("seq") >= cut), name)
    return read_history(store, name)


def change_reason_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.change_labels(_changes(spark, data_dir))


def flight_live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.live_state(_changes(spark, data_dir))


def store_live_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and publish the live table; return it read back."""
    store = data_store(spark, data_dir)
    store.write(H.live_state(_changes(spark, data_dir)), LIVE_TABLE)
    return store.read(LIVE_TABLE, LIVE_SCHEMA)


def live_from_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.live_from_schedule(read_table(spark, data_dir, "flights"))


def live_seed_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    live = H.live_state(_changes(spark, data_dir))
    schedule = H.live_from_schedule(read_table(spark, data_dir, "flights"))
    return H.live_seed_if_absent(live, schedule)


def history_as_of(spark: SparkSession, data_dir: str, t: str = DEFAULT_AS_OF) -> DataFrame:
    return H.history_as_of(H.flight_history(_changes(spark, data_dir)), t)


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the history laws on the stored history (built first if absent)."""
    store = data_store(spark, data_dir)
    if not store.exists(HISTORY_TABLE):
        build_history(store, _changes(spark, data_dir))
    return H.history_integrity(read_history(store))


def change_feed_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.change_feed_replays(_changes(spark, data_dir))


def change_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.change_lateness(_changes(spark, data_dir))


def surrogate_key_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense history ids 1..n in (valid_from, flight_id, seq) order."""
    from tarmac.operators.ranking import with_positions

    history = H.flight_history(_changes(spark, data_dir)).select("flight_id", "seq", "valid_from")
    ranked = with_positions(history, ["valid_from", "flight_id", "seq"], "history_id")
    return ranked.select("flight_id", "seq", "history_id")
