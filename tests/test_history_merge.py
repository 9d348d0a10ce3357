"""History merges equal a full rebuild, including a store that predates the flight directory."""

import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tarmac.operators import history as H
from tarmac.plans import history_jobs as HJ
from tarmac.sources.store import Store
from tarmac.sources.tables import read_table
from tests.oracle import rows_of_spark


def test_merge_without_directory_equals_full_build(spark, data_root):
    changes = read_table(spark, os.path.join(data_root, "odd"), "flight_changes")
    cut = changes.agg(F.percentile_approx("seq", 0.7)).first()[0]
    store = Store(spark, tempfile.mkdtemp(prefix="tarmac-merge-"))
    # A history published without its flight directory, as an older store would hold it.
    store.write(HJ._stored_layout(H.flight_history(changes.filter(F.col("seq") < cut))), "h",
                partition_by=HJ.HISTORY_PARTITIONS)
    batch = changes.filter(F.col("seq") >= cut)
    HJ.merge_history(store, batch, "h")
    HJ.merge_history(store, batch, "h")  # replaying the batch changes nothing
    expected = sorted(rows_of_spark(H.flight_history(changes).select(*H.HISTORY_COLUMNS)), key=repr)
    assert sorted(rows_of_spark(HJ.read_history(store, "h")), key=repr) == expected


def test_a_merge_stopped_before_publishing_changes_nothing_and_can_be_repeated(spark, data_root, monkeypatch):
    changes = read_table(spark, os.path.join(data_root, "odd"), "flight_changes")
    cut = changes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    store = Store(spark, tempfile.mkdtemp(prefix="tarmac-merge-"))
    HJ.build_history(store, changes.filter(F.col("seq") < cut), "h")
    before = sorted(rows_of_spark(HJ.read_history(store, "h")), key=repr)
    batch = changes.filter(F.col("seq") >= cut)
    publish = store._publish

    def stop_at_history(name, folders):
        if name == "h":
            raise RuntimeError("stopped after all partitions were written")
        publish(name, folders)

    monkeypatch.setattr(store, "_publish", stop_at_history)
    with pytest.raises(RuntimeError, match="stopped after"):
        HJ.merge_history(store, batch, "h")
    assert sorted(rows_of_spark(HJ.read_history(store, "h")), key=repr) == before
    monkeypatch.setattr(store, "_publish", publish)
    HJ.merge_history(store, batch, "h")
    expected = sorted(rows_of_spark(H.flight_history(changes).select(*H.HISTORY_COLUMNS)), key=repr)
    assert sorted(rows_of_spark(HJ.read_history(store, "h")), key=repr) == expected


def test_merge_moves_whole_rows_twice(spark, data_root, monkeypatch):
    """Once to their flights and once to their partitions; keys and times do for the rest."""
    changes = read_table(spark, os.path.join(data_root, "odd"), "flight_changes")
    cut = changes.agg(F.percentile_approx("seq", 0.5)).first()[0]
    store = Store(spark, tempfile.mkdtemp(prefix="tarmac-merge-"))
    HJ.build_history(store, changes.filter(F.col("seq") < cut), "h")
    replace, plans = store.replace_partitions, []

    def note_plan(df, name, partition_by):
        mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        plans.append(df._jdf.queryExecution().explainString(mode))
        replace(df, name, partition_by)

    monkeypatch.setattr(store, "replace_partitions", note_plan)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as on tables too large to broadcast
    try:
        HJ.merge_history(store, changes.filter(F.col("seq") >= cut), "h")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\]]*changed_by", plans[-1])) == 2


@pytest.mark.parametrize("busy_rows", [0, H.BUSY_ROWS])
def test_merged_history_equals_full_build_in_chunks_and_whole(spark, data_root, busy_rows):
    changes = read_table(spark, os.path.join(data_root, "odd"), "flight_changes")
    early, late = (changes.filter(F.col("seq") % 3 == 0), changes.filter(F.col("seq") % 2 == 0))  # a third overlaps
    merged = H.merged_history(H.flight_history(early), late, busy_rows=busy_rows)
    expected = H.flight_history(early.unionByName(late)).select(*H.HISTORY_COLUMNS)
    assert sorted(rows_of_spark(merged.select(*H.HISTORY_COLUMNS)), key=repr) == sorted(rows_of_spark(expected), key=repr)


def test_integrity_check_counts_every_broken_law(spark):
    """Two flights made up for the test: one with two open versions and a gap, one with a repeated, reversed version."""
    rows = spark.sql("""
        SELECT flight_id, seq, CAST(valid_from AS timestamp_ntz) AS valid_from, CAST(valid_to AS timestamp_ntz) AS valid_to
        FROM VALUES (1L, 1L, '2026-03-01 08:00:00', '2026-03-01 09:00:00'), (1L, 2L, '2026-03-01 10:00:00', NULL),
                    (1L, 3L, '2026-03-01 11:00:00', NULL), (2L, 4L, '2026-03-01 08:00:00', '2026-03-01 07:00:00'),
                    (2L, 4L, '2026-03-01 08:00:00', '2026-03-01 07:00:00'), (3L, 5L, '2026-03-01 08:00:00', NULL)
        AS t(flight_id, seq, valid_from, valid_to)""")
    found = {r["check_name"]: (r["violations"], r["ok"]) for r in H.history_integrity(rows).collect()}
    assert found == {"one_open_version": (2, False), "contiguous": (2, False), "ordered": (2, False),
                     "unique_version": (1, False)}
