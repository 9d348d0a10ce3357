"""Plan shape of the jobs: no Python UDFs, no pair-producing joins, no single-task windows over data."""

import json
import os

import pytest

# Windows allowed without a partition key: they number at most `n` rows of a top-n report.
BOUNDED_GLOBAL_WINDOWS = {"most_changed_flights": 1}
FORBIDDEN = ("CartesianProductExec", "BroadcastNestedLoopJoinExec", "BatchEvalPythonExec", "ArrowEvalPythonExec",
             "FlatMapGroupsInPandasExec", "MapInPandasExec")


def _nodes(df) -> list[dict]:
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    """The hot-flight check reads only the needed columns and pushes its flight filter into the scan."""
    from pyspark.sql import functions as F

    from tarmac.sources.tables import read_table

    changes = read_table(spark, os.path.join(data_root, "sf0.001"), "flight_changes")
    df = changes.filter(F.col("flight_id") == 1000000000000).select("flight_id", "etd")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(flight_id), EqualTo(flight_id,1000000000000)]" in plan
    assert "ReadSchema: struct<flight_id:bigint,etd:timestamp_ntz>" in plan
