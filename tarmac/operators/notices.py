"""Delay and status notices applied to the live flights they name.

Notices take effect one after another, each on what the ones before it left.  As delays add up and a status stays until the
next one, the state after every notice is a running sum and a last value over the flight's notices.  They are computed per
flight and stretch of time, and carried over the borders by a small table of totals, so that a flight with a large share of
all notices is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timecols import epoch_hours
from tarmac.sources.schemas import SNAPSHOT_COLUMNS

DEFAULT_CHUNK_HOURS = 24


def _moved(minutes: str) -> Column:
    return F.timestamp_add("MINUTE", F.coalesce(F.col(minutes), F.lit(0)), F.col("etd"))


def matched_notices(live: DataFrame, notices: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """Every notice with each live flight whose number and day it names."""
    n = notices.select("flight_number", "op_date", "notice_id", "delay_minutes", F.col("status_code").alias("new_status"),
                       "issued_at", "issued_by", F.floor(epoch_hours("issued_at") / chunk_hours).alias("_chunk"))
    return live.join(n, ["flight_number", "op_date"])


def _totals(matched: DataFrame) -> DataFrame:
    """Summed delay, last status and last notice per flight and stretch of time."""
    order = F.struct("issued_at", "notice_id")
    return matched.groupBy("flight_id", "_chunk").agg(
        F.sum("delay_minutes").alias("_delay"), F.max("issued_at").alias("_issued"),
        F.max_by("new_status", F.when(F.col("new_status").isNotNull(), order)).alias("_status"))


def notice_changes(matched: DataFrame) -> DataFrame:
    """One full flight record per notice and flight, as it stood after the notice.

    Adds notice_id, change_ts, changed_by and change_reason: what the notice changed against the state just before it.
    """
    earlier = Window.partitionBy("flight_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = _totals(matched).select(
        "flight_id", "_chunk", F.sum("_delay").over(earlier).alias("_delay_before"),
        F.last("_status", ignorenulls=True).over(earlier).alias("_status_before"))
    order = Window.partitionBy("flight_id", "_chunk").orderBy("issued_at", "notice_id")
    so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    steps = (matched.withColumn("_delay_in", F.sum("delay_minutes").over(so_far))
             .withColumn("_status_in", F.last("new_status", ignorenulls=True).over(before))
             .join(carried, ["flight_id", "_chunk"]))
    total = F.coalesce("_delay_in", F.lit(0)) + F.coalesce("_delay_before", F.lit(0))
    steps = (steps.withColumn("_total", total.cast("int"))
             .withColumn("_old_status", F.coalesce("_status_in", "_status_before", "status_code")))
    moves = F.col("etd").isNotNull() & (F.coalesce("delay_minutes", F.lit(0)) != 0)
    relabels = F.col("new_status").isNotNull() & ~F.col("new_status").eqNullSafe(F.col("_old_status"))
    replaced = {"etd": _moved("_total"), "status_code": F.coalesce("new_status", "_old_status")}
    return steps.select(
        "flight_id", *[replaced.get(c, F.col(c)).alias(c) for c in SNAPSHOT_COLUMNS], "notice_id",
        F.col("issued_at").alias("change_ts"), F.col("issued_by").alias("changed_by"),
        F.when(moves, "ETD_CHANGE").when(relabels, "STATUS_CHANGE").otherwise("OTHER_UPDATE").alias("change_reason"))


def live_after_notices(live: DataFrame, matched: DataFrame) -> DataFrame:
    """All live flights as their notices leave them; last_update_ts moves on to the latest notice."""
    ends = _totals(matched).groupBy("flight_id").agg(
        F.sum("_delay").cast("int").alias("_delay"), F.max("_issued").alias("_issued"),
        F.max_by("_status", F.when(F.col("_status").isNotNull(), F.col("_chunk"))).alias("_status"))
    replaced = {"etd": _moved("_delay"), "status_code": F.coalesce("_status", "status_code"),
                "last_update_ts": F.greatest("last_update_ts", "_issued")}
    return live.join(ends, "flight_id", "left").select(*[replaced.get(c, F.col(c)).alias(c) for c in live.columns])
