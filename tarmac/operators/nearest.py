"""The rows just before and just after given instants, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timecols import epoch_hours

DEFAULT_CHUNK_HOURS = 24 * 7


def nearest_rows(probes: DataFrame, rows: DataFrame, key: str, probe_time: str, row_time: str, values: list[str],
                 chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """`probes` with the structs `before` (latest row at or before the instant) and `after` (earliest row after it).

    Both hold `row_time` and `values`, and are NULL where there is no such row or the probe's key or time is NULL.  Between
    rows of equal time the greatest `values` win, compared in order with NULL lowest; repeated rows change nothing.

    Rows and probes are sorted together once, per key and stretch of time, so no task holds a busy key whole and no pairs are
    made.  The first and last row of every stretch, a small table, serve probes at its borders.
    """
    complete = f"`{key}` is not null and `{probe_time}` is not null"
    found = F.struct(F.col("_time").alias(row_time), *[F.col(f"_best.{c}").alias(c) for c in values])
    best = (rows.filter(F.col(key).isNotNull() & F.col(row_time).isNotNull())
            .groupBy(F.col(key).alias("_key"), F.col(row_time).alias("_time")).agg(F.max(F.struct(*values)).alias("_best"))
            .select("_key", "_time", found.alias("_row"), F.lit(None).cast(probes.schema).alias("_probe")))
    asked = probes.filter(complete).select(
        F.col(key).alias("_key"), F.col(probe_time).alias("_time"), F.lit(None).cast(best.schema["_row"].dataType).alias("_row"),
        F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"))
    events = best.union(asked).withColumn("_chunk", F.floor(epoch_hours("_time") / chunk_hours))

    in_chunk = Window.partitionBy("_key", "_chunk").orderBy("_time", F.col("_probe").isNotNull())
    following = F.expr("lead(_row) ignore nulls")
    located = events.select(
        "_key", "_chunk", "_probe",
        F.last("_row", ignorenulls=True).over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
        following.over(in_chunk).alias("_after")).filter("_probe is not null")

    chunks = events.groupBy("_key", "_chunk").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    by_chunk = Window.partitionBy("_key").orderBy("_chunk")
    borders = chunks.select(
        "_key", "_chunk",
        F.last("_last", ignorenulls=True).over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.expr("lead(_first) ignore nulls").over(by_chunk).alias("_later"))
    matched = located.join(borders, ["_key", "_chunk"]).select(
        "_probe.*", F.coalesce("_before", "_earlier").alias("before"), F.coalesce("_after", "_later").alias("after"))
    nothing = F.lit(None).cast(best.schema["_row"].dataType)
    return matched.union(probes.filter(f"not ({complete})").select("*", nothing, nothing))
