"""Dense, gap-free positions over a globally sorted DataFrame.

`row_number()` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned by the sort key (Spark samples the key
to pick balanced bounds, splitting even a heavily repeated key prefix), each
row gets its index inside its partition, and a tiny table of per-partition
counts (one row per partition, so its size is bounded by the partition count)
turns those into global offsets.  The sorted rows are checkpointed to the
shared checkpoint folder first, so partition numbering is fixed before it is
counted and reused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.sources.store import ensure_checkpoint_dir


def with_positions(df: DataFrame, order: list[Column | str], name: str = "position", after: int = 0) -> DataFrame:
    """Add `name` = 1-based place of each row in `order` (a total order), counted on from `after`.

    With the highest stored id as `after`, loads that follow each other number their rows without a gap or a repeat.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + F.lit(after)).alias("_offset"))
    return (
        ranked.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )
