"""Joins of whole texts with a list of ids that leave most of the texts where they are.

A hash of every listed id sets one bit of a map, and the map is sent to all texts.  A text whose bit is not set is not listed,
so it needs no shuffle; the others, and the few that share a bit with a listed id, are joined by their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in one row of the map: what bitmap_construct_agg holds.
ROW_BITS = 1 << 15
#: Bits for each listed id, and rows of the map at most (64 MB).  More ids than that set more of the bits, which rules out less.
BITS_PER_ID, MOST_ROWS = 16, 1 << 14


def _marked(rows: DataFrame, ids: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """The rows with their part of the map, and whether their bit is set."""
    n_rows = min(ids.count() * BITS_PER_ID // ROW_BITS + 1, MOST_ROWS)
    place = F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(n_rows * ROW_BITS))
    row = F.expr(f"_place div {ROW_BITS}").alias("_row")
    bits = ids.filter(F.col(key).isNotNull()).select(place.alias("_place")).select(row, (F.col("_place") % ROW_BITS).alias("_bit")) \
        .repartition("_row").groupBy("_row").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    placed = rows.withColumn("_place", place).select("*", row)
    byte = F.conv(F.hex(F.expr(f"substring(_bits, int(_place % {ROW_BITS} div 8) + 1, 1)")), 16, 10).cast("long")
    is_set = F.coalesce(F.getbit(byte, F.expr("int(_place % 8)")) == 1, F.lit(False))
    return placed.join(F.broadcast(bits), "_row", "left"), is_set


def with_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose id, a long, is among ``ids``, which is read twice."""
    marked, is_set = _marked(rows, ids, key)
    return marked.filter(is_set).select(rows.columns).join(ids, key, "left_semi")


def without_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows whose id, a long, is null or not among ``ids``; both are read twice."""
    marked, is_set = _marked(rows, ids, key)
    return marked.filter(~is_set).select(rows.columns).union(marked.filter(is_set).select(rows.columns).join(ids, key, "left_anti"))
