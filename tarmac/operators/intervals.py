"""Overlapping pairs of half-open time intervals that share a key.

A self join on the key alone would compare every pair of intervals of a
busy key (one person's shifts, one stand's flights).  Intervals are spread
over the calendar days they cover and joined on (key, day), so candidates
are limited to intervals sharing a day; a pair is kept only on the day its
overlap starts, so it appears once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.timecols import minutes_between


def overlapping_pairs(df: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """(key, id_a, id_b, overlap_min) for id_a < id_b whose [start, end) overlap by more than zero.

    Rows with a NULL key, id or bound, or with end <= start, take part in no pair.
    """
    r = df.select(F.col(key).alias("_k"), F.col(id_col).alias("_id"), F.col(start).alias("_s"),
                  F.col(end).alias("_e")).filter(
        F.col("_k").isNotNull() & F.col("_id").isNotNull() & F.col("_s").isNotNull() & F.col("_e").isNotNull()
        & (F.col("_e") > F.col("_s")))
    days = F.sequence(F.to_date("_s"), F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("_e"))))
    r = r.withColumn("_day", F.explode(days))
    a = r.select(*[F.col(c).alias(f"a{c}") for c in r.columns])
    # The exploded side has no size bound, so it is never broadcast on a planning estimate.
    b = r.select(*[F.col(c).alias(f"b{c}") for c in r.columns]).hint("merge")
    lo = F.greatest("a_s", "b_s")
    hi = F.least("a_e", "b_e")
    j = a.join(b, (F.col("a_k") == F.col("b_k")) & (F.col("a_day") == F.col("b_day"))
               & (F.col("a_id") < F.col("b_id")) & (lo < hi) & (F.col("a_day") == F.to_date(lo)))
    return j.select(F.col("a_k").alias(key), F.col("a_id").alias(f"{id_col}_a"),
                    F.col("b_id").alias(f"{id_col}_b"), minutes_between(lo, hi).alias("overlap_min"))
