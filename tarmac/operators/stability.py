"""Schedule-stability scoring of flights from their version history.

An ETD change is a version whose ETD differs from the previous version's and
whose previous ETD was set (value to NULL counts, NULL to value does not).
The spread of a flight's ETD is its latest minus earliest estimate, so +20
then -20 minutes gives 20.  The score starts at 100, loses 10 per change and
half a point per minute of spread, is capped at 100 and has no floor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.timecols import minutes_between
from tarmac.operators.history import DEFAULT_CHUNK_HOURS, flight_versions

# Score weights: points lost per ETD change and per minute of ETD spread.
CHANGE_PENALTY = 10.0
SHIFT_PENALTY_PER_MIN = 0.5


def flight_metrics(changes: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """Per flight: ETD change count and spread, plus attributes of its versions.

    `op_date` and `airline_code` are minima over the versions; flight number,
    origin and destination come from the latest version.  One aggregation on
    flight_id with a partial map-side phase follows the history window.
    """
    v = flight_versions(changes, chunk_hours)
    etd_change = (
        F.col("_prev").isNotNull()
        & F.col("_prev.etd").isNotNull()
        & ~F.col("etd").eqNullSafe(F.col("_prev.etd"))
    )
    order = F.struct("change_ts", "seq")
    return v.groupBy("flight_id").agg(
        F.count_if(etd_change).alias("etd_change_count"),
        minutes_between(F.min("etd"), F.max("etd")).alias("total_etd_shift_min"),
        F.min("op_date").alias("op_date"),
        F.min("airline_code").alias("airline_code"),
        F.max_by(F.struct("flight_number", "origin", "destination"), order).alias("_latest"),
    ).select(
        "flight_id", "op_date", "airline_code", "etd_change_count", "total_etd_shift_min",
        F.col("_latest.flight_number").alias("flight_number"),
        F.col("_latest.origin").alias("origin"),
        F.col("_latest.destination").alias("destination"),
    )


def etd_change_metrics(changes: DataFrame, chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    m = flight_metrics(changes, chunk_hours)
    return m.select("flight_id", "op_date", "airline_code",
                    F.col("etd_change_count").cast("long"), "total_etd_shift_min")


def stability_score(changes_col: str = "etd_change_count", shift_col: str = "total_etd_shift_min"):
    c = F.coalesce(F.col(changes_col).cast("double"), F.lit(0.0))
    s = F.coalesce(F.col(shift_col), F.lit(0.0))
    return F.least(
        F.lit(100.0),
        F.lit(100.0) - F.lit(CHANGE_PENALTY) * c - F.lit(SHIFT_PENALTY_PER_MIN) * F.greatest(s, F.lit(0.0)),
    )


def stability_fact(metrics: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The stability fact, one row per flight, from `flight_metrics` output."""
    extra = extra or []
    return metrics.select(
        "flight_id", "op_date", "flight_number", "airline_code",
        F.col("etd_change_count").cast("int").alias("etd_change_count"),
        F.coalesce(F.col("total_etd_shift_min"), F.lit(0.0)).alias("total_etd_shift_min"),
        stability_score().alias("stability_score"),
        *extra,
    )


def airline_scorecard(fact: DataFrame) -> DataFrame:
    """Least stable airline first."""
    return (
        fact.groupBy("airline_code")
        .agg(
            F.count("*").alias("flights"),
            F.avg("etd_change_count").alias("avg_etd_changes"),
            F.avg("total_etd_shift_min").alias("avg_shift_min"),
            F.avg("stability_score").alias("avg_stability_score"),
        )
        .orderBy(F.asc_nulls_last("avg_stability_score"), F.asc_nulls_last("airline_code"))
    )


def daily_airline_stability(fact: DataFrame) -> DataFrame:
    return fact.groupBy("op_date", "airline_code").agg(
        F.count("*").alias("flights"),
        F.avg("stability_score").alias("avg_stability_score"),
        F.min("stability_score").alias("min_stability_score"),
        F.count_if(F.col("etd_change_count") > 0).alias("changed_flights"),
    )


def stability_by_route(fact: DataFrame) -> DataFrame:
    return fact.groupBy("origin", "destination").agg(
        F.count("*").alias("flights"),
        F.avg("etd_change_count").alias("avg_etd_changes"),
        F.avg("stability_score").alias("avg_stability_score"),
    )


def most_changed_flights(metrics: DataFrame, n: int = 100) -> DataFrame:
    """The `n` flights with the most ETD changes (a top-n report)."""
    top = metrics.orderBy(
        F.desc("etd_change_count"), F.desc_nulls_last("total_etd_shift_min"), F.asc("flight_id")
    ).limit(n)
    # `n` rows at most: numbering them in one window partition is bounded.
    w = F.row_number().over(Window.orderBy(
        F.desc("etd_change_count"), F.desc_nulls_last("total_etd_shift_min"), F.asc("flight_id")))
    return top.select(
        w.cast("long").alias("position"), "flight_id", "flight_number", "op_date",
        F.col("etd_change_count").cast("long"), "total_etd_shift_min",
    )


def shift_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of per-flight ETD spread per airline."""
    m = metrics.filter(F.col("total_etd_shift_min").isNotNull())
    q = F.percentile_approx("total_etd_shift_min", [0.5, 0.9], accuracy)
    return (m.groupBy("airline_code").agg(F.count("*").alias("flights"), q.alias("_q"))
            .select("airline_code", "flights", F.col("_q")[0].alias("p50_shift_min"),
                    F.col("_q")[1].alias("p90_shift_min")))


def distinct_flights_by_day(changes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct changes and approximate distinct flights per operating date and airline."""
    once = changes.select("op_date", "airline_code", "seq", "flight_id").distinct()
    return once.groupBy("op_date", "airline_code").agg(
        F.count("seq").alias("changes"), F.approx_count_distinct("flight_id", rsd).alias("approx_flights"))
