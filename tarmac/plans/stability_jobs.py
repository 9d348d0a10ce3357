"""Schedule-stability jobs: ETD metrics, the stored stability fact and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.timecols import minutes_between
from tarmac.operators import history as H
from tarmac.operators import stability as ST
from tarmac.operators.ranking import with_positions
from tarmac.plans.history_jobs import VERSIONS_CTE
from tarmac.sources.schemas import FACT_PRIMARY_KEY, FACT_SCHEMA, FACT_TABLE
from tarmac.sources.store import data_store
from tarmac.sources.tables import read_table

FACT_COLUMNS = FACT_SCHEMA.fieldNames()
FACT_CONFLICTS_TABLE = "fact_flight_stability_key_conflicts"

# Per-flight ETD metrics and the stability fact (with route attributes).
METRICS_CTE = VERSIONS_CTE + """,
m0 AS (
  SELECT flight_id, min(op_date) AS op_date, min(airline_code) AS airline_code,
         count(*) FILTER (WHERE rn > 1 AND p_etd IS NOT NULL AND etd IS DISTINCT FROM p_etd) AS etd_change_count,
         date_diff('microsecond', min(etd), max(etd)) / 6e7 AS total_etd_shift_min,
         max(rn) AS last_rn
  FROM h GROUP BY flight_id
),
m AS (
  SELECT m0.*, h.flight_number, h.origin, h.destination
  FROM m0 JOIN h ON h.flight_id = m0.flight_id AND h.rn = m0.last_rn
),
fact AS (
  SELECT flight_id, op_date, flight_number, airline_code, CAST(etd_change_count AS INTEGER) AS etd_change_count,
         coalesce(total_etd_shift_min, 0) AS total_etd_shift_min,
         least(100.0, 100.0 - 10.0 * etd_change_count - 0.5 * greatest(coalesce(total_etd_shift_min, 0), 0))
           AS stability_score,
         origin, destination
  FROM m
)
"""

ETD_CHANGE_METRICS_SQL = METRICS_CTE + """
SELECT flight_id, op_date, airline_code, etd_change_count::BIGINT AS etd_change_count, total_etd_shift_min FROM m
"""

FLIGHT_STABILITY_REFRESH_SQL = METRICS_CTE + """
SELECT flight_id, op_date, flight_number, airline_code, etd_change_count, total_etd_shift_min, stability_score
FROM fact
"""

AIRLINE_STABILITY_SCORECARD_SQL = METRICS_CTE + """
SELECT airline_code, count(*)::BIGINT AS flights, avg(etd_change_count) AS avg_etd_changes,
       avg(total_etd_shift_min) AS avg_shift_min, avg(stability_score) AS avg_stability_score
FROM fact GROUP BY airline_code ORDER BY avg_stability_score, airline_code
"""

DAILY_AIRLINE_STABILITY_SQL = METRICS_CTE + """
SELECT op_date, airline_code, count(*)::BIGINT AS flights, avg(stability_score) AS avg_stability_score,
       min(stability_score) AS min_stability_score,
       count(*) FILTER (WHERE etd_change_count > 0)::BIGINT AS changed_flights
FROM fact GROUP BY op_date, airline_code
"""

STABILITY_BY_ROUTE_SQL = METRICS_CTE + """
SELECT origin, destination, count(*)::BIGINT AS flights, avg(etd_change_count) AS avg_etd_changes,
       avg(stability_score) AS avg_stability_score
FROM fact GROUP BY origin, destination
"""

STABILITY_RANKING_SQL = METRICS_CTE + """
SELECT ROW_NUMBER() OVER (ORDER BY stability_score, op_date NULLS LAST, flight_number NULLS LAST, flight_id)::BIGINT
         AS position,
       flight_id, op_date, flight_number, airline_code, etd_change_count, total_etd_shift_min, stability_score
FROM fact
"""

MOST_CHANGED_FLIGHTS_SQL = METRICS_CTE + """
SELECT ROW_NUMBER() OVER (ORDER BY etd_change_count DESC, total_etd_shift_min DESC NULLS LAST, flight_id)::BIGINT
         AS position,
       flight_id, flight_number, op_date, etd_change_count::BIGINT AS etd_change_count, total_etd_shift_min
FROM m ORDER BY position LIMIT 100
"""

CHANGE_REASON_MIX_SQL = VERSIONS_CTE + """
SELECT airline_code, change_reason, count(*)::BIGINT AS versions, count(DISTINCT flight_id)::BIGINT AS flights
FROM h GROUP BY airline_code, change_reason
"""

GATE_CHANGE_COUNTS_SQL = VERSIONS_CTE + """
SELECT terminal_code, gate, count(*)::BIGINT AS gate_changes, count(DISTINCT flight_id)::BIGINT AS flights
FROM h WHERE change_reason = 'GATE_CHANGE' GROUP BY terminal_code, gate
"""

STATUS_DWELL_TIMES_SQL = VERSIONS_CTE + """
SELECT status_code, count(*)::BIGINT AS versions,
       sum(date_diff('microsecond', valid_from, valid_to) / 6e7) AS total_min,
       avg(date_diff('microsecond', valid_from, valid_to) / 6e7) AS avg_min
FROM h WHERE valid_to IS NOT NULL GROUP BY status_code
"""


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.flight_metrics(read_table(spark, data_dir, "flight_changes"))


def _fact(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return ST.stability_fact(_metrics(spark, data_dir), extra)


def fact_key_conflicts(fact: DataFrame) -> DataFrame:
    """(op_date, flight_number) pairs held by more than one flight."""
    return (fact.groupBy(*FACT_PRIMARY_KEY)
            .agg(F.count("*").alias("flights"), F.collect_set("flight_id").alias("flight_ids"))
            .filter(F.col("flights") > 1))


def refresh_stability_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and publish the stability fact in its declared schema.

    The table is replaced as a whole; (op_date, flight_number) pairs held by
    several flights are published next to it as a conflicts table.
    """
    store = data_store(spark, data_dir)
    fact = _fact(spark, data_dir).select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields]
    )
    store.write(fact, FACT_TABLE)
    stored = store.read(FACT_TABLE, FACT_SCHEMA)
    store.write(fact_key_conflicts(stored), FACT_CONFLICTS_TABLE)
    return stored


# -- registered jobs -----------------------------------------------------------

def etd_change_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.etd_change_metrics(read_table(spark, data_dir, "flight_changes"))


def flight_stability_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_stability_fact(spark, data_dir)


def airline_stability_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.airline_scorecard(_fact(spark, data_dir))


def daily_airline_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.daily_airline_stability(_fact(spark, data_dir))


def stability_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.stability_by_route(_fact(spark, data_dir, ["origin", "destination"]))


def stability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = _fact(spark, data_dir)
    order = [F.asc_nulls_last("stability_score"), F.asc_nulls_last("op_date"),
             F.asc_nulls_last("flight_number"), F.asc_nulls_last("flight_id")]
    return with_positions(fact, order).select("position", *FACT_COLUMNS)


def most_changed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.most_changed_flights(_metrics(spark, data_dir), 100)


def change_reason_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    h = H.flight_history(read_table(spark, data_dir, "flight_changes"))
    return h.groupBy("airline_code", "change_reason").agg(
        F.count("*").alias("versions"), F.count_distinct("flight_id").alias("flights"))


def gate_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    h = H.flight_history(read_table(spark, data_dir, "flight_changes"))
    return (h.filter(F.col("change_reason") == "GATE_CHANGE")
            .groupBy("terminal_code", "gate")
            .agg(F.count("*").alias("gate_changes"), F.count_distinct("flight_id").alias("flights")))


def status_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    h = H.flight_history(read_table(spark, data_dir, "flight_changes"))
    d = h.filter(F.col("valid_to").isNotNull()).withColumn(
        "_min", minutes_between("valid_from", "valid_to"))
    return d.groupBy("status_code").agg(
        F.count("*").alias("versions"), F.sum("_min").alias("total_min"), F.avg("_min").alias("avg_min"))


def etd_shift_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.shift_quantiles(_metrics(spark, data_dir))


def distinct_flights_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ST.distinct_flights_by_day(read_table(spark, data_dir, "flight_changes"))
