"""Ground-operations jobs: turnaround, punctuality, milestones and baggage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import ground as G
from tarmac.sources.tables import read_table

_FLIGHTS_ONCE = "WITH f AS (SELECT DISTINCT * FROM flights)"

TURNAROUND_BY_AIRLINE_SQL = _FLIGHTS_ONCE + """,
t AS (SELECT airline_code, date_diff('microsecond', ata, atd) / 6e7 AS m FROM f
      WHERE ata IS NOT NULL AND atd IS NOT NULL)
SELECT airline_code, count(*)::BIGINT AS flights, avg(m) AS avg_turnaround_min,
       min(m) AS min_turnaround_min, max(m) AS max_turnaround_min
FROM t GROUP BY airline_code ORDER BY avg_turnaround_min, airline_code
"""

PUNCTUALITY_BY_AIRLINE_SQL = _FLIGHTS_ONCE + """
SELECT airline_code,
       count(atd - std)::BIGINT AS dep_flights, avg(date_diff('microsecond', std, atd) / 6e7) AS avg_dep_delay_min,
       count(ata - sta)::BIGINT AS arr_flights, avg(date_diff('microsecond', sta, ata) / 6e7) AS avg_arr_delay_min
FROM f GROUP BY airline_code
"""

STAND_CONFLICTS_SQL = _FLIGHTS_ONCE + """,
g AS (SELECT * FROM f WHERE stand IS NOT NULL AND ata IS NOT NULL AND atd IS NOT NULL AND atd > ata)
SELECT b.flight_id, b.stand, b.ata, count(*)::BIGINT AS flights_there, max(a.atd) AS occupied_until
FROM g a JOIN g b ON a.stand = b.stand AND (a.ata, a.flight_id) < (b.ata, b.flight_id) AND a.atd > b.ata
GROUP BY ALL
"""

BAG_COUNT_RECONCILIATION_SQL = """
WITH c AS (
  SELECT flight_id, total_bags::BIGINT AS counted_bags FROM baggage_reports
  WHERE report_type = 'COUNT' AND flight_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY report_id DESC) = 1),
s AS (SELECT flight_id, count(DISTINCT bag_tag)::BIGINT AS n FROM baggage_scans WHERE flight_id IS NOT NULL GROUP BY ALL)
SELECT flight_id, counted_bags, coalesce(n, 0) AS scanned_bags, counted_bags - coalesce(n, 0) AS unscanned_bags
FROM c FULL JOIN s USING (flight_id) WHERE counted_bags IS DISTINCT FROM coalesce(n, 0)
"""

_MILESTONE_TIMES = """
WITH t AS (
  SELECT flight_id,
         min(event_time) FILTER (WHERE event_type = 'DOCK_ON') AS dock_on,
         min(event_time) FILTER (WHERE event_type = 'DOORS_CLOSED') AS doors_closed,
         min(event_time) FILTER (WHERE event_type = 'FIRST_BAG_OFF') AS first_bag_off,
         min(event_time) FILTER (WHERE event_type = 'LAST_BAG_OFF') AS last_bag_off,
         min(event_time) FILTER (WHERE event_type = 'CLEANING_ON') AS cleaning_on,
         min(event_time) FILTER (WHERE event_type = 'CLEANING_COMPLETE') AS cleaning_complete,
         min(event_time) FILTER (WHERE event_type = 'BOARDING_START') AS boarding_start,
         min(event_time) FILTER (WHERE event_type = 'BOARDING_COMPLETE') AS boarding_complete
  FROM turnaround_events GROUP BY flight_id
),
p AS (
  SELECT flight_id,
         date_diff('microsecond', dock_on, doors_closed) / 6e7 AS dock_to_doors_closed_min,
         date_diff('microsecond', first_bag_off, last_bag_off) / 6e7 AS unloading_min,
         date_diff('microsecond', cleaning_on, cleaning_complete) / 6e7 AS cleaning_min,
         date_diff('microsecond', boarding_start, boarding_complete) / 6e7 AS boarding_min
  FROM t
)
"""

TURNAROUND_TIMELINE_SQL = _MILESTONE_TIMES + "SELECT * FROM p"

TURNAROUND_PHASES_BY_AIRLINE_SQL = _MILESTONE_TIMES + """
SELECT f.airline_code, count(*)::BIGINT AS flights,
       avg(dock_to_doors_closed_min) AS avg_dock_to_doors_closed_min, avg(unloading_min) AS avg_unloading_min,
       avg(cleaning_min) AS avg_cleaning_min, avg(boarding_min) AS avg_boarding_min
FROM p JOIN (SELECT DISTINCT * FROM flights) f USING (flight_id) GROUP BY f.airline_code
"""

MISSING_MILESTONES_SQL = """
WITH p AS (SELECT flight_id, list(DISTINCT event_type) AS present FROM turnaround_events GROUP BY flight_id),
m AS (
  SELECT flight_id,
         list_sort(list_filter(['DOCK_ON', 'DOORS_OPEN', 'FIRST_BAG_OFF', 'LAST_BAG_OFF', 'CLEANING_ON',
                                'CLEANING_COMPLETE', 'CATERING_ON', 'FUELING_COMPLETE', 'BOARDING_START',
                                'BOARDING_COMPLETE', 'DOORS_CLOSED'],
                               lambda t: NOT list_contains(present, t))) AS missing
  FROM p)
SELECT flight_id, missing, len(missing)::INTEGER AS missing_count FROM m WHERE len(missing) > 0
"""

MILESTONE_RESENDS_SQL = """
SELECT flight_id, event_type, count(*)::BIGINT AS events, min(event_time) AS first_time,
       max(event_time) AS last_time, date_diff('microsecond', min(event_time), max(event_time)) / 6e7 AS spread_min
FROM turnaround_events GROUP BY flight_id, event_type HAVING count(*) > 1
"""

_BAG_OFFLOADS = """
WITH b AS (
  SELECT bag_tag, flight_id, min(scan_time) FILTER (WHERE scan_type = 'OFFLOAD') AS offload_time,
         bool_or(coalesce(is_transfer, false)) AS transfer
  FROM baggage_scans GROUP BY bag_tag, flight_id
  HAVING count(*) FILTER (WHERE scan_type = 'OFFLOAD') > 0
),
d AS (
  SELECT b.*, (SELECT min(s.scan_time) FROM baggage_scans s
               WHERE s.bag_tag IS NOT DISTINCT FROM b.bag_tag AND s.flight_id IS NOT DISTINCT FROM b.flight_id
                 AND s.scan_type = 'ONLOAD_TRANS' AND s.scan_time >= b.offload_time) AS onload_time
  FROM b
)
"""

BAGGAGE_DWELL_SQL = _BAG_OFFLOADS + """
SELECT bag_tag, flight_id, offload_time, date_diff('microsecond', offload_time, onload_time) / 6e7 AS dwell_min FROM d
"""

TRANSFER_MISCONNECTS_SQL = _BAG_OFFLOADS + """
SELECT flight_id, count(*)::BIGINT AS transfer_bags, count(*) FILTER (WHERE onload_time IS NULL)::BIGINT AS misconnected,
       (count(*) FILTER (WHERE onload_time IS NULL))::DOUBLE / count(*) AS misconnect_rate
FROM d WHERE transfer GROUP BY flight_id
"""

BAG_SCAN_DEDUP_SQL = "SELECT DISTINCT * FROM baggage_scans"

BAGS_PER_FLIGHT_SQL = """
WITH d AS (SELECT DISTINCT * FROM baggage_scans)
SELECT flight_id, count(DISTINCT bag_tag)::BIGINT AS total_bags,
       count(DISTINCT bag_tag) FILTER (WHERE is_transfer)::BIGINT AS transfer_bags,
       (count(DISTINCT bag_tag) - count(DISTINCT bag_tag) FILTER (WHERE is_transfer))::BIGINT AS local_bags,
       count(*)::BIGINT AS scans
FROM d GROUP BY flight_id
"""


TURNAROUND_PHASE_OUTLIERS_SQL = """
WITH t AS (""" + TURNAROUND_TIMELINE_SQL + """),
p AS (
  UNPIVOT (FROM t SELECT flight_id, dock_to_doors_closed_min AS dock_to_doors_closed, unloading_min AS unloading,
                         cleaning_min AS cleaning, boarding_min AS boarding)
  ON dock_to_doors_closed, unloading, cleaning, boarding INTO NAME phase VALUE duration_min),
a AS (SELECT p.*, airline_code FROM p JOIN (SELECT DISTINCT flight_id, airline_code FROM flights) USING (flight_id)),
q AS (SELECT a.*, quantile_disc(duration_min, 0.9) OVER (PARTITION BY airline_code, phase) AS p90_min FROM a)
SELECT flight_id, phase, airline_code, duration_min, p90_min, duration_min - p90_min AS excess_min
FROM q WHERE duration_min > p90_min
"""


def _events(spark, data_dir):
    return read_table(spark, data_dir, "turnaround_events")


def _scans(spark, data_dir):
    return read_table(spark, data_dir, "baggage_scans")


MISSING_BAG_TRACE_SQL = """
WITH i AS (SELECT * FROM baggage_reports WHERE report_type <> 'COUNT' AND status = 'OPEN'),
s AS (
  SELECT DISTINCT i.report_id, b.*, b.scan_time <= i.created_at AS earlier
  FROM i JOIN baggage_scans b USING (bag_tag) WHERE b.scan_time IS NOT NULL AND i.created_at IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY report_id, earlier ORDER BY
           CASE WHEN earlier THEN -epoch_us(scan_time) ELSE epoch_us(scan_time) END,
           flight_id DESC NULLS LAST, scan_type DESC NULLS LAST, location DESC NULLS LAST) AS place FROM s)
SELECT i.report_id AS incident_id, i.bag_tag, i.report_type AS incident_type, i.created_at,
       l.scan_time AS last_time, l.flight_id AS last_flight_id, l.scan_type AS last_scan_type, l.location AS last_location,
       n.scan_time AS next_time, n.flight_id AS next_flight_id, n.scan_type AS next_scan_type, n.location AS next_location
FROM i LEFT JOIN r l ON l.report_id = i.report_id AND l.earlier AND l.place = 1
LEFT JOIN r n ON n.report_id = i.report_id AND NOT n.earlier AND n.place = 1
"""


def _flights(spark, data_dir):
    return read_table(spark, data_dir, "flights")


def turnaround_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.turnaround_by_airline(_flights(spark, data_dir))


def turnaround_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.turnaround_quantiles(_flights(spark, data_dir))


def punctuality_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.punctuality_by_airline(_flights(spark, data_dir))


def turnaround_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.turnaround_timeline(_events(spark, data_dir))


def turnaround_phases_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.phases_by_airline(G.turnaround_timeline(_events(spark, data_dir)), _flights(spark, data_dir))


def missing_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.missing_milestones(_events(spark, data_dir))


def milestone_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.milestone_resends(_events(spark, data_dir))


def baggage_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.baggage_dwell(_scans(spark, data_dir))


def transfer_misconnects(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.transfer_misconnects(_scans(spark, data_dir))


def bag_scan_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.bag_scan_dedup(_scans(spark, data_dir))


def bags_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.bags_per_flight(_scans(spark, data_dir))


def bag_dwell_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.dwell_quantiles_by_terminal(G.baggage_dwell(_scans(spark, data_dir)), _flights(spark, data_dir))


def distinct_bags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.distinct_bags_by_day(_scans(spark, data_dir))


def stand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.stand_conflicts(_flights(spark, data_dir))


def turnaround_phase_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.phase_outliers(G.turnaround_timeline(_events(spark, data_dir)), _flights(spark, data_dir))


def bag_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.bag_count_differences(read_table(spark, data_dir, "baggage_reports"), _scans(spark, data_dir))


def missing_bag_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last scan before and first scan after the report of every open baggage incident."""
    return G.missing_bag_trace(read_table(spark, data_dir, "baggage_reports"), _scans(spark, data_dir))
