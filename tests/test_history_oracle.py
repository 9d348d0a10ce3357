"""History and stability jobs against plain-SQL statements of the same results."""

import os

import pytest

from tarmac.plans import history_jobs as HJ
from tarmac.plans import stability_jobs as SJ
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("flight_history_build", HJ.flight_history_build, HJ.FLIGHT_HISTORY_SQL),
    ("flight_history_merge", HJ.flight_history_merge, HJ.FLIGHT_HISTORY_SQL),
    ("change_reason_labels", HJ.change_reason_labels, HJ.CHANGE_REASON_LABELS_SQL),
    ("flight_live_state", HJ.flight_live_state, HJ.FLIGHT_LIVE_STATE_SQL),
    ("live_from_schedule", HJ.live_from_schedule, HJ.LIVE_FROM_SCHEDULE_SQL),
    ("live_seed_if_absent", HJ.live_seed_if_absent, HJ.LIVE_SEED_IF_ABSENT_SQL),
    ("history_as_of", HJ.history_as_of, HJ.HISTORY_AS_OF_SQL),
    ("history_integrity_check", HJ.history_integrity_check, HJ.HISTORY_INTEGRITY_CHECK_SQL),
    ("change_feed_replays", HJ.change_feed_replays, HJ.CHANGE_FEED_REPLAYS_SQL),
    ("change_lateness", HJ.change_lateness, HJ.CHANGE_LATENESS_SQL),
    ("surrogate_key_assignment", HJ.surrogate_key_assignment, HJ.SURROGATE_KEY_ASSIGNMENT_SQL),
    ("etd_change_metrics", SJ.etd_change_metrics, SJ.ETD_CHANGE_METRICS_SQL),
    ("flight_stability_refresh", SJ.flight_stability_refresh, SJ.FLIGHT_STABILITY_REFRESH_SQL),
    ("airline_stability_scorecard", SJ.airline_stability_scorecard, SJ.AIRLINE_STABILITY_SCORECARD_SQL),
    ("daily_airline_stability", SJ.daily_airline_stability, SJ.DAILY_AIRLINE_STABILITY_SQL),
    ("stability_by_route", SJ.stability_by_route, SJ.STABILITY_BY_ROUTE_SQL),
    ("stability_ranking", SJ.stability_ranking, SJ.STABILITY_RANKING_SQL),
    ("most_changed_flights", SJ.most_changed_flights, SJ.MOST_CHANGED_FLIGHTS_SQL),
    ("change_reason_mix", SJ.change_reason_mix, SJ.CHANGE_REASON_MIX_SQL),
    ("gate_change_counts", SJ.gate_change_counts, SJ.GATE_CHANGE_COUNTS_SQL),
    ("status_dwell_times", SJ.status_dwell_times, SJ.STATUS_DWELL_TIMES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)
