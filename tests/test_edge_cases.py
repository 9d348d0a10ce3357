"""Edge cases of the semantics: labels, ties, ETD arithmetic, NULLs, horizons and time zones."""

import datetime as dt
from decimal import Decimal

import pytest

from tarmac.functions.timecols import hour_slot, minutes_between
from tarmac.operators import ground as G
from tarmac.operators import history as H
from tarmac.operators import procurement as P
from tarmac.operators import stability as ST
from tarmac.sources.schemas import SCHEMAS

D = dt.date(2026, 3, 10)


def ts(h, m=0, s=0):
    return dt.datetime(2026, 3, 10, h, m, s)


def feed(spark, changes):
    """changes: (flight_id, change_ts, seq, etd, status, gate)."""
    rows = [(fid, f"F{fid}", D, "AA", "DXB", "LHR", None, None, etd, None, None, None, status, gate, None, None,
             cts, seq, "ops") for fid, cts, seq, etd, status, gate in changes]
    return spark.createDataFrame(rows, SCHEMAS["flight_changes"])


def labels(df):
    return [r.change_reason for r in sorted(H.flight_history(df).collect(), key=lambda r: r.seq)]


def test_change_labels_first_match_wins(spark):
    df = feed(spark, [
        (1, ts(8), 1, ts(10), "SCHED", "A1"),
        (1, ts(9), 2, ts(10), "DELAYED", "A2"),   # status and gate
        (1, ts(10), 3, ts(10), "DELAYED", "A3"),  # gate only
        (1, ts(11), 4, ts(10), "DELAYED", "A3"),  # nothing
        (1, ts(12), 5, None, "DELAYED", "A3"),    # value to NULL
        (1, ts(13), 6, ts(11), "DELAYED", "A3"),  # NULL to value
    ])
    assert labels(df) == ["INSERT", "STATUS_CHANGE", "GATE_CHANGE", "OTHER_UPDATE", "ETD_CHANGE", "ETD_CHANGE"]


def test_ties_order_by_seq_and_keep_zero_length(spark):
    df = feed(spark, [(1, ts(8), 2, ts(10), "A", None), (1, ts(8), 1, ts(10), "B", None)])
    h = sorted(H.flight_history(df).collect(), key=lambda r: r.seq)
    assert (h[0].valid_from, h[0].valid_to, h[0].change_reason) == (ts(8), ts(8), "INSERT")
    assert (h[1].valid_to, h[1].change_reason) == (None, "STATUS_CHANGE")


def test_late_and_replayed_rows(spark):
    df = feed(spark, [(1, ts(8), 1, ts(10), "A", None), (1, ts(12), 2, ts(11), "A", None),
                      (1, ts(10), 3, ts(12), "A", None), (1, ts(10), 3, ts(12), "A", None)])
    h = sorted(H.flight_history(df).collect(), key=lambda r: r.valid_from)
    assert [r.seq for r in h] == [1, 3, 2]
    assert [r.valid_to for r in h] == [ts(10), ts(12), None]
    live = H.live_state(df).first()
    assert (live.etd, live.last_update_ts) == (ts(11), ts(12))


@pytest.mark.parametrize("etds,changes,shift,score", [
    ([ts(10), ts(10, 20), ts(10)], 2, 20.0, 70.0),
    ([ts(10), None, ts(10, 30)], 1, 30.0, 75.0),
    ([None, None], 0, None, 100.0),
    ([ts(10) + dt.timedelta(minutes=m) for m in (0, 6, 12, 18, 24, 30, 36, 42, 48, 54, 60, 0)], 11, 60.0, -40.0),
])
def test_etd_metrics_and_score(spark, etds, changes, shift, score):
    df = feed(spark, [(1, ts(6) + dt.timedelta(minutes=i), i + 1, e, "S", None) for i, e in enumerate(etds)])
    m = ST.flight_metrics(df).first()
    assert (m.etd_change_count, m.total_etd_shift_min) == (changes, shift)
    assert ST.stability_fact(ST.flight_metrics(df)).first().stability_score == score


def test_chunked_history_equals_single_window(spark):
    """A flight spread over many chunks gets the same neighbours as in one window."""
    rows = [(7, ts(0) + dt.timedelta(minutes=37 * i), i, ts(10) + dt.timedelta(minutes=i % 5), "S", None)
            for i in range(1, 200)]
    df = feed(spark, rows)
    fine = {r.seq: (r.valid_to, r.change_reason) for r in H.flight_history(df, chunk_hours=1, busy_rows=0).collect()}
    coarse = {r.seq: (r.valid_to, r.change_reason) for r in H.flight_history(df, chunk_hours=10_000).collect()}
    assert fine == coarse


def test_turnaround_keeps_negative_and_drops_missing(spark):
    rows = [(1, "X1", "AA", "A", "B", ts(9), ts(9), ts(10), ts(8, 30), None, None, True),
            (2, "X2", "AA", "A", "B", ts(9), ts(9), ts(10), None, None, None, True)]
    out = G.turnaround_by_airline(spark.createDataFrame(rows, SCHEMAS["flights"])).first()
    assert (out.flights, out.avg_turnaround_min) == (1, -30.0)


def test_no_removals_and_zero_horizon(spark):
    usage = spark.createDataFrame([(1, "F", D, Decimal("10.0"), Decimal("1.0"), 0)], SCHEMAS["part_usage_monthly"])
    assert P.part_reliability(usage).first().fh_per_failure is None
    s = spark.createDataFrame(
        [(1, "a baseline", 1, 1, 0, Decimal("0.05"), Decimal("1.0"), Decimal("1.0"), Decimal("1.0"),
          Decimal("1.00"), Decimal("1.0")),
         (2, "b baseline", 1, 1, None, Decimal("0.05"), Decimal("1.0"), Decimal("1.0"), Decimal("1.0"),
          Decimal("1.00"), Decimal("1.0"))], SCHEMAS["lcc_scenarios"])
    assert P.lcc_cashflows(s).count() == 0
    assert P.lcc_npv(s).count() == 0


def test_time_helpers_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30), dt.datetime(2026, 3, 8, 2, 31, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        r = df.select(hour_slot("a").alias("h"), minutes_between("a", "b").alias("m")).first()
        assert (r.h, r.m) == (dt.datetime(2026, 3, 8, 2, 0), 1.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_report_sorts_null_npv_last(spark):
    s = spark.createDataFrame(
        [(1, "a baseline", 1, 1, 2, Decimal("0.05"), Decimal("10.0"), None, Decimal("5.0"), Decimal("1.00"),
          Decimal("1.0")),
         (2, "b alternative", 1, 1, 2, Decimal("0.05"), Decimal("10.0"), Decimal("5.0"), Decimal("5.0"),
          Decimal("1.00"), Decimal("1.0"))], SCHEMAS["lcc_scenarios"])
    parts = spark.createDataFrame([(1, "P1", None, None, None, None, None)], SCHEMAS["parts"])
    sup = spark.createDataFrame([(1, "S1", "Sup", None, None, None, None)], SCHEMAS["suppliers"])
    assert [r.scenario_id for r in P.lcc_report(P.lcc_npv(s), parts, sup).collect()] == [2, 1]


def test_an_older_price_counts_again_when_the_latest_one_has_ended(spark):
    """Prices and order days made up for the test: a long period with a short one inside, and a gap after both."""
    from tarmac.operators.procurement import effective_price

    prices = spark.sql("""
        SELECT 1L AS contract_id, 7L AS part_id, DATE(f) AS effective_from, DATE(t) AS effective_to,
               CAST(p AS decimal(14,4)) AS unit_price
        FROM VALUES ('2026-01-01', '2026-06-30', 10), ('2026-02-10', '2026-02-20', 8), ('2026-09-01', NULL, 12) AS v(f, t, p)""")
    lines = spark.sql("""
        SELECT id, IF(id = 7, NULL, 1L) AS contract_id, 7L AS part_id, DATE(d) AS po_date
        FROM VALUES (1, '2025-12-31'), (2, '2026-02-09'), (3, '2026-02-20'), (4, '2026-02-21'), (4, '2026-02-21'),
                    (5, '2026-07-01'), (6, '2026-09-01'), (7, '2026-02-15'), (8, NULL) AS v(id, d)""")
    found = sorted((r["id"], r["contract_price"] and int(r["contract_price"])) for r in effective_price(lines, prices).collect())
    assert found == [(1, None), (2, 10), (3, 8), (4, 10), (4, 10), (5, None), (6, 12), (7, None), (8, None)]


def test_stand_conflicts_name_who_is_still_there(spark):
    """Flights made up for the test: 2 meets 1, 3 arrives as 1 leaves and meets 2, 5 is alone after midnight."""
    from tarmac.operators.ground import stand_conflicts

    flights = spark.sql("""
        SELECT flight_id, 'A1' AS stand, CAST(a AS timestamp_ntz) AS ata, CAST(d AS timestamp_ntz) AS atd
        FROM VALUES (1L, '2026-03-01 20:00:00', '2026-03-01 22:00:00'), (2L, '2026-03-01 21:00:00', '2026-03-02 01:00:00'),
                    (3L, '2026-03-01 22:00:00', '2026-03-01 23:00:00'), (4L, '2026-03-02 00:30:00', '2026-03-02 00:40:00'),
                    (5L, '2026-03-02 01:00:00', '2026-03-02 02:00:00') AS v(flight_id, a, d)""")
    found = sorted((r["flight_id"], r["flights_there"], f"{r['occupied_until']:%d %H:%M}") for r in stand_conflicts(flights).collect())
    assert found == [(2, 1, "01 22:00"), (3, 1, "02 01:00"), (4, 1, "02 01:00")]
