"""Worked examples on a small seed day (2025-11-10): six flights, one delayed twice, six shifts, six tasks,
one brake part with two supplier options."""

import datetime as dt
from decimal import Decimal

import pytest

from tarmac.operators import ground as G
from tarmac.operators import history as H
from tarmac.operators import procurement as P
from tarmac.operators import stability as ST
from tarmac.sources.schemas import SCHEMAS


def t(hm: str) -> dt.datetime:
    h, m = hm.split(":")
    return dt.datetime(2025, 11, 10, int(h), int(m))


# flight_id, number, airline, STA, ATA, STD, ATD
SEED_FLIGHTS = [
    (1, "EK202", "EK", "05:35", "05:45", "07:45", "07:55"),
    (2, "EK016", "EK", "06:05", "06:02", "08:20", "08:18"),
    (3, "EK432", "EK", "08:45", "08:50", "08:45", "08:50"),
    (4, "BA108", "BA", "09:00", "09:10", "10:10", "10:40"),
    (5, "QR1019", "QR", "07:40", "07:55", "09:10", "09:25"),
    (6, "SQ495", "SQ", "08:15", "08:18", "09:30", "09:55"),
]


@pytest.fixture(scope="module")
def flights(spark):
    rows = [(fid, num, al, "DXB", "LHR", t(sta), t(ata), t(std), t(atd), "T3", "A1", fid != 3)
            for fid, num, al, sta, ata, std, atd in SEED_FLIGHTS]
    return spark.createDataFrame(rows, SCHEMAS["flights"])


@pytest.fixture(scope="module")
def feed(spark, flights):
    """Live rows seeded from the schedule, then BA108 delayed twice."""
    live = H.live_from_schedule(flights).collect()
    rows, seq = [], 0
    for r in live:
        seq += 1
        rows.append(r.asDict() | {"change_ts": t("04:00"), "seq": seq, "changed_by": "loader"})
    ba = next(r for r in rows if r["flight_number"] == "BA108")
    rows.append(ba | {"etd": t("10:30"), "status_code": "DELAYED", "change_ts": t("09:20"), "seq": 7,
                      "changed_by": "ops"})
    rows.append(ba | {"etd": t("10:40"), "status_code": "BOARDING", "change_ts": t("09:40"), "seq": 8,
                      "changed_by": "ops"})
    cols = SCHEMAS["flight_changes"].fieldNames()
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], SCHEMAS["flight_changes"])


def test_turnaround_by_airline(flights):
    got = {r.airline_code: r for r in G.turnaround_by_airline(flights).collect()}
    assert got["EK"].flights == 3
    assert got["EK"].avg_turnaround_min == pytest.approx(88.6667, abs=1e-4)
    assert (got["EK"].min_turnaround_min, got["EK"].max_turnaround_min) == (0.0, 136.0)
    assert got["BA"].avg_turnaround_min == 90.0 and got["QR"].avg_turnaround_min == 90.0
    assert got["SQ"].avg_turnaround_min == 97.0


def test_history_of_the_delayed_flight(feed):
    h = H.flight_history(feed).collect()
    assert len(h) == 8
    assert sum(r.valid_to is None for r in h) == 6
    ba = sorted((r for r in h if r.flight_number == "BA108"), key=lambda r: r.valid_from)
    assert [(r.etd, r.status_code, r.change_reason) for r in ba] == [
        (t("10:10"), "DEPARTED", "INSERT"), (t("10:30"), "DELAYED", "ETD_CHANGE"),
        (t("10:40"), "BOARDING", "ETD_CHANGE")]
    assert [r.valid_to for r in ba] == [t("09:20"), t("09:40"), None]


def test_stability_scores(feed):
    fact = {r.flight_number: r for r in ST.stability_fact(ST.flight_metrics(feed)).collect()}
    assert (fact["BA108"].etd_change_count, fact["BA108"].total_etd_shift_min) == (2, 30.0)
    assert fact["BA108"].stability_score == 65.0
    assert all(fact[n].stability_score == 100.0 for n in fact if n != "BA108")
    card = {r.airline_code: r for r in ST.airline_scorecard(ST.stability_fact(ST.flight_metrics(feed))).collect()}
    assert card["BA"].avg_stability_score == 65.0
    assert ST.airline_scorecard(ST.stability_fact(ST.flight_metrics(feed))).first().airline_code == "BA"


@pytest.fixture(scope="module")
def staffing_inputs(spark):
    shifts = [("RAMP_AGENT", "05:30"), ("RAMP_AGENT", "06:00"), ("RAMP_AGENT", "07:30"),
              ("BAGGAGE_AGENT", "05:30"), ("BAGGAGE_AGENT", "06:00"), ("SUPERVISOR", "05:30")]
    rosters = spark.createDataFrame(
        [(i, 100 + i, f"staff {i}", role, "T3", t(start), t(start) + dt.timedelta(hours=8))
         for i, (role, start) in enumerate(shifts, 1)], SCHEMAS["rosters"])
    tasks = [("RAMP_AGENT", "05:40", "08:00", 5), ("RAMP_AGENT", "06:00", "08:30", 4),
             ("RAMP_AGENT", "09:05", "10:45", 4), ("BAGGAGE_AGENT", "05:50", "06:40", 4),
             ("BAGGAGE_AGENT", "06:10", "06:50", 3), ("BAGGAGE_AGENT", "09:15", "09:55", 3)]
    reqs = spark.createDataFrame(
        [(i, 1, role, "stand A1", t(a), t(b), n) for i, (role, a, b, n) in enumerate(tasks, 1)],
        SCHEMAS["task_requirements"])
    return reqs, rosters


def _by_slot(df):
    return {(r.hour_slot.hour, r.role): (r.total_required_staff, r.available_staff, r.staffing_gap)
            for r in df.collect()}


@pytest.fixture(scope="module")
def scenarios(spark):
    rows = [
        (1, "OEM_A baseline", 10, 1, 10, Decimal("0.0800"), Decimal("20000.0"), Decimal("6000.0"),
         Decimal("120000.0000"), Decimal("3.00"), Decimal("20000.0000")),
        (2, "MRO_X aggressive", 10, 2, 10, Decimal("0.0800"), Decimal("20000.0"), Decimal("4000.0"),
         Decimal("90000.0000"), Decimal("2.00"), Decimal("20000.0000")),
    ]
    return spark.createDataFrame(rows, SCHEMAS["lcc_scenarios"])


def test_cash_flows_and_npv(scenarios):
    cf = {(r.scenario_id, r.year): r.total_cost for r in P.lcc_cashflows(scenarios).collect()}
    assert cf[(1, 1)] == pytest.approx(466_666.67, abs=0.01)
    assert cf[(2, 1)] == pytest.approx(550_000.00, abs=0.01)
    assert cf[(1, 10)] == pytest.approx(588_575.94, abs=0.01)
    assert cf[(2, 10)] == pytest.approx(637_791.66, abs=0.01)
    npv = {r.scenario_id: r.npv_total_cost for r in P.lcc_npv(scenarios).collect()}
    assert npv[1] == pytest.approx(3_467_392.24, abs=0.01)
    assert npv[2] == pytest.approx(3_936_281.06, abs=0.01)
    delta = P.npv_delta(P.lcc_npv(scenarios)).collect()
    assert [(r.scenario_id, r.npv_delta) for r in delta] == [(2, 468_888.82)]


def test_npv_matches_closed_form_growing_annuity(scenarios):
    """NPV of a growing annuity: sum f*P*g^(y-1)/(1+r)^y + f*I*annuity factor."""
    for r in P.lcc_npv(scenarios).collect():
        price, esc, fhpf = (120_000.0, 0.03, 6_000.0) if r.scenario_id == 1 else (90_000.0, 0.02, 4_000.0)
        f, rate, n = 20_000.0 / fhpf, 0.08, 10
        material = f * price / (rate - esc) * (1 - ((1 + esc) / (1 + rate)) ** n)
        interrupt = f * 20_000.0 * (1 - (1 + rate) ** -n) / rate
        assert r.npv_total_cost == pytest.approx(material + interrupt, rel=1e-12)


def test_reliability_and_cost_per_hour(spark):
    usage = spark.createDataFrame(
        [(10, "A380", dt.date(2025, 9, 1), Decimal("2000.0"), Decimal("500.0"), 1),
         (10, "A380", dt.date(2025, 10, 1), Decimal("2200.0"), Decimal("550.0"), 1)],
        SCHEMAS["part_usage_monthly"])
    rel = P.part_reliability(usage).first()
    assert rel.fh_per_failure == 2100.0
    contracts = spark.createDataFrame(
        [(1, 1, "C-OEM", dt.date(2025, 1, 1), None, "USD", None, 24, False, None),
         (2, 2, "C-MRO", dt.date(2025, 1, 1), None, "USD", None, 12, False, None)], SCHEMAS["contracts"])
    prices = spark.createDataFrame(
        [(1, 1, 10, dt.date(2025, 1, 1), None, Decimal("120000.0000"), "USD"),
         (2, 2, 10, dt.date(2025, 1, 1), None, Decimal("90000.0000"), "USD")], SCHEMAS["contract_prices"])
    parts = spark.createDataFrame([(10, "BRAKE-A380", "brake", "32", "A380", True, "EA")], SCHEMAS["parts"])
    suppliers = spark.createDataFrame(
        [(1, "OEM_A", "OEM A", "EU", True, None, None), (2, "MRO_X", "MRO X", "ME", False, None, None)],
        SCHEMAS["suppliers"])
    out = {r.supplier_id: r.dmc_per_fh for r in P.maintenance_cost_per_fh(
        P.part_reliability(usage), P.avg_contract_price(prices, contracts), parts, suppliers).collect()}
    assert out[1] == pytest.approx(57.142857, abs=1e-6)
    assert out[2] == pytest.approx(42.857143, abs=1e-6)
