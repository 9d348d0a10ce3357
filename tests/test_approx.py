"""Approximate answers within their stated error, checked against exact values from SQL;
breakeven rates against a brute-force scan of the NPV difference."""

import os

import numpy as np
import pytest

from tarmac.operators.procurement import breakeven_rates
from tarmac.plans import ground_jobs as GJ
from tarmac.plans import stability_jobs as SJ
from tarmac.plans import procurement_jobs as PJ
from tests.oracle import duckdb_over

SHIFTS_SQL = SJ.METRICS_CTE + "SELECT airline_code AS g, total_etd_shift_min AS x FROM m WHERE total_etd_shift_min IS NOT NULL"
TURNAROUNDS_SQL = """SELECT airline_code AS g, date_diff('microsecond', ata, atd) / 6e7 AS x
                     FROM (SELECT DISTINCT * FROM flights) WHERE ata IS NOT NULL AND atd IS NOT NULL"""
DWELL_SQL = GJ._BAG_OFFLOADS + """
SELECT f.terminal_code AS g, date_diff('microsecond', offload_time, onload_time) / 6e7 AS x
FROM d JOIN (SELECT DISTINCT * FROM flights) f USING (flight_id) WHERE onload_time IS NOT NULL"""


def _rank_ok(values: np.ndarray, v: float, q: float) -> bool:
    """v is an input value whose rank lies within 1% of n of q * n."""
    n = len(values)
    if not np.any(np.isclose(values, v, rtol=0, atol=1e-9)):
        return False
    below, at_most = np.sum(values < v - 1e-9), np.sum(values <= v + 1e-9)
    return below <= q * n + 0.01 * n + 1 and at_most >= q * n - 0.01 * n - 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,group,cols", [
    (SJ.etd_shift_quantiles_approx, SHIFTS_SQL, "airline_code", {"p50_shift_min": 0.5, "p90_shift_min": 0.9}),
    (GJ.turnaround_quantiles_approx, TURNAROUNDS_SQL, "airline_code",
     {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}),
    (GJ.bag_dwell_quantiles_approx, DWELL_SQL, "terminal_code", {"p50_min": 0.5, "p90_min": 0.9}),
], ids=["etd_shift", "turnaround", "bag_dwell"])
def test_quantiles_within_rank_error(spark, data_root, scale, job, sql, group, cols):
    data_dir = os.path.join(data_root, scale)
    exact = {}
    for g, x in duckdb_over(data_dir).execute(sql).fetchall():
        exact.setdefault(g, []).append(x)
    got = job(spark, data_dir).collect()
    assert {r[group] for r in got} == set(exact)
    for r in got:
        values = np.array(exact[r[group]], dtype=float)
        assert r[1] == len(values)
        for col, q in cols.items():
            assert _rank_ok(values, r[col], q), (r[group], col, r[col])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,keys,approx_col", [
    (SJ.distinct_flights_approx,
     "SELECT op_date, airline_code, count(DISTINCT seq), count(DISTINCT flight_id) FROM flight_changes GROUP BY ALL",
     ["op_date", "airline_code"], "approx_flights"),
    (GJ.distinct_bags_approx,
     "SELECT CAST(scan_time AS DATE), location, count(*), count(DISTINCT bag_tag) FROM baggage_scans GROUP BY ALL",
     ["scan_date", "location"], "approx_bags"),
], ids=["flights", "bags"])
def test_distinct_counts_within_5_percent(spark, data_root, scale, job, sql, keys, approx_col):
    data_dir = os.path.join(data_root, scale)
    exact = {(a, b): (c, d) for a, b, c, d in duckdb_over(data_dir).execute(sql).fetchall()}
    got = job(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        count, distinct = exact[(r[keys[0]], r[keys[1]])]
        assert r[2] == count
        assert abs(r[approx_col] - distinct) <= 0.05 * distinct


def _npv_at(s, rate, years):
    f = s["f"]
    y = np.arange(1, years + 1)
    cost = f * s["price"] * (1 + s["esc"] / 100) ** (y - 1) + f * s["interrupt"]
    cost = np.where(y <= s["horizon"], cost, 0.0)
    return (cost[None, :] / (1 + rate[:, None]) ** y[None, :]).sum(axis=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_breakeven_against_brute_force(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = duckdb_over(data_dir).execute("""
        SELECT scenario_id, scenario_name, part_id, horizon_years,
               CASE WHEN fh_per_failure <> 0 THEN annual_fh::DOUBLE / fh_per_failure::DOUBLE END,
               base_unit_price::DOUBLE, annual_esc_pct::DOUBLE, interrupt_cost_per_event::DOUBLE
        FROM lcc_scenarios WHERE horizon_years >= 1""").fetchall()
    sc = {r[0]: dict(name=r[1], part=r[2], horizon=r[3], f=r[4], price=r[5], esc=r[6], interrupt=r[7])
          for r in rows}
    has_npv = {k: v for k, v in sc.items() if None not in (v["f"], v["price"], v["esc"], v["interrupt"])}
    base = {}
    for k in sorted(has_npv):
        v = has_npv[k]
        if v["name"] is not None and v["name"].endswith(" baseline") and v["part"] not in base:
            base[v["part"]] = k
    got = {r.scenario_id: r for r in PJ.lcc_breakeven_discount_rate(spark, data_dir).collect()}
    expected_ids = {k for k, v in has_npv.items() if v["part"] in base and k != base[v["part"]]}
    unknown = {k for k, v in sc.items() if k not in has_npv and v["part"] in base}
    assert set(got) == expected_ids | unknown
    assert all(got[k].breakeven_rate is None and got[k].delta_at_zero is None for k in unknown)
    grid = np.linspace(0.0, 1.0, 200_001)
    for k in expected_ids:
        a, b = has_npv[k], has_npv[base[has_npv[k]["part"]]]
        years = max(a["horizon"], b["horizon"])
        d = _npv_at(a, grid, years) - _npv_at(b, grid, years)
        assert got[k].delta_at_zero == pytest.approx(d[0], rel=1e-9, abs=1e-6)
        crossings = np.nonzero((d[:-1] == 0) | (np.sign(d[:-1]) * np.sign(d[1:]) < 0))[0]
        if len(crossings) == 0 and d[-1] != 0:
            assert got[k].breakeven_rate is None
        else:
            first = grid[crossings[0]] if len(crossings) else 1.0
            assert got[k].breakeven_rate is not None
            assert abs(got[k].breakeven_rate - first) <= 1e-5 + 1e-6


def _scenario(part, number, name, price, escalation, interruption, horizon=10):
    return (number, name, part, 1, horizon, 1.0, 1.0, price, escalation, interruption, 0.08)


def test_breakeven_finds_close_touching_and_missing_roots(spark):
    """Invented scenario pairs: two roots 0.007 apart, equal costs, no root, and an alternative without a price."""
    rows = [
        _scenario(1, 1, "A baseline", 50447831.5345, 2.0, 0.0),
        _scenario(1, 2, "A other", 10000000.0, 8.0, 40754780.7673),
        _scenario(2, 3, "B baseline", 100.0, 0.0, 0.0), _scenario(2, 4, "B same", 100.0, 0.0, 0.0),
        _scenario(2, 5, "B dearer", 101.0, 0.0, 0.0), _scenario(2, 6, "B unpriced", None, 0.0, 0.0),
    ]
    scenarios = spark.createDataFrame(rows, """scenario_id long, scenario_name string, part_id long, supplier_id long,
        horizon_years int, annual_fh double, fh_per_failure double, base_unit_price double, annual_esc_pct double,
        interrupt_cost_per_event double, discount_rate double""")
    got = {r.scenario_id: r for r in breakeven_rates(scenarios).collect()}
    a, b = (dict(f=1.0, price=r[7], esc=r[8], interrupt=r[9], horizon=10) for r in (rows[1], rows[0]))
    grid = np.linspace(0.0, 1.0, 2_000_001)
    difference = _npv_at(a, grid, 10) - _npv_at(b, grid, 10)
    crossings = grid[np.nonzero(np.sign(difference[:-1]) != np.sign(difference[1:]))[0]]
    assert len(crossings) == 2 and crossings[1] - crossings[0] < 0.01
    assert abs(got[2].breakeven_rate - crossings[0]) <= 1e-6
    assert got[4].breakeven_rate == 0.0 and got[4].delta_at_zero == 0.0
    assert got[5].breakeven_rate is None and got[5].delta_at_zero == pytest.approx(10.0)
    assert set(got) == {2, 4, 5, 6}
    assert got[6].breakeven_rate is None and got[6].delta_at_zero is None
