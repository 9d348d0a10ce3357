"""Reliability, price and life-cycle cost jobs against plain-SQL statements of the same results."""

import os

import pytest

from tarmac.plans import procurement_jobs as PJ
from tests.oracle import assert_same_rows, duckdb_over

CASES = [
    ("part_reliability", PJ.part_reliability, PJ.PART_RELIABILITY_SQL),
    ("monthly_fleet_usage", PJ.monthly_fleet_usage, PJ.MONTHLY_FLEET_USAGE_SQL),
    ("rolling_mtbur", PJ.rolling_mtbur, PJ.ROLLING_MTBUR_SQL),
    ("avg_contract_price", PJ.avg_contract_price, PJ.AVG_CONTRACT_PRICE_SQL),
    ("maintenance_cost_per_fh", PJ.maintenance_cost_per_fh, PJ.MAINTENANCE_COST_PER_FH_SQL),
    ("contract_price_as_of", PJ.contract_price_as_of, PJ.CONTRACT_PRICE_AS_OF_SQL),
    ("observed_price_escalation", PJ.observed_price_escalation, PJ.OBSERVED_PRICE_ESCALATION_SQL),
    ("price_period_conflicts", PJ.price_period_conflicts, PJ.PRICE_PERIOD_CONFLICTS_SQL),
    ("purchase_overcharges", PJ.purchase_overcharges, PJ.PURCHASE_OVERCHARGES_SQL),
    ("lcc_cashflows", PJ.lcc_cashflows, PJ.LCC_CASHFLOWS_SQL),
    ("lcc_discounted_cashflows", PJ.lcc_discounted_cashflows, PJ.LCC_DISCOUNTED_CASHFLOWS_SQL),
    ("lcc_npv", PJ.lcc_npv, PJ.LCC_NPV_SQL),
    ("lcc_report", PJ.lcc_report, PJ.LCC_REPORT_SQL),
    ("lcc_report_refresh", PJ.lcc_report_refresh, PJ.LCC_REPORT_SQL),
    ("lcc_annual_profile", PJ.lcc_annual_profile, PJ.LCC_ANNUAL_PROFILE_SQL),
    ("lcc_npv_delta", PJ.lcc_npv_delta, PJ.LCC_NPV_DELTA_SQL),
    ("cheapest_option_per_part", PJ.cheapest_option_per_part, PJ.CHEAPEST_OPTION_PER_PART_SQL),
    ("lcc_sensitivity_grid", PJ.lcc_sensitivity_grid, PJ.LCC_SENSITIVITY_GRID_SQL),
    ("lcc_from_observed_reliability", PJ.lcc_from_observed_reliability, PJ.LCC_FROM_OBSERVED_RELIABILITY_SQL),
    ("lcc_scenario_load", PJ.lcc_scenario_load, PJ.LCC_SCENARIO_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, scale, name, job, sql):
    data_dir = os.path.join(data_root, scale)
    ordered = name in ("lcc_report", "lcc_report_refresh")
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql, ordered=ordered)
