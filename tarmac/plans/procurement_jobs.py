"""Procurement jobs: reliability, contract prices and life-cycle cost reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import procurement as P
from tarmac.sources.loading import Stamp, completed
from tarmac.sources.schemas import SCHEMAS
from tarmac.sources.store import data_store
from tarmac.sources.tables import read_table

NPV_TABLE = "lcc_npv"
REPORT_TABLE = "lcc_npv_report"
SCENARIO_TABLE = "lcc_scenarios_loaded"
PURCHASE_TABLE = "purchase_line_prices"
DEFAULT_PRICE_DATE = "2025-06-30"

PURCHASE_OVERCHARGES_SQL = """
SELECT po_line_id, po_id, supplier_id, l.part_id, po_date, l.currency, l.unit_price, p.unit_price AS contract_price,
       (l.unit_price - p.unit_price) * quantity AS overcharge
FROM (
  SELECT l.*, max(struct_pack(f := effective_from, i := contract_price_id)).i AS price_id
  FROM po_lines l JOIN contract_prices p USING (contract_id, part_id, currency)
  WHERE p.unit_price IS NOT NULL AND effective_from <= po_date AND (effective_to IS NULL OR po_date <= effective_to)
  GROUP BY ALL) l
JOIN contract_prices p ON contract_price_id = price_id WHERE l.unit_price > p.unit_price
"""

PART_RELIABILITY_SQL = """
SELECT part_id, sum(flight_hours)::DOUBLE AS fh, sum(removals)::BIGINT AS removals,
       CASE WHEN sum(removals) <> 0 THEN sum(flight_hours)::DOUBLE / sum(removals) END AS fh_per_failure
FROM part_usage_monthly GROUP BY part_id
"""

MONTHLY_FLEET_USAGE_SQL = """
SELECT aircraft_family, year_month, count(DISTINCT part_id)::BIGINT AS parts,
       sum(flight_hours)::DOUBLE AS flight_hours, sum(flight_cycles)::DOUBLE AS flight_cycles,
       sum(removals)::BIGINT AS removals,
       CASE WHEN sum(flight_hours) <> 0 THEN 1000.0 * sum(removals) / sum(flight_hours)::DOUBLE END
         AS removals_per_1000_fh
FROM part_usage_monthly GROUP BY aircraft_family, year_month
"""

ROLLING_MTBUR_SQL = """
WITH w AS (
  SELECT a.part_id, a.year_month, sum(b.flight_hours)::DOUBLE AS fh_12m, sum(b.removals)::BIGINT AS removals_12m,
         count(*)::INTEGER AS months
  FROM part_usage_monthly a JOIN part_usage_monthly b
    ON a.part_id = b.part_id AND b.year_month > a.year_month - INTERVAL 12 MONTH AND b.year_month <= a.year_month
  GROUP BY a.part_id, a.year_month
)
SELECT part_id, year_month, fh_12m, removals_12m,
       CASE WHEN removals_12m <> 0 THEN fh_12m / removals_12m END AS mtbur_12m, months FROM w
"""

AVG_CONTRACT_PRICE_SQL = """
SELECT p.part_id, c.supplier_id, avg(p.unit_price)::DOUBLE AS avg_price, count(*)::BIGINT AS price_rows
FROM contract_prices p JOIN contracts c USING (contract_id) GROUP BY p.part_id, c.supplier_id
"""

MAINTENANCE_COST_PER_FH_SQL = """
WITH r AS (""" + PART_RELIABILITY_SQL + """),
a AS (""" + AVG_CONTRACT_PRICE_SQL + """)
SELECT r.part_id, a.supplier_id, pt.part_number, s.supplier_name, r.fh_per_failure, a.avg_price,
       CASE WHEN r.fh_per_failure <> 0 THEN a.avg_price / r.fh_per_failure END AS dmc_per_fh
FROM r JOIN a USING (part_id) JOIN parts pt ON pt.part_id = r.part_id JOIN suppliers s ON s.supplier_id = a.supplier_id
WHERE r.fh_per_failure IS NOT NULL
"""

CONTRACT_PRICE_AS_OF_SQL = """
SELECT contract_id, part_id, contract_price_id, unit_price, currency FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY contract_id, part_id ORDER BY effective_from DESC, contract_price_id DESC) rk
  FROM contract_prices
  WHERE effective_from <= DATE '2025-06-30' AND (effective_to IS NULL OR DATE '2025-06-30' <= effective_to)
    AND unit_price IS NOT NULL) WHERE rk = 1
"""

OBSERVED_PRICE_ESCALATION_SQL = """
WITH l AS (
  SELECT contract_price_id, contract_id, part_id, effective_from, unit_price::DOUBLE AS unit_price,
         LAG(unit_price::DOUBLE) OVER w AS prev_price, LAG(effective_from) OVER w AS prev_from,
         ROW_NUMBER() OVER w AS rn
  FROM contract_prices WINDOW w AS (PARTITION BY contract_id, part_id ORDER BY effective_from, contract_price_id))
SELECT contract_price_id, contract_id, part_id, prev_price, unit_price,
       CASE WHEN prev_price <> 0 THEN (unit_price / prev_price - 1) * 100 END AS escalation_pct,
       (effective_from - prev_from)::INTEGER AS days_between
FROM l WHERE rn > 1
"""

PRICE_PERIOD_CONFLICTS_SQL = """
SELECT a.contract_id, a.part_id, a.contract_price_id AS price_id_a, b.contract_price_id AS price_id_b,
       CASE WHEN a.effective_to IS NULL AND b.effective_to IS NULL THEN NULL
            ELSE (least(coalesce(a.effective_to, DATE '9999-12-31'), coalesce(b.effective_to, DATE '9999-12-31'))
                  - greatest(a.effective_from, b.effective_from) + 1)::INTEGER END AS overlap_days
FROM contract_prices a JOIN contract_prices b
  ON a.contract_id = b.contract_id AND a.part_id = b.part_id AND a.contract_price_id < b.contract_price_id
WHERE greatest(a.effective_from, b.effective_from)
      <= least(coalesce(a.effective_to, DATE '9999-12-31'), coalesce(b.effective_to, DATE '9999-12-31'))
"""

# Yearly cash flows and NPV per scenario.
CASHFLOW_CTE = """
WITH s AS (
  SELECT *, CASE WHEN fh_per_failure <> 0 THEN annual_fh::DOUBLE / fh_per_failure::DOUBLE END AS f
  FROM lcc_scenarios WHERE horizon_years >= 1
),
y AS (SELECT s.*, unnest(generate_series(1, horizon_years)) AS year FROM s),
c AS (
  SELECT scenario_id, scenario_name, part_id, supplier_id, year::INTEGER AS year, f AS failures_per_year,
         base_unit_price::DOUBLE * pow(1 + annual_esc_pct::DOUBLE / 100, year - 1) AS unit_price_year,
         f * (base_unit_price::DOUBLE * pow(1 + annual_esc_pct::DOUBLE / 100, year - 1)) AS material_cost,
         f * interrupt_cost_per_event::DOUBLE AS interrupt_cost,
         1 / pow(1 + discount_rate::DOUBLE, year) AS discount_factor
  FROM y
),
cf AS (
  SELECT c.*, material_cost + interrupt_cost AS total_cost,
         (material_cost + interrupt_cost) * discount_factor AS discounted_total_cost
  FROM c
),
npv AS (SELECT scenario_id, sum(discounted_total_cost) AS npv_total_cost FROM cf GROUP BY scenario_id)
"""

LCC_CASHFLOWS_SQL = CASHFLOW_CTE + """
SELECT scenario_id, year, failures_per_year, unit_price_year, material_cost, interrupt_cost, total_cost FROM cf
"""

LCC_DISCOUNTED_CASHFLOWS_SQL = CASHFLOW_CTE + """
SELECT scenario_id, scenario_name, year, failures_per_year, unit_price_year, material_cost, interrupt_cost,
       total_cost, discount_factor, discounted_total_cost FROM cf
"""

LCC_NPV_SQL = CASHFLOW_CTE + "SELECT scenario_id, npv_total_cost FROM npv"

LCC_REPORT_SQL = CASHFLOW_CTE + """
SELECT n.scenario_id, s.scenario_name, p.part_number, su.supplier_name, n.npv_total_cost
FROM npv n JOIN lcc_scenarios s USING (scenario_id) JOIN parts p ON p.part_id = s.part_id
JOIN suppliers su ON su.supplier_id = s.supplier_id
ORDER BY n.npv_total_cost NULLS LAST, n.scenario_id
"""

LCC_ANNUAL_PROFILE_SQL = CASHFLOW_CTE + """,
o AS (SELECT cf.*, string_split(scenario_name, ' ')[-1] AS opt FROM cf)
SELECT part_id, year, max(total_cost) FILTER (WHERE opt = 'baseline') AS baseline,
       max(total_cost) FILTER (WHERE opt = 'alternative') AS alternative,
       max(total_cost) FILTER (WHERE opt = 'aggressive') AS aggressive
FROM o WHERE opt IN ('baseline', 'alternative', 'aggressive') GROUP BY part_id, year
"""

_NPV_NAMED = CASHFLOW_CTE + """,
nn AS (SELECT s.scenario_id, s.scenario_name, s.part_id, s.supplier_id, n.npv_total_cost
       FROM npv n JOIN lcc_scenarios s USING (scenario_id)),
base AS (
  SELECT part_id, arg_min(scenario_id, scenario_id) AS base_id, arg_min(npv_total_cost, scenario_id) AS baseline_npv
  FROM nn WHERE scenario_name LIKE '% baseline' AND npv_total_cost IS NOT NULL GROUP BY part_id)
"""

LCC_NPV_DELTA_SQL = _NPV_NAMED + """
SELECT nn.part_id, nn.scenario_id, nn.scenario_name, nn.npv_total_cost, base.baseline_npv,
       round(nn.npv_total_cost - base.baseline_npv, 2) AS npv_delta
FROM nn JOIN base USING (part_id) WHERE nn.scenario_id <> base.base_id AND nn.npv_total_cost IS NOT NULL
"""

CHEAPEST_OPTION_PER_PART_SQL = _NPV_NAMED + """,
ranked AS (
  SELECT nn.*, ROW_NUMBER() OVER (PARTITION BY part_id ORDER BY npv_total_cost, scenario_id) AS rk,
         count(*) OVER (PARTITION BY part_id) AS options
  FROM nn WHERE npv_total_cost IS NOT NULL)
SELECT part_id, scenario_id, scenario_name, supplier_id, npv_total_cost, options::BIGINT AS options
FROM ranked WHERE rk = 1
"""

LCC_SENSITIVITY_GRID_SQL = """
WITH s AS (
  SELECT *, CASE WHEN fh_per_failure <> 0 THEN annual_fh::DOUBLE / fh_per_failure::DOUBLE END AS f
  FROM lcc_scenarios WHERE horizon_years >= 1),
r AS (SELECT s.*, unnest(generate_series(0, 10)) / 50 AS rate FROM s),
y AS (SELECT r.*, unnest(generate_series(1, horizon_years)) AS year FROM r)
SELECT scenario_id, rate,
       sum(f * (base_unit_price::DOUBLE * pow(1 + annual_esc_pct::DOUBLE / 100, year - 1)
                + interrupt_cost_per_event::DOUBLE) / pow(1 + rate, year)) AS npv_total_cost
FROM y GROUP BY scenario_id, rate
"""

LCC_FROM_OBSERVED_RELIABILITY_SQL = """
WITH o AS (
  SELECT part_id, CASE WHEN sum(removals) <> 0 THEN sum(flight_hours)::DOUBLE / sum(removals) END AS obs
  FROM part_usage_monthly GROUP BY part_id),
s AS (SELECT l.*, o.obs, annual_fh::DOUBLE / o.obs AS f FROM lcc_scenarios l JOIN o USING (part_id)
      WHERE o.obs IS NOT NULL AND o.obs <> 0 AND horizon_years >= 1),
y AS (SELECT s.*, unnest(generate_series(1, horizon_years)) AS year FROM s)
SELECT scenario_id, part_id, any_value(obs) AS observed_fh_per_failure,
       sum(f * (base_unit_price::DOUBLE * pow(1 + annual_esc_pct::DOUBLE / 100, year - 1)
                + interrupt_cost_per_event::DOUBLE) / pow(1 + discount_rate::DOUBLE, year)) AS npv_total_cost_observed
FROM y GROUP BY scenario_id, part_id
"""

LCC_SCENARIO_LOAD_SQL = """
WITH c AS (
  SELECT * FROM lcc_scenarios
  WHERE part_id IN (SELECT part_id FROM parts) AND supplier_id IN (SELECT supplier_id FROM suppliers)),
f AS (SELECT scenario_name, min(scenario_id) AS scenario_id FROM c WHERE scenario_name IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE scenario_name IS NULL
   OR EXISTS (SELECT 1 FROM f WHERE f.scenario_name = c.scenario_name AND f.scenario_id = c.scenario_id)
"""


def _scenarios(spark, data_dir):
    return read_table(spark, data_dir, "lcc_scenarios")


def _usage(spark, data_dir):
    return read_table(spark, data_dir, "part_usage_monthly")


def _prices(spark, data_dir):
    return read_table(spark, data_dir, "contract_prices")


def part_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.part_reliability(_usage(spark, data_dir))


def monthly_fleet_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_fleet_usage(_usage(spark, data_dir))


def rolling_mtbur(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rolling_mtbur(_usage(spark, data_dir))


def avg_contract_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.avg_contract_price(_prices(spark, data_dir), read_table(spark, data_dir, "contracts"))


def maintenance_cost_per_fh(spark: SparkSession, data_dir: str) -> DataFrame:
    avg = P.avg_contract_price(_prices(spark, data_dir), read_table(spark, data_dir, "contracts"))
    return P.maintenance_cost_per_fh(P.part_reliability(_usage(spark, data_dir)), avg,
                                     read_table(spark, data_dir, "parts"), read_table(spark, data_dir, "suppliers"))


def contract_price_as_of(spark: SparkSession, data_dir: str, d: str = DEFAULT_PRICE_DATE) -> DataFrame:
    return P.price_as_of(_prices(spark, data_dir), d)


def observed_price_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.price_escalation(_prices(spark, data_dir))


def price_period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.price_period_conflicts(_prices(spark, data_dir))


def lcc_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lcc_cashflows(_scenarios(spark, data_dir)).select(
        "scenario_id", "year", "failures_per_year", "unit_price_year", "material_cost", "interrupt_cost",
        "total_cost")


def lcc_discounted_cashflows(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lcc_cashflows(_scenarios(spark, data_dir), with_discount=True).select(
        "scenario_id", "scenario_name", "year", "failures_per_year", "unit_price_year", "material_cost",
        "interrupt_cost", "total_cost", "discount_factor", "discounted_total_cost")


def lcc_npv(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lcc_npv(_scenarios(spark, data_dir)).select("scenario_id", "npv_total_cost")


def lcc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.lcc_report(P.lcc_npv(_scenarios(spark, data_dir)), read_table(spark, data_dir, "parts"),
                        read_table(spark, data_dir, "suppliers"))


def lcc_annual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.annual_profile(P.lcc_cashflows(_scenarios(spark, data_dir)))


def lcc_npv_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.npv_delta(P.lcc_npv(_scenarios(spark, data_dir)))


def lcc_breakeven_discount_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.breakeven_rates(_scenarios(spark, data_dir))


def lcc_sensitivity_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.sensitivity_grid(_scenarios(spark, data_dir))


def lcc_from_observed_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.npv_from_observed(_scenarios(spark, data_dir), P.part_reliability(_usage(spark, data_dir)))


def cheapest_option_per_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.cheapest_option(P.lcc_npv(_scenarios(spark, data_dir)))


def _unique_scenario_ids(written: DataFrame) -> None:
    if written.groupBy("scenario_id").count().filter(F.col("count") > 1).limit(1).count():
        raise ValueError("NPV table is not unique on scenario_id; not published")


def refresh_lcc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute NPVs, publish them (unique on scenario_id), then publish the named report.

    Each table is published only once complete; the report is served from
    what was stored.
    """
    store = data_store(spark, data_dir)
    scenarios = _scenarios(spark, data_dir)
    npv = P.lcc_npv(scenarios).select("scenario_id", "npv_total_cost")
    store.write(npv, NPV_TABLE, verify=_unique_scenario_ids)
    stored = store.read(NPV_TABLE).join(
        scenarios.select("scenario_id", "scenario_name", "part_id", "supplier_id"), "scenario_id")
    report = P.lcc_report(stored, read_table(spark, data_dir, "parts"), read_table(spark, data_dir, "suppliers"))
    store.write(report, REPORT_TABLE)
    return store.read(REPORT_TABLE, report.schema).orderBy(F.asc_nulls_last("npv_total_cost"), "scenario_id")


def lcc_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_lcc_report(spark, data_dir)


def lcc_scenario_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add scenarios to the stored scenario table (idempotent) and return the stored rows."""
    store = data_store(spark, data_dir)
    schema = SCHEMAS["lcc_scenarios"]
    existing = store.read(SCENARIO_TABLE, schema) if store.exists(SCENARIO_TABLE) else None
    new = P.load_scenarios(existing, _scenarios(spark, data_dir), read_table(spark, data_dir, "parts"),
                           read_table(spark, data_dir, "suppliers"))
    store.append(completed(new, "lcc_scenarios", Stamp.now(spark)), SCENARIO_TABLE)
    return store.read(SCENARIO_TABLE, schema)


def purchase_overcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overcharged order lines; all lines are stored with their price, those without one apart from the others."""
    store = data_store(spark, data_dir)
    priced = P.priced_purchase_lines(read_table(spark, data_dir, "po_lines"), _prices(spark, data_dir))
    priced = priced.withColumn("has_price", F.col("contract_price").isNotNull())
    store.write(priced, PURCHASE_TABLE, ["has_price"])
    return P.overcharges(store.read(PURCHASE_TABLE, priced.schema).filter("has_price"))
