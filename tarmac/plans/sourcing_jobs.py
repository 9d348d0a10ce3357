"""Jobs that load suppliers' price sheets and compare the contracts a part can be bought under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import price_sheets as PS
from tarmac.operators import sourcing as S
from tarmac.operators.ranking import with_positions
from tarmac.plans.procurement_jobs import CONTRACT_PRICE_AS_OF_SQL, DEFAULT_PRICE_DATE
from tarmac.sources.loading import Stamp, completed, stored_schema
from tarmac.sources.store import Store, data_store, ensure_checkpoint_dir
from tarmac.sources.tables import read_table, read_tables

CONTRACTS, PRICES = "contracts", "contract_prices"
REJECTED_TABLE = "price_sheets_rejected"
OPTIONS_TABLE = "lcc_scenarios_sourcing"

PRICE_SHEET_LOAD_SQL = """
WITH s AS (SELECT supplier_code, min(supplier_id) AS supplier_id FROM suppliers GROUP BY ALL),
p AS (SELECT part_number, min(part_id) AS part_id FROM parts GROUP BY ALL),
c AS (SELECT DISTINCT ON (contract_code) contract_code, contract_id, supplier_id AS owner
      FROM contracts ORDER BY contract_code, contract_id),
usable AS (
  SELECT * FROM price_sheets JOIN s USING (supplier_code) JOIN p USING (part_number)
  WHERE contract_code IS NOT NULL AND start_date IS NOT NULL AND currency IS NOT NULL AND effective_from IS NOT NULL),
created AS (
  SELECT DISTINCT ON (contract_code) contract_code, sheet_row_id, supplier_id AS owner FROM usable
  WHERE contract_code NOT IN (SELECT contract_code FROM c) ORDER BY contract_code, sheet_row_id),
known AS (
  SELECT contract_code, contract_id, owner, false AS is_new_contract FROM c
  UNION ALL
  SELECT contract_code, (SELECT coalesce(max(contract_id), 0) FROM contracts) + row_number() OVER (ORDER BY sheet_row_id), owner, true
  FROM created)
SELECT sheet_row_id, contract_id, supplier_id, part_id, effective_from, effective_to, unit_price, currency, is_new_contract
FROM usable JOIN known USING (contract_code) WHERE supplier_id = owner
"""

SOURCING_COMPARISON_SQL = """
WITH o AS (
  SELECT a.part_id, a.contract_id, c.supplier_id, a.currency, a.unit_price, p.effective_from
  FROM (""" + CONTRACT_PRICE_AS_OF_SQL + """) a JOIN contracts c USING (contract_id)
  JOIN contract_prices p USING (contract_price_id) WHERE a.unit_price > 0),
old AS (
  SELECT DISTINCT ON (o.contract_id, o.part_id) o.contract_id, o.part_id, p.unit_price AS first_price,
         o.effective_from - p.effective_from AS days
  FROM o JOIN contract_prices p USING (contract_id, part_id, currency)
  WHERE p.unit_price > 0 AND p.effective_from < o.effective_from
  ORDER BY o.contract_id, o.part_id, p.effective_from, p.contract_price_id),
u AS (SELECT * FROM part_usage_monthly WHERE flight_hours IS NOT NULL AND removals IS NOT NULL),
k AS (SELECT u.part_id, count(*) AS k FROM u JOIN flight_notices n
      ON n.part_id = u.part_id AND n.op_date >= u.year_month AND n.op_date < u.year_month + INTERVAL 1 MONTH GROUP BY ALL),
r AS (
  SELECT part_id, 12 * sum(flight_hours)::DOUBLE / count(*) AS annual_fh,
         sum(flight_hours)::DOUBLE / sum(removals) AS fh_per_failure, 12.0::DOUBLE * coalesce(any_value(k), 0) / count(*) AS stops
  FROM u LEFT JOIN k USING (part_id) GROUP BY part_id HAVING sum(flight_hours) > 0 AND sum(removals) > 0),
g AS (
  SELECT o.*, r.*, coalesce(pow(unit_price::DOUBLE / first_price::DOUBLE, 365.0 / days) - 1, 0.03) AS growth
  FROM o JOIN r USING (part_id) LEFT JOIN old USING (contract_id, part_id)),
n AS (
  SELECT part_id, contract_id, supplier_id, currency, unit_price, growth, annual_fh, fh_per_failure, stops,
         sum((annual_fh / fh_per_failure * unit_price::DOUBLE * pow(1 + growth, y - 1) + stops * 20000) / pow(1.08, y)) AS npv
  FROM g, range(1, 11) AS t(y) GROUP BY ALL)
SELECT part_id, contract_id, supplier_id, currency, unit_price, growth, annual_fh, fh_per_failure,
       stops AS interruptions_per_year, npv AS npv_total_cost,
       row_number() OVER (PARTITION BY part_id, currency ORDER BY npv, contract_id) AS position
FROM n
"""


def load_price_sheets(store: Store, sheets: DataFrame, suppliers: DataFrame, parts: DataFrame, stamp: Stamp) -> DataFrame:
    """Add the contracts and prices of `sheets` to the stored ones, and store rejected rows with the reason.

    Only new rows are written.  Returns one row per price loaded, with the ids found.
    """
    ensure_checkpoint_dir(store.spark)
    contracts = store.read(CONTRACTS, stored_schema(CONTRACTS))
    known = PS.with_known_ids(sheets, suppliers, parts)
    created = PS.new_contracts(known, contracts)
    rows = PS.bound_to_contracts(known, contracts, created).checkpoint()
    last_price = store.read(PRICES, stored_schema(PRICES)).agg(F.max("contract_price_id")).first()[0] or 0
    loaded = with_positions(rows.filter("reason is null"), ["sheet_row_id"], "contract_price_id", after=last_price)
    rejected = rows.filter("reason is not null").select(*sheets.columns, "reason", *[F.lit(v).alias(c) for c, v in stamp._asdict().items()])
    store.append(completed(created, CONTRACTS, stamp), CONTRACTS)
    store.append(completed(loaded, PRICES, stamp), PRICES)
    store.append(rejected, REJECTED_TABLE)
    return loaded.select("sheet_row_id", "contract_id", "supplier_id", "part_id", "effective_from", "effective_to", "unit_price",
                         "currency", "is_new_contract")


def price_sheet_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store contracts and prices as given, then load all price sheets into them."""
    store = data_store(spark, data_dir)
    for table in (CONTRACTS, PRICES):
        store.write(read_table(spark, data_dir, table), table)
    return load_price_sheets(store, *read_tables(spark, data_dir, "price_sheets", "suppliers", "parts"), Stamp.now(spark))


def sourcing_comparison(spark: SparkSession, data_dir: str, day: str = DEFAULT_PRICE_DATE) -> DataFrame:
    """Rank each part's contracts by ten-year cost; the options are stored as life-cycle cost scenarios."""
    prices, contracts, usage, notices = read_tables(
        spark, data_dir, "contract_prices", "contracts", "part_usage_monthly", "flight_notices")
    compared = S.compare_options(S.priced_options(prices, contracts, day), S.recorded_reliability(usage, notices))
    scenarios = with_positions(S.as_scenarios(compared), ["part_id", "contract_id"], "scenario_id")
    data_store(spark, data_dir).write(scenarios, OPTIONS_TABLE)
    return compared
