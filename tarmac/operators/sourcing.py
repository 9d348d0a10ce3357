"""Cost of buying a part under each of its possible contracts, estimated from what was recorded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import lcc as L
from tarmac.operators.procurement import price_as_of

YEARS = 10
DISCOUNT_RATE = 0.08
COST_PER_INTERRUPTION = 20_000
GROWTH_WITHOUT_HISTORY = 0.03


def priced_options(prices: DataFrame, contracts: DataFrame, day) -> DataFrame:
    """Contracts under which a part can be bought on `day`, with the price and its yearly growth so far."""
    paid = prices.filter("unit_price > 0")
    # The first price of all is an earlier one exactly where any is.
    first = paid.filter("effective_from is not null").groupBy("contract_id", "part_id", "currency").agg(
        F.min_by(F.struct("effective_from", "unit_price"), F.struct("effective_from", "contract_price_id")).alias("_first"))
    options = (price_as_of(prices, day).filter("unit_price > 0").join(contracts.select("contract_id", "supplier_id"), "contract_id")
               .join(prices.select("contract_price_id", "effective_from"), "contract_price_id")
               .join(first, ["contract_id", "part_id", "currency"], "left"))
    days = F.datediff("effective_from", "_first.effective_from")
    ratio = F.col("unit_price").cast("double") / F.col("_first.unit_price").cast("double")
    growth = F.when(days > 0, F.pow(ratio, 365 / days) - 1).otherwise(GROWTH_WITHOUT_HISTORY)
    return options.select("part_id", "contract_id", "supplier_id", "currency", "unit_price", growth.alias("growth"))


def recorded_reliability(usage: DataFrame, notices: DataFrame) -> DataFrame:
    """Yearly hours, hours between removals and yearly interruptions of each part that has flown and been removed."""
    months = usage.filter("flight_hours is not null and removals is not null").select(
        "part_id", F.trunc("year_month", "month").alias("month"), "flight_hours", "removals")
    interrupted = notices.filter("part_id is not null").groupBy("part_id", F.trunc("op_date", "month").alias("month")).agg(
        F.count("*").alias("_notices"))
    sums = months.join(interrupted, ["part_id", "month"], "left").groupBy("part_id").agg(
        F.sum("flight_hours").cast("double").alias("_hours"), F.sum("removals").alias("_removals"),
        F.count("*").alias("_months"), F.coalesce(F.sum("_notices"), F.lit(0)).alias("_notices"))
    return sums.filter("_hours > 0 and _removals > 0").select(
        "part_id", (12 * F.col("_hours") / F.col("_months")).alias("annual_fh"),
        (F.col("_hours") / F.col("_removals")).alias("fh_per_failure"),
        (12 * F.col("_notices") / F.col("_months")).alias("interruptions_per_year"))


def compare_options(options: DataFrame, reliability: DataFrame) -> DataFrame:
    """Options with their discounted cost over ten years and their place among the part's options of one currency."""
    known = options.join(reliability, "part_id")
    material = F.col("annual_fh") / F.col("fh_per_failure") * F.col("unit_price").cast("double")
    interruptions = F.col("interruptions_per_year") * COST_PER_INTERRUPTION
    yearly = F.transform(F.sequence(F.lit(YEARS), F.lit(1)), lambda y: (
        material * F.pow(1 + F.col("growth"), y - 1) + interruptions))
    order = Window.partitionBy("part_id", "currency").orderBy("npv_total_cost", "contract_id")
    return known.withColumn("npv_total_cost", L.discounted_sum(yearly, F.lit(DISCOUNT_RATE))).select(
        "part_id", "contract_id", "supplier_id", "currency", "unit_price", "growth", "annual_fh", "fh_per_failure",
        "interruptions_per_year", "npv_total_cost", F.row_number().over(order).alias("position"))


def as_scenarios(compared: DataFrame) -> DataFrame:
    """The options as life-cycle cost scenarios without ids; values too large for a scenario's columns become NULL."""
    per_failure = (F.col("interruptions_per_year") * COST_PER_INTERRUPTION * F.col("fh_per_failure") / F.col("annual_fh"))
    values = {"discount_rate": (F.lit(DISCOUNT_RATE), "decimal(5,4)"), "annual_fh": (F.col("annual_fh"), "decimal(10,1)"),
              "fh_per_failure": (F.col("fh_per_failure"), "decimal(10,1)"),
              "base_unit_price": (F.col("unit_price"), "decimal(14,4)"),
              "annual_esc_pct": (F.col("growth") * 100, "decimal(5,2)"),
              "interrupt_cost_per_event": (per_failure, "decimal(14,4)")}
    return compared.select(
        F.format_string("part %d under contract %d", "part_id", "contract_id").alias("scenario_name"), "part_id", "supplier_id",
        "contract_id", F.lit(YEARS).alias("horizon_years"), *[value.try_cast(kind).alias(name) for name, (value, kind) in values.items()])
