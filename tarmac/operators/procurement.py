"""Part reliability, contract prices and life-cycle cost of supplier options."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import lcc as L

# Discount rates of the sensitivity grid: 0.00, 0.02, ..., 0.20.
SENSITIVITY_RATES = [i / 50 for i in range(11)]
# Supplier options named by the last word of a scenario name.
OPTIONS = ["baseline", "alternative", "aggressive"]
BASELINE_SUFFIX = " baseline"


# -- reliability -------------------------------------------------------------------

def part_reliability(usage: DataFrame) -> DataFrame:
    """Mean flight hours between unscheduled removals (MTBUR) per part.

    Sums stay decimal until the single division, so summation order cannot
    change the result.
    """
    agg = usage.groupBy("part_id").agg(
        F.sum("flight_hours").alias("_fh"), F.sum("removals").cast("long").alias("removals"))
    fh = F.col("_fh").cast("double")
    return agg.select(
        "part_id", fh.alias("fh"), "removals",
        F.when(F.col("removals") != 0, fh / F.col("removals")).alias("fh_per_failure"),
    )


def monthly_fleet_usage(usage: DataFrame) -> DataFrame:
    agg = usage.groupBy("aircraft_family", "year_month").agg(
        F.count_distinct("part_id").alias("parts"),
        F.sum("flight_hours").cast("double").alias("flight_hours"),
        F.sum("flight_cycles").cast("double").alias("flight_cycles"),
        F.sum("removals").cast("long").alias("removals"),
    )
    return agg.withColumn(
        "removals_per_1000_fh",
        F.when(F.col("flight_hours") != 0, F.lit(1000.0) * F.col("removals") / F.col("flight_hours")))


def rolling_mtbur(usage: DataFrame, months: int = 12) -> DataFrame:
    """Trailing-window hours, removals and MTBUR per part and month.

    The window is a range over a month index, so missing months add nothing;
    a part has at most one row per month, which bounds each window partition
    by the months the table spans.
    """
    idx = F.year("year_month") * 12 + F.month("year_month")
    w = Window.partitionBy("part_id").orderBy(idx).rangeBetween(-(months - 1), 0)
    fh = F.sum("flight_hours").over(w).cast("double")
    rem = F.sum("removals").over(w).cast("long")
    out = usage.select("part_id", "year_month", fh.alias("fh_12m"), rem.alias("removals_12m"),
                       F.count("*").over(w).cast("int").alias("months"))
    return out.select("part_id", "year_month", "fh_12m", "removals_12m",
                      F.when(F.col("removals_12m") != 0, F.col("fh_12m") / F.col("removals_12m")).alias("mtbur_12m"),
                      "months")


# -- contract prices ---------------------------------------------------------------

def avg_contract_price(prices: DataFrame, contracts: DataFrame) -> DataFrame:
    """Unweighted mean price per (part, supplier), ignoring dates, currency and discount.

    Prices are summed exactly and divided once.
    """
    j = prices.select("contract_id", "part_id", "unit_price").join(
        contracts.select("contract_id", "supplier_id"), "contract_id")
    return j.groupBy("part_id", "supplier_id").agg(
        (F.sum("unit_price").cast("double") / F.count("unit_price")).alias("avg_price"), F.count("*").alias("price_rows"))


def maintenance_cost_per_fh(reliability: DataFrame, avg_price: DataFrame, parts: DataFrame,
                            suppliers: DataFrame) -> DataFrame:
    r = reliability.filter(F.col("fh_per_failure").isNotNull()).select("part_id", "fh_per_failure")
    j = (r.join(avg_price.select("part_id", "supplier_id", "avg_price"), "part_id")
         .join(parts.select("part_id", "part_number"), "part_id")
         .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id"))
    return j.select(
        "part_id", "supplier_id", "part_number", "supplier_name", "fh_per_failure", "avg_price",
        F.when(F.col("fh_per_failure") != 0, F.col("avg_price") / F.col("fh_per_failure")).alias("dmc_per_fh"),
    )


def price_as_of(prices: DataFrame, d) -> DataFrame:
    """Price in force on date `d` per (contract, part); latest start, then highest id, wins."""
    day = F.lit(d).cast("date")
    live = prices.filter(
        (F.col("effective_from") <= day)
        & (F.col("effective_to").isNull() | (day <= F.col("effective_to")))
        & F.col("unit_price").isNotNull()
    )
    pick = F.max_by(F.struct("contract_price_id", "unit_price", "currency"),
                    F.struct("effective_from", "contract_price_id"))
    return live.groupBy("contract_id", "part_id").agg(pick.alias("_p")).select(
        "contract_id", "part_id", "_p.contract_price_id", "_p.unit_price", "_p.currency")


def price_escalation(prices: DataFrame) -> DataFrame:
    """Change from each price period to the next within a (contract, part) series."""
    w = Window.partitionBy("contract_id", "part_id").orderBy("effective_from", "contract_price_id")
    p = prices.select(
        "contract_price_id", "contract_id", "part_id", "effective_from",
        F.col("unit_price").cast("double").alias("unit_price"),
        F.lag(F.col("unit_price").cast("double")).over(w).alias("prev_price"),
        F.lag("effective_from").over(w).alias("_prev_from"),
        F.row_number().over(w).alias("_rn"),
    ).filter(F.col("_rn") > 1)
    return p.select(
        "contract_price_id", "contract_id", "part_id", "prev_price", "unit_price",
        F.when(F.col("prev_price") != 0, (F.col("unit_price") / F.col("prev_price") - 1) * 100).alias("escalation_pct"),
        F.datediff("effective_from", "_prev_from").cast("int").alias("days_between"),
    )


def month_index(d) -> F.Column:
    return F.year(d) * 12 + F.month(d)


def price_period_conflicts(prices: DataFrame) -> DataFrame:
    """Pairs of periods of one (contract, part) whose inclusive date ranges overlap.

    Periods are spread over the calendar months they cover, up to the latest
    period start in the table (no overlap can begin later), and joined on
    (contract, part, month).  A pair is kept only in the month its overlap
    begins, so it appears once, and candidates are limited to periods sharing
    a month.
    """
    p = prices.select("contract_price_id", "contract_id", "part_id", "effective_from", "effective_to")
    last_start = prices.agg(F.max("effective_from")).first()[0]
    if last_start is None:
        return p.sparkSession.createDataFrame(
            [], "contract_id bigint, part_id bigint, price_id_a bigint, price_id_b bigint, overlap_days int")
    cap = F.least(F.coalesce("effective_to", F.lit(last_start)), F.lit(last_start))
    p = p.withColumn(
        "_m", F.explode(F.when(cap >= F.col("effective_from"),
                               F.sequence(month_index("effective_from"), month_index(cap)))))
    a = p.select(*[F.col(c).alias(f"a_{c}") for c in p.columns])
    b = p.select(*[F.col(c).alias(f"b_{c}") for c in p.columns]).hint("merge")
    start = F.greatest("a_effective_from", "b_effective_from")
    far = F.lit("9999-12-31").cast("date")
    end = F.least(F.coalesce("a_effective_to", far), F.coalesce("b_effective_to", far))
    j = a.join(
        b,
        (F.col("a_contract_id") == F.col("b_contract_id")) & (F.col("a_part_id") == F.col("b_part_id"))
        & (F.col("a__m") == F.col("b__m")) & (F.col("a_contract_price_id") < F.col("b_contract_price_id"))
        & (start <= end) & (F.col("a__m") == month_index(start)),
    )
    both_open = F.col("a_effective_to").isNull() & F.col("b_effective_to").isNull()
    return j.select(
        F.col("a_contract_id").alias("contract_id"), F.col("a_part_id").alias("part_id"),
        F.col("a_contract_price_id").alias("price_id_a"), F.col("b_contract_price_id").alias("price_id_b"),
        F.when(~both_open, F.datediff(end, start) + 1).cast("int").alias("overlap_days"),
    )


def effective_price(lines: DataFrame, prices: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attach to each order line the price in force on its order date, as `contract_price`.

    `lines` has the keys (contract_id and part_id unless named), po_date and any columns to keep; `prices` has the keys,
    effective_from, effective_to, unit_price and optionally contract_price_id, with inclusive ends.  Among prices in force
    the latest start wins, then the highest contract_price_id.

    Prices and lines are sorted together per key and the latest price is carried forward.  Only lines whose latest price
    has ended may need an older one that still runs: they alone are joined to their key's prices, month by month.
    """
    keys = keys or ["contract_id", "part_id"]
    complete = " and ".join(f"{c} is not null" for c in [*keys, "po_date"])
    rank = ["contract_price_id"] if "contract_price_id" in prices.columns else []
    price = F.struct("effective_from", *rank, "effective_to", "unit_price")
    starts = prices.filter("effective_from is not null").select(*keys, price.alias("_price"))
    line = F.struct(*[F.col(c) for c in lines.columns])
    events = lines.filter(complete).select(*keys, F.col("po_date").alias("_day"), line.alias("_line")).unionByName(
        starts.select(*keys, F.col("_price.effective_from").alias("_day"), "_price"), allowMissingColumns=True)
    # On one day prices come before lines, in the order in which they win.
    order = Window.partitionBy(*keys).orderBy("_day", F.col("_line").isNotNull(), "_price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = events.withColumn("_latest", F.last("_price", ignorenulls=True).over(order)).filter("_line is not null")
    ended = F.coalesce(F.col("_latest.effective_to") < F.col("_day"), F.lit(False))
    priced = carried.filter(~ended).select("_line.*", F.col("_latest.unit_price").alias("contract_price"))

    late = carried.filter(ended).select(*keys, "_day", "_line")
    days = late.select(*keys, "_day").distinct()
    # Only a price that ends after a later one does can still run when that later one has ended.
    later = Window.partitionBy(*keys).orderBy(F.desc("_price")).rowsBetween(Window.unboundedPreceding, -1)
    outlasting = (starts.withColumn("_end", F.coalesce("_price.effective_to", F.lit("9999-12-31").cast("date")))
                  .withColumn("_later_end", F.min("_end").over(later)).filter("_end > _later_end"))
    last_day = days.groupBy(*keys).agg(F.max("_day").alias("_last"))
    months = F.sequence(month_index("_price.effective_from"), month_index(F.least("_end", "_last")))
    running = (outlasting.join(last_day, keys).filter("_price.effective_from <= least(_end, _last)")
               .select(*keys, "_price", "_end", F.explode(months).alias("_month")))
    found = (days.withColumn("_month", month_index("_day")).join(running.hint("merge"), [*keys, "_month"])
             .filter("_price.effective_from <= _day and _day <= _end")
             .groupBy(*keys, "_day").agg(F.max("_price").alias("_found")))
    older = late.join(found, [*keys, "_day"], "left").select(
        "_line.*", F.col("_found.unit_price").alias("contract_price"))
    without_key = lines.filter(~F.coalesce(F.expr(complete), F.lit(False))).withColumn(
        "contract_price", F.lit(None).cast(prices.schema["unit_price"].dataType))
    return priced.unionByName(older).unionByName(without_key)


def priced_purchase_lines(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Order lines with the contract price of their own currency on the order date (NULL if there is none)."""
    return effective_price(
        lines.select("po_line_id", "po_id", "supplier_id", "contract_id", "part_id", "po_date", "currency", "unit_price",
                     "quantity"),
        prices.filter("unit_price is not null"), ["contract_id", "part_id", "currency"])


def overcharges(priced: DataFrame) -> DataFrame:
    """Priced order lines charged above their contract price, with the amount to claim back."""
    amount = (F.col("unit_price") - F.col("contract_price")) * F.col("quantity")
    return priced.filter("unit_price > contract_price").select(
        "po_line_id", "po_id", "supplier_id", "part_id", "po_date", "currency", "unit_price", "contract_price",
        amount.cast("decimal(28,6)").alias("overcharge"))


# -- life-cycle cost ---------------------------------------------------------------

def lcc_cashflows(scenarios: DataFrame, with_discount: bool = False) -> DataFrame:
    """One row per scenario and year 1..horizon_years (none when the horizon is below 1)."""
    f = L.failures_per_year()
    y = scenarios.select("*", F.explode(L.years()).alias("year"))
    y = y.withColumn("_f", f)
    cols = [
        "scenario_id", "scenario_name", "part_id", "supplier_id",
        F.col("year").cast("int").alias("year"),
        F.col("_f").alias("failures_per_year"),
        L.unit_price_year(F.col("year")).alias("unit_price_year"),
        (F.col("_f") * L.unit_price_year(F.col("year"))).alias("material_cost"),
        (F.col("_f") * F.col("interrupt_cost_per_event").cast("double")).alias("interrupt_cost"),
        L.total_cost(F.col("_f"), F.col("year")).alias("total_cost"),
    ]
    out = y.select(*cols, F.col("discount_rate").cast("double").alias("_r"))
    if with_discount:
        out = out.withColumn("discount_factor", F.lit(1.0) / F.pow(F.lit(1.0) + F.col("_r"), F.col("year")))
        out = out.withColumn("discounted_total_cost", F.col("total_cost") * F.col("discount_factor"))
    return out.drop("_r")


def lcc_npv(scenarios: DataFrame, f=None) -> DataFrame:
    """NPV per scenario with a horizon of at least one year; the scenario's columns are kept."""
    f = L.failures_per_year() if f is None else f
    return scenarios.filter(L.has_horizon()).withColumn("npv_total_cost", L.npv(f))


def lcc_report(npv: DataFrame, parts: DataFrame, suppliers: DataFrame) -> DataFrame:
    j = (npv.select("scenario_id", "scenario_name", "part_id", "supplier_id", "npv_total_cost")
         .join(parts.select("part_id", "part_number"), "part_id")
         .join(suppliers.select("supplier_id", "supplier_name"), "supplier_id"))
    return j.select("scenario_id", "scenario_name", "part_number", "supplier_name", "npv_total_cost").orderBy(
        F.asc_nulls_last("npv_total_cost"), F.asc("scenario_id"))


def annual_profile(cashflows: DataFrame) -> DataFrame:
    """Year x option matrix of undiscounted cost per part (largest if an option repeats)."""
    option = F.element_at(F.split(F.col("scenario_name"), " "), -1)
    c = cashflows.withColumn("_opt", option).filter(F.col("_opt").isin(OPTIONS))
    return c.groupBy("part_id", "year").agg(
        *[F.max(F.when(F.col("_opt") == o, F.col("total_cost"))).alias(o) for o in OPTIONS])


def baselines(npv: DataFrame) -> DataFrame:
    """Each part's baseline scenario: named '... baseline', with an NPV, lowest id."""
    b = npv.filter(F.col("scenario_name").endswith(BASELINE_SUFFIX) & F.col("npv_total_cost").isNotNull())
    return b.groupBy("part_id").agg(
        F.min_by(F.struct("scenario_id", "npv_total_cost", *[c for c in npv.columns if c not in
                                                              ("part_id", "scenario_id", "npv_total_cost")]),
                 "scenario_id").alias("_base"))


def npv_delta(npv: DataFrame) -> DataFrame:
    base = baselines(npv).select("part_id", F.col("_base.scenario_id").alias("_base_id"),
                                 F.col("_base.npv_total_cost").alias("baseline_npv"))
    others = npv.filter(F.col("npv_total_cost").isNotNull()).join(base, "part_id")
    others = others.filter(F.col("scenario_id") != F.col("_base_id"))
    return others.select(
        "part_id", "scenario_id", "scenario_name", "npv_total_cost", "baseline_npv",
        F.round(F.col("npv_total_cost") - F.col("baseline_npv"), 2).alias("npv_delta"),
    )


def _pair_inputs(prefix: str, struct_col: str | None = None) -> list:
    src = (lambda c: F.col(f"{struct_col}.{c}")) if struct_col else F.col
    return [
        src("_f").alias(f"{prefix}f"),
        src("base_unit_price").cast("double").alias(f"{prefix}price"),
        src("annual_esc_pct").cast("double").alias(f"{prefix}esc"),
        src("interrupt_cost_per_event").cast("double").alias(f"{prefix}interrupt"),
        src("horizon_years").alias(f"{prefix}horizon"),
    ]


def breakeven_rates(scenarios: DataFrame) -> DataFrame:
    """Rate in [0, 1] at which each alternative's NPV equals its part's baseline NPV.

    An alternative whose NPV is NULL has a row with NULL results.
    """
    # Whether a scenario has an NPV does not depend on its own discount rate here.
    s = (scenarios.filter(L.has_horizon())
         .withColumn("npv_total_cost", L.npv(L.failures_per_year(), F.lit(0.0)))
         .withColumn("_f", L.failures_per_year()))
    base = baselines(s)
    others = s.join(base, "part_id").filter(F.col("scenario_id") != F.col("_base.scenario_id"))
    pairs = others.select("part_id", "scenario_id", *_pair_inputs("a_"), *_pair_inputs("b_", "_base"))
    # The yearly cost differences are computed once per pair; each rate then costs one pass.
    pairs = pairs.select("part_id", "scenario_id", L.pair_cost_differences().alias("_diffs"))

    pairs = L.with_smallest_root(pairs, "_diffs", "breakeven_rate")
    return pairs.select("part_id", "scenario_id", "breakeven_rate",
                        L.discounted_sum(F.col("_diffs"), F.lit(0.0)).alias("delta_at_zero"))


def sensitivity_grid(scenarios: DataFrame) -> DataFrame:
    s = scenarios.filter(L.has_horizon()).withColumn(
        "rate", F.explode(F.array(*[F.lit(r) for r in SENSITIVITY_RATES])))
    return s.select("scenario_id", "rate", L.npv(L.failures_per_year(), F.col("rate")).alias("npv_total_cost"))


def npv_from_observed(scenarios: DataFrame, reliability: DataFrame) -> DataFrame:
    obs = reliability.select("part_id", F.col("fh_per_failure").alias("observed_fh_per_failure")).filter(
        F.col("observed_fh_per_failure").isNotNull() & (F.col("observed_fh_per_failure") != 0))
    s = scenarios.filter(L.has_horizon()).join(obs, "part_id")
    f = L.failures_per_year(fh_per_failure=F.col("observed_fh_per_failure"))
    return s.select("scenario_id", "part_id", "observed_fh_per_failure",
                    L.npv(f).alias("npv_total_cost_observed"))


def cheapest_option(npv: DataFrame) -> DataFrame:
    n = npv.filter(F.col("npv_total_cost").isNotNull())
    pick = F.min_by(F.struct("scenario_id", "scenario_name", "supplier_id", "npv_total_cost"),
                    F.struct("npv_total_cost", "scenario_id"))
    return n.groupBy("part_id").agg(pick.alias("_c"), F.count("*").alias("options")).select(
        "part_id", "_c.scenario_id", "_c.scenario_name", "_c.supplier_id", "_c.npv_total_cost", "options")


def load_scenarios(existing: DataFrame | None, params: DataFrame, parts: DataFrame,
                   suppliers: DataFrame) -> DataFrame:
    """Rows of `params` to add to the stored scenarios.

    Rows whose part or supplier is unknown are rejected; a name already stored
    or repeated in the load keeps the stored row, then the lowest scenario_id;
    NULL names never conflict; ids already stored are skipped, so a reload
    adds nothing.
    """
    c = (params.join(parts.select("part_id"), "part_id", "left_semi")
         .join(suppliers.select("supplier_id"), "supplier_id", "left_semi"))
    if existing is not None:
        c = (c.join(existing.select("scenario_id"), "scenario_id", "left_anti")
             .join(existing.select("scenario_name"), "scenario_name", "left_anti"))
    first = c.groupBy("scenario_name").agg(F.min("scenario_id").alias("scenario_id"))
    named = c.filter(F.col("scenario_name").isNotNull()).join(first, ["scenario_name", "scenario_id"], "left_semi")
    return named.unionByName(c.filter(F.col("scenario_name").isNull())).select(*params.columns)


# -- interruptions and purchase orders ---------------------------------------------

def annual_interruptions(interruptions: DataFrame) -> DataFrame:
    """Events, delay minutes and cancellations per part and calendar year.

    `interruptions` has (part_id, event_date, delay_minutes, cancellation).
    """
    return interruptions.groupBy("part_id", F.year("event_date").alias("year")).agg(
        F.count("*").alias("events"),
        F.sum(F.col("delay_minutes").cast("double")).alias("delay_minutes"),
        F.count_if(F.coalesce(F.col("cancellation"), F.lit(False))).alias("cancellations"),
    )


def supplier_performance(lines: DataFrame) -> DataFrame:
    """Spend and on-time delivery rate per supplier and currency.

    `lines` has (supplier_id, currency, line_value, promised_date,
    delivered_date); undelivered lines have a NULL delivered_date.
    """
    delivered = F.col("delivered_date").isNotNull()
    on_time = delivered & (F.col("delivered_date") <= F.col("promised_date"))
    agg = lines.groupBy("supplier_id", "currency").agg(
        F.count("*").alias("lines"),
        F.sum(F.col("line_value").cast("double")).alias("spend"),
        F.count_if(on_time).alias("_on_time"),
        F.count_if(delivered).alias("_delivered"),
    )
    return agg.select("supplier_id", "currency", "lines", "spend",
                      F.when(F.col("_delivered") > 0, F.col("_on_time") / F.col("_delivered")).alias("on_time_rate"))
