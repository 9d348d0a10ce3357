"""Life-cycle cost (LCC) column expressions.

With f = annual_fh / fh_per_failure (failures a year) and y = 1..horizon:

    unit_price_year(y) = base_unit_price * (1 + annual_esc_pct / 100) ** (y - 1)
    total_cost(y)      = f * (unit_price_year(y) + interrupt_cost_per_event)
    NPV(r)             = sum_y total_cost(y) / (1 + r) ** y

Escalation is a percent, the discount rate a fraction, and interruption cost
does not escalate.  Everything is computed in double.  The NPV of a scenario
is a row-local fold over its years (a higher-order `aggregate`), so it needs
no explode, no shuffle and no join; the yearly rows are produced only when a
query asks for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _d(name: str) -> Column:
    return F.col(name).cast("double")


def failures_per_year(annual_fh: str = "annual_fh", fh_per_failure: Column | str = "fh_per_failure") -> Column:
    """annual_fh / fh_per_failure; NULL when the divisor is NULL or 0."""
    div = fh_per_failure.cast("double") if isinstance(fh_per_failure, Column) else _d(fh_per_failure)
    return F.when(div != 0, _d(annual_fh) / div)


def has_horizon() -> Column:
    return F.col("horizon_years") >= 1


def years() -> Column:
    """Years 1..horizon_years, or NULL (no rows after explode) when the horizon is below 1."""
    return F.when(has_horizon(), F.sequence(F.lit(1), F.col("horizon_years")))


def unit_price_year(year: Column) -> Column:
    return _d("base_unit_price") * F.pow(F.lit(1.0) + _d("annual_esc_pct") / 100.0, year - 1)


def total_cost(f: Column, year: Column) -> Column:
    return f * unit_price_year(year) + f * _d("interrupt_cost_per_event")


def npv(f: Column, rate: Column | None = None) -> Column:
    """NPV over years 1..horizon_years at `rate` (default: the scenario's discount_rate).

    NULL when the horizon is below 1 or any input is NULL.
    """
    r = _d("discount_rate") if rate is None else rate

    def add(acc: Column, y: Column) -> Column:
        return acc + total_cost(f, y) / F.pow(F.lit(1.0) + r, y)

    return F.when(has_horizon(), F.aggregate(F.sequence(F.lit(1), F.col("horizon_years")), F.lit(0.0), add))


def pair_cost_differences() -> Column:
    """Yearly undiscounted cost of the `a_*` scenario minus the `b_*` one, latest year first.

    Years run over the longer horizon; a scenario past its own horizon costs 0.
    """

    def side(prefix: str, y: Column) -> Column:
        f = F.col(f"{prefix}f")
        cost = f * F.col(f"{prefix}price") * F.pow(F.lit(1.0) + F.col(f"{prefix}esc") / 100.0, y - 1) \
            + f * F.col(f"{prefix}interrupt")
        return F.when(y <= F.col(f"{prefix}horizon"), cost).otherwise(F.lit(0.0))

    horizon = F.greatest("a_horizon", "b_horizon")
    return F.reverse(F.transform(F.sequence(F.lit(1), horizon), lambda y: side("a_", y) - side("b_", y)))


def discounted_sum(latest_first: Column, rate: Column) -> Column:
    """sum_y c_y / (1 + rate)^y for yearly values given latest year first (Horner's rule)."""
    v = F.lit(1.0) / (F.lit(1.0) + rate)
    return F.aggregate(latest_first, F.lit(0.0), lambda acc, c: (acc + c) * v)


#: A cost difference of two scenarios changes sign at most twice while both run, once when the shorter one ends, and once
#: after that: each side is a constant plus one exponential.
MOST_SIGN_CHANGES = 4


def _without_first_change(series: Column) -> Column:
    """Multiply each yearly value by its distance in years from the first sign change, or NULL if there is none.

    The result is a multiple of the slope of the discounted sum (times a power of the rate), so its roots lie between
    those of the sum, and it has one sign change less.
    """
    def scan(acc: Column, i: Column) -> Column:
        sign = F.signum(F.get(series, i))
        change = acc["at"].isNull() & (acc["last"] * sign < 0)
        return F.struct(F.when(sign != 0, sign).otherwise(acc["last"]).alias("last"),
                        F.when(change, i.cast("double")).otherwise(acc["at"]).alias("at"))

    start = F.struct(F.lit(0.0).alias("last"), F.lit(None).cast("double").alias("at"))
    found = F.aggregate(F.sequence(F.lit(0), F.size(series) - 1), start, scan)["at"]
    return F.get(F.transform(F.array(found), lambda at: F.when(
        at.isNotNull(), F.transform(series, lambda x, i: x * (at - 0.5 - i)))), 0)


def _roots_between(series: Column, points: Column, steps: int) -> Column:
    """Rates at which the discounted sum is zero, given sorted rates with at most one root between neighbours."""
    def value(rate: Column) -> Column:
        return discounted_sum(series, rate)

    def vanishes(rate: Column) -> Column:
        """Zero but for rounding: also true where the curve only touches zero."""
        return F.abs(value(rate)) <= 1e-13 * discounted_sum(F.transform(series, F.abs), rate)

    def root(i: Column) -> Column:
        low, high = F.get(points, i), F.get(points, i + 1)

        def halve(acc: Column, _: Column) -> Column:
            middle = (acc["a"] + acc["b"]) / 2
            left = F.signum(value(middle)) != acc["sign"]
            return F.struct(F.when(left, acc["a"]).otherwise(middle).alias("a"),
                            F.when(left, middle).otherwise(acc["b"]).alias("b"), acc["sign"].alias("sign"))

        start = F.struct(low.alias("a"), high.alias("b"), F.signum(value(low)).alias("sign"))
        return F.when(vanishes(low), low).when(
            high.isNotNull() & (F.signum(value(low)) * F.signum(value(high)) < 0),
            F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve)["a"])

    return F.filter(F.transform(F.sequence(F.lit(0), F.size(points) - 1), root), lambda r: r.isNotNull())


def with_smallest_root(df: DataFrame, series: str, out: str, lo: float = 0.0, hi: float = 1.0,
                       steps: int = 46) -> DataFrame:
    """Add `out` = smallest rate in [lo, hi] at which the discounted sum of `series` is zero, or NULL if there is none.

    `series` names a column of yearly values, latest year first.  Every root is found, however close to the next one:
    series with ever fewer sign changes are derived from it, the last of which has no root; from there back, the roots
    of each series part the interval so that at most one root of the one before lies in each part.  `steps` halvings
    of the interval reach about 1e-14.
    """
    names = [series]
    for level in range(1, MOST_SIGN_CHANGES + 1):
        names.append(f"_series{level}")
        df = df.withColumn(names[-1], _without_first_change(F.col(names[-2])))
    none = F.array().cast("array<double>")
    df = df.withColumn("_roots", none)
    for name in reversed(names):
        points = F.array_sort(F.concat(F.array(F.lit(lo), F.lit(hi)), F.col("_roots")))
        df = df.withColumn("_points", points).withColumn(
            "_roots", F.coalesce(_roots_between(F.col(name), F.col("_points"), steps), none))
    return df.withColumn(out, F.array_min("_roots")).drop("_roots", "_points", *names[1:])
