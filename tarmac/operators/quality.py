"""Data-quality checks that report offending values instead of failing a load.

Each check is one aggregation pass per table (counts of NULLs, over-long
strings, distinct values) or a grouped count per key, so checks scale with
the table and never collect rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tarmac.sources.schemas import SCHEMAS, length_limits, required_columns
from tarmac.sources.store import ensure_checkpoint_dir

# Different rows with copies, up to which their hashes are sent to every task; beyond, all rows are compared whole.
MOST_REPEATED = 2_000_000


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot_counts(row: DataFrame, names: list[str], table: str) -> DataFrame:
    """One-row frame of counts named '<column>__<rule>' to (table, column, rule, n) rows."""
    long = row.unpivot([], names, "_key", "n")
    parts = F.split(F.col("_key"), "__")
    return long.select(F.lit(table).alias("table_name"), parts[0].alias("column_name"),
                       parts[1].alias("rule"), F.col("n").cast("long").alias("n"))


def column_violations(table: str, df: DataFrame) -> DataFrame:
    """Per column and rule: NULLs in required columns, non-NULL strings over their limit."""
    aggs, names = [], []
    for c in required_columns(table):
        names.append(f"{c}__not_null")
        aggs.append(F.count_if(F.col(c).isNull()).alias(names[-1]))
    for c, limit in length_limits(table).items():
        names.append(f"{c}__max_length")
        aggs.append(F.count_if(F.length(c) > limit).alias(names[-1]))
    return _unpivot_counts(df.agg(*aggs), names, table).filter(F.col("n") > 0)


def rule_breaks(table: str, schema: StructType) -> Column:
    """Array of the rules a row of `schema` breaks, e.g. 'not_null:origin', 'max_length:stand', 'overflow:unit_price=1e20'."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in required_columns(table)]
    checks += [F.when(F.length(c) > n, F.lit(f"max_length:{c}")) for c, n in length_limits(table).items()]
    checks += [F.when(F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull(),
                      F.concat(F.lit(f"overflow:{f.name}="), F.col(f.name).cast("string")))
               for f in SCHEMAS[table].fields if schema[f.name].dataType != f.dataType]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def _with_copies(raw: DataFrame) -> DataFrame:
    """Every distinct row once, with `copies` = how often it came.

    Only a hash of each row is shuffled.  A row whose hash occurs once has no copy; the others are compared whole.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    row_hash = F.xxhash64(*raw.columns)
    repeated = (raw.select(row_hash.alias("_hash")).repartition("_hash").groupBy("_hash").agg(F.count("*").alias("_rows"))
                .filter("_rows > 1").select("_hash", F.lit(True).alias("_repeated")).checkpoint())
    if repeated.count() > MOST_REPEATED:
        return raw.groupBy(*raw.columns).agg(F.count("*").alias("copies"))
    marked = raw.withColumn("_hash", row_hash).join(F.broadcast(repeated), "_hash", "left")
    once = marked.filter("_repeated is null").select(*raw.columns, F.lit(1).cast("long").alias("copies"))
    return once.union(marked.filter("_repeated").groupBy(*raw.columns).agg(F.count("*").alias("copies")))


def loadable_rows(table: str, raw: DataFrame) -> DataFrame:
    """Every distinct row once, with its declared types, `copies` = how often it came and `rules` = those it breaks.

    A number too large for its declared type becomes NULL; the rule keeps it.
    """
    counted = _with_copies(raw).withColumn("rules", rule_breaks(table, raw.schema))
    return counted.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields], "copies", "rules")


def key_value(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_violations(table: str, df: DataFrame, cols: list[str], primary: bool) -> DataFrame:
    """Key values held by more than one row; for a primary key also rows with a NULL part."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    dups = (df.filter(complete).groupBy(*cols).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
            .select(key_value(cols).alias("key_value"), "n"))
    if primary:
        nulls = (df.agg(F.count_if(~complete).alias("n")).filter(F.col("n") > 0)
                 .select(F.lit(None).cast("string").alias("key_value"), "n"))
        dups = dups.unionByName(nulls)
    return dups.select(F.lit(table).alias("table_name"), F.lit(",".join(cols)).alias("key_columns"),
                       "key_value", F.col("n").cast("long").alias("n"))


def orphans(child_table: str, child: DataFrame, column: str, parent_table: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Non-NULL references absent from the parent key, with their row counts.

    References are counted before the anti join, so a value repeated in many
    child rows crosses the shuffle once per task.
    """
    counts = child.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("rows"))
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    missing = counts.join(keys, column, "left_anti")
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                          F.lit(parent_table).alias("parent_table"), F.col(column).cast("long").alias("value"),
                          "rows")


def _as_text(field: StructField) -> Column:
    number = isinstance(field.dataType, FloatType | DoubleType)
    value = F.col(field.name) + F.lit(0.0) if number else F.col(field.name)  # -0.0 becomes 0.0
    return value.cast("string").alias(field.name)


def profile(table: str, df: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    Rows become narrow (column, value) pairs that are counted map-side, so one small shuffle serves all columns.
    """
    values = df.select(*map(_as_text, df.schema)).unpivot([], df.columns, "column_name", "_value")
    counts = values.groupBy("column_name", "_value").agg(F.count("*").alias("_n"))
    # Columns of an empty table are listed too.
    every = df.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, df.columns))).alias("column_name"), F.lit(None).cast("string").alias("_value"),
        F.lit(0).cast("long").alias("_n"))
    return counts.unionByName(every).groupBy("column_name").agg(
        F.sum("_n").alias("rows"), F.sum(F.when(F.col("_value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("_value").alias("distinct_values"),
    ).select(F.lit(table).alias("table_name"), "column_name", "rows", "nulls", "distinct_values")
