"""Quality jobs, the typed mart load, health checks and the full mart refresh.

The SQL statements of the checks are generated from the same declared rules
(`tarmac.sources.schemas`) the Spark jobs use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from tarmac.operators import quality as Q
from tarmac.operators import stability as ST
from tarmac.plans import history_jobs as HJ
from tarmac.plans import procurement_jobs as PJ
from tarmac.plans import stability_jobs as SJ
from tarmac.plans import staffing_jobs as STJ
from tarmac.sources.schemas import (
    FACT_PRIMARY_KEY,
    FACT_SCHEMA,
    FACT_TABLE,
    FOREIGN_KEYS,
    MART_TABLES,
    PRIMARY_KEYS,
    SCHEMAS,
    UNIQUE_KEYS,
    length_limits,
    required_columns,
)
from tarmac.sources.store import Store, data_store
from tarmac.sources.tables import read_table, read_with_wide_numbers

HOT_FLIGHT_ID = 1000000000000
CHECK_TOLERANCE = 1e-6


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _key_specs() -> list[tuple[str, list[str], bool]]:
    specs = [(t, cols, True) for t, cols in PRIMARY_KEYS.items()]
    specs += [(t, cols, False) for t, keys in UNIQUE_KEYS.items() for cols in keys]
    return specs


# -- reference SQL, generated from the declared rules ------------------------------

def _column_violations_sql() -> str:
    parts = []
    for t in MART_TABLES:
        for c in required_columns(t):
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n FROM {t}")
        for c, n in length_limits(t).items():
            parts.append(f"SELECT '{t}', '{c}', 'max_length', "
                         f"count(*) FILTER (WHERE length({c}) > {n})::BIGINT FROM {t}")
    return "SELECT * FROM (\n" + "\nUNION ALL ".join(parts) + "\n) WHERE n > 0"


def _key_violations_sql() -> str:
    parts = []
    specs = _key_specs() + [("fact_flight_stability", FACT_PRIMARY_KEY, True)]
    for t, cols, primary in specs:
        src = "fact" if t == FACT_TABLE else t
        complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
        value = "concat_ws('|', " + ", ".join(f"CAST({c} AS VARCHAR)" for c in cols) + ")"
        parts.append(f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, {value} AS key_value, "
                     f"count(*)::BIGINT AS n FROM {src} WHERE {complete} GROUP BY {', '.join(cols)} "
                     f"HAVING count(*) > 1")
        if primary:
            parts.append(f"SELECT '{t}', '{','.join(cols)}', NULL, count(*)::BIGINT FROM {src} "
                         f"WHERE NOT ({complete}) HAVING count(*) > 0")
    return SJ.METRICS_CTE + "\n" + "\nUNION ALL ".join(parts)


def _orphan_rows_sql() -> str:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
                     f"{col} AS value, count(*)::BIGINT AS rows FROM {child} WHERE {col} IS NOT NULL AND {col} "
                     f"NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL) GROUP BY {col}")
    return "\nUNION ALL ".join(parts)


def _table_profile_sql() -> str:
    parts = []
    for t in MART_TABLES:
        for c in SCHEMAS[t].fieldNames():
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows, "
                         f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
                         f"count(DISTINCT {c})::BIGINT AS distinct_values FROM {t}")
    return "\nUNION ALL ".join(parts)


def _mart_load_sql() -> str:
    parts = []
    for t in MART_TABLES:
        breaks = [f"{c} IS NULL" for c in required_columns(t)]
        breaks += [f"length({c}) > {n}" for c, n in length_limits(t).items()]
        parts.append(
            f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t})::BIGINT AS rows_read, "
            f"((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT "
            f"AS rows_duplicate, (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) WHERE "
            f"{' OR '.join(breaks)})::BIGINT AS rows_quarantined"
        )
    body = "\nUNION ALL ".join(parts)
    return (f"SELECT table_name, rows_read, rows_duplicate, rows_quarantined, "
            f"(rows_read - rows_duplicate - rows_quarantined)::BIGINT AS rows_loaded FROM (\n{body}\n)")


COLUMN_VIOLATIONS_SQL = _column_violations_sql()
KEY_VIOLATIONS_SQL = _key_violations_sql()
ORPHAN_ROWS_SQL = _orphan_rows_sql()
TABLE_PROFILE_SQL = _table_profile_sql()
MART_LOAD_SQL = _mart_load_sql()

HEALTH_CHECKS_SQL = SJ.METRICS_CTE + f""",
e AS (
  SELECT 'history_open_versions' AS check_name, (SELECT count(DISTINCT flight_id) FROM flight_changes)::DOUBLE AS v
  UNION ALL SELECT 'live_rows', (SELECT count(DISTINCT flight_id) FROM flight_changes)::DOUBLE
  UNION ALL SELECT 'fact_rows', (SELECT count(DISTINCT flight_id) FROM flight_changes)::DOUBLE
  UNION ALL SELECT 'hot_flight_score', (SELECT stability_score FROM fact WHERE flight_id = {HOT_FLIGHT_ID})
  UNION ALL SELECT 'npv_rows', (SELECT count(*) FROM lcc_scenarios WHERE horizon_years >= 1)::DOUBLE
)
SELECT check_name, v AS expected, v AS actual, v IS NOT NULL AS ok FROM e
"""


# -- jobs ------------------------------------------------------------------------------

def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, data_dir, t) for t in MART_TABLES}


def column_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([Q.column_violations(t, df) for t, df in _tables(spark, data_dir).items()])


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    frames = [Q.key_violations(t, tables[t], cols, primary) for t, cols, primary in _key_specs()]
    fact = SJ._fact(spark, data_dir)
    frames.append(Q.key_violations(FACT_TABLE, fact, FACT_PRIMARY_KEY, True))
    return _union(frames)


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _tables(spark, data_dir)
    return _union([Q.orphans(c, tables[c], col, p, tables[p], pcol) for c, col, p, pcol in FOREIGN_KEYS])


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _union([Q.profile(t, df) for t, df in _tables(spark, data_dir).items()])


def load_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw table into a typed stored table; quarantine rule-breaking rows.

    Exact repeats are dropped.  Each table is written once, as `mart_<table>`, with its quarantined rows and the rules they
    break in a partition of their own, and the rows are counted while they are written.
    """
    store = data_store(spark, data_dir)
    stats = []
    for t in MART_TABLES:
        rows = Q.loadable_rows(t, read_with_wide_numbers(spark, data_dir, t)).withColumn("quarantined", F.size("rules") > 0)
        counts = Observation()
        counted = rows.observe(counts, F.coalesce(F.sum("copies"), F.lit(0)).alias("read"), F.count(F.lit(1)).alias("distinct"),
                               F.count_if("quarantined").alias("quarantined"))
        store.write(counted.drop("copies"), f"mart_{t}", ["quarantined"])
        n = counts.get
        stats.append((t, n["read"], n["read"] - n["distinct"], n["quarantined"], n["distinct"] - n["quarantined"]))
    return spark.createDataFrame(
        stats, "table_name string, rows_read bigint, rows_duplicate bigint, rows_quarantined bigint, "
               "rows_loaded bigint")


def mart_rows(store: Store, table: str) -> DataFrame:
    """Stored rows of a raw table, with `quarantined` and the `rules` that quarantined ones break."""
    flags = StructType([StructField("rules", ArrayType(StringType())), StructField("quarantined", BooleanType())])
    return store.read(f"mart_{table}", StructType(SCHEMAS[table].fields + flags.fields))


def mart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_mart(spark, data_dir)


def run_health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored history, live, fact and NPV tables with expectations from the raw inputs.

    Each side of a check is one global aggregate (a single number), so the
    report is five small rows.  Failures are reported (ok = false), never
    raised; a missing stored table or row gives a NULL actual.
    """
    store = data_store(spark, data_dir)
    changes = read_table(spark, data_dir, "flight_changes")
    scenarios = read_table(spark, data_dir, "lcc_scenarios")

    def scalar(df: DataFrame, expr) -> float | None:
        value = df.agg(expr.cast("double")).first()[0]
        return None if value is None else float(value)

    def stored(name: str, schema, expr, condition=None) -> float | None:
        if not store.exists(name):
            return None
        df = store.read(name, schema)
        return scalar(df.filter(condition) if condition is not None else df, expr)

    flights = scalar(changes, F.count_distinct("flight_id"))
    hot_fact = ST.stability_fact(ST.flight_metrics(changes.filter(F.col("flight_id") == HOT_FLIGHT_ID)))
    checks = [
        ("history_open_versions", flights,
         stored(HJ.HISTORY_TABLE, HJ.STORED_HISTORY_SCHEMA, F.count("*"), F.col("valid_to").isNull())),
        ("live_rows", flights, stored(HJ.LIVE_TABLE, HJ.LIVE_SCHEMA, F.count("*"))),
        ("fact_rows", flights, stored(FACT_TABLE, FACT_SCHEMA, F.count("*"))),
        ("hot_flight_score", scalar(hot_fact, F.max("stability_score")),
         stored(FACT_TABLE, FACT_SCHEMA, F.max("stability_score"), F.col("flight_id") == HOT_FLIGHT_ID)),
        ("npv_rows", scalar(scenarios, F.count_if(F.col("horizon_years") >= 1)),
         stored(PJ.NPV_TABLE, None, F.count("*"))),
    ]
    rows = [
        (name, e, a, a is not None and e is not None and abs(e - a) <= CHECK_TOLERANCE)
        for name, e, a in checks
    ]
    return spark.createDataFrame(rows, "check_name string, expected double, actual double, ok boolean")


def health_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health checks over the stored tables, building any that are missing first."""
    store = data_store(spark, data_dir)
    if not store.exists(HJ.HISTORY_TABLE):
        HJ.flight_history_build(spark, data_dir)
    if not store.exists(HJ.LIVE_TABLE):
        HJ.store_live_state(spark, data_dir)
    if not store.exists(FACT_TABLE):
        SJ.refresh_stability_fact(spark, data_dir)
    if not store.exists(PJ.NPV_TABLE):
        PJ.refresh_lcc_report(spark, data_dir)
    return run_health_checks(spark, data_dir)


def mart_refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the whole mart in dependency order and report its health checks.

    Load and validate raw tables, build history, store live state, refresh the
    stability fact, the staffing gap and the LCC report, then check.  Any
    stage that raises stops the later ones; every stored table is replaced
    whole, and the checks report rather than raise.
    """
    load_mart(spark, data_dir)
    HJ.flight_history_build(spark, data_dir)
    HJ.store_live_state(spark, data_dir)
    SJ.refresh_stability_fact(spark, data_dir)
    STJ.staffing_gap_refresh(spark, data_dir)
    PJ.refresh_lcc_report(spark, data_dir)
    return run_health_checks(spark, data_dir)
