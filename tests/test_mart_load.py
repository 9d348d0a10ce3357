"""Where loaded and quarantined rows end up, and what health checks say about missing rows."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import quality as Q
from tarmac.plans import quality_jobs as QJ
from tarmac.sources.schemas import MART_TABLES, SCHEMAS
from tarmac.sources.store import data_store, shared_dir
from tarmac.sources.tables import read_table


def test_rows_that_break_rules_are_quarantined_with_them(spark, data_root):
    """Prices made up for the test: one too large for its declared type, one without a currency, one sent twice."""
    source = os.path.join(data_root, "odd")
    data_dir = f"{shared_dir(spark)}/mart-load-test"
    for t in MART_TABLES:
        read_table(spark, source, t).limit(0 if t == "contract_prices" else 5).write.mode("overwrite").parquet(f"{data_dir}/{t}.parquet")
    spark.sql("""
        SELECT id AS contract_price_id, 1L AS contract_id, 2L AS part_id, DATE'2026-01-01' AS effective_from,
               CAST(NULL AS DATE) AS effective_to, CAST(price AS DECIMAL(20,4)) AS unit_price, currency
        FROM VALUES (1L, 5, 'USD'), (1L, 5, 'USD'), (2L, 123456789012345, 'USD'), (3L, 7, NULL), (4L, NULL, 'EURO') AS v(id, price, currency)
        """).write.mode("overwrite").parquet(f"{data_dir}/contract_prices.parquet")
    counts = {r.table_name: tuple(r)[1:] for r in QJ.mart_load(spark, data_dir).collect()}
    assert counts["contract_prices"] == (5, 1, 3, 1)
    stored = QJ.mart_rows(data_store(spark, data_dir), "contract_prices")
    assert {r.contract_price_id: (r.quarantined, r.rules) for r in stored.collect()} == {
        1: (False, []), 2: (True, ["overflow:unit_price=123456789012345.0000"]), 3: (True, ["not_null:currency"]),
        4: (True, ["max_length:currency"])}
    assert stored.schema["unit_price"].dataType.simpleString() == "decimal(14,4)"


def _parts(ids, **values):
    return ids.select(*[F.col("id").alias(f.name) if f.name == "part_id" else F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
                        for f in SCHEMAS["parts"].fields])


def test_rows_without_copies_stay_where_they_are_read(spark):
    ids = spark.range(0, 100, 1, 4).select(F.pmod(F.col("id") * 7, F.lit(1000)).alias("id"))
    rows = Q.loadable_rows("parts", _parts(ids, part_number="P"))
    places = [r.place for r in rows.withColumn("place", F.spark_partition_id()).orderBy("part_id").collect()]
    assert len(places) == 100 and len(set(places)) == 4
    assert all(len(set(places[first:first + 25])) == 1 for first in range(0, 100, 25))


@pytest.mark.parametrize("most_repeated", [Q.MOST_REPEATED, 3])
def test_copies_are_counted_whole(spark, monkeypatch, most_repeated):
    """Parts made up for the test: some sent three times, and pairs that differ only in which column is NULL."""
    monkeypatch.setattr(Q, "MOST_REPEATED", most_repeated)
    text = [f.name for f in SCHEMAS["parts"].fields if f.dataType.simpleString() == "string"][:2]
    raw = _parts(spark.range(10), **{text[0]: "P"}).union(_parts(spark.range(10), **{text[1]: "P"}))
    raw = raw.union(_parts(spark.range(5), **{text[0]: "P"})).union(_parts(spark.range(5), **{text[0]: "P"}))
    found = {(r.part_id, r[text[0]], r[text[1]]): r.copies for r in Q.loadable_rows("parts", raw).collect()}
    assert found == {(i, "P", None): 3 if i < 5 else 1 for i in range(10)} | {(i, None, "P"): 1 for i in range(10)}


def test_health_checks_name_missing_and_wrong_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert all(r.ok for r in QJ.health_checks(spark, data_dir).collect())
    store = data_store(spark, data_dir)
    fact = store.read(QJ.FACT_TABLE, QJ.FACT_SCHEMA)
    wrong = F.when(F.col("flight_id") == QJ.HOT_FLIGHT_ID, F.col("stability_score") + 1).otherwise(F.col("stability_score"))
    store.write(fact.withColumn("stability_score", wrong), QJ.FACT_TABLE)
    live = store.read(QJ.HJ.LIVE_TABLE, QJ.HJ.LIVE_SCHEMA)
    store.write(live.filter(F.col("flight_id") != QJ.HOT_FLIGHT_ID), QJ.HJ.LIVE_TABLE)
    try:
        failed = {r.check_name: r.expected - r.actual for r in QJ.run_health_checks(spark, data_dir).collect() if not r.ok}
        assert failed == {"hot_flight_score": -1, "live_rows": 1}
    finally:
        store.write(fact, QJ.FACT_TABLE)
        store.write(live, QJ.HJ.LIVE_TABLE)
