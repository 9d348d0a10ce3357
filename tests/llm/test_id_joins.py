"""Joins by ids move only the texts that the ids may belong to."""

import pytest
from pyspark.sql import functions as F

from tarmac.llm import id_joins


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.range(20_000).select((F.col("id") * 7 - 900).alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    return rows.union(rows.limit(50)).union(spark.createDataFrame([(None, "no id"), (None, None)], "doc_id long, text string"))


@pytest.mark.parametrize("n_ids", [0, 1, 3_000])
@pytest.mark.parametrize("most_rows", [1 << 14, 1])
def test_results_equal_plain_joins(spark, texts, monkeypatch, n_ids, most_rows):
    monkeypatch.setattr(id_joins, "MOST_ROWS", most_rows)
    ids = spark.range(n_ids).select((F.col("id") * 14 - 900).alias("doc_id")).union(spark.createDataFrame([(None,)], "doc_id long"))
    for join, how in ((id_joins.with_ids, "left_semi"), (id_joins.without_ids, "left_anti")):
        found, plain = join(texts, ids), texts.join(ids, "doc_id", how)
        assert found.columns == texts.columns
        assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_most_texts_are_not_shuffled(spark, texts, tmp_path):
    """The join, which shuffles its rows, stands above the filter by the map of ids."""
    texts.write.parquet(str(tmp_path / "texts"))
    stored = spark.read.parquet(str(tmp_path / "texts"))
    ids = spark.range(500).select((F.col("id") * 14 - 900).alias("doc_id"))
    for join in (id_joins.with_ids, id_joins.without_ids):
        plan = join(stored, ids)._jdf.queryExecution().optimizedPlan().toString()
        lines = plan.splitlines()
        semi = next(i for i, line in enumerate(lines) if "Join LeftSemi" in line or "Join LeftAnti" in line)
        assert any("getbit" in line for line in lines[semi + 1:]), plan
