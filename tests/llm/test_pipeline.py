"""The corpus pipeline stage by stage on the smallest tables."""

import corpus_pipeline


def test_stages_keep_columns_and_act(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    sizes = [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf001).write.parquet(str(tmp_path / str(number)))
        before, docs = docs, spark.read.parquet(str(tmp_path / str(number)))
        sizes.append(docs.count())
        if number < 4:
            assert docs.columns == corpus_pipeline.COLUMNS
        if name == "good quality":
            left = {r.doc_id for r in docs.collect()}
            assert not [d for d, good in labels.items() if good and d not in left]
            assert sum(d in left for d, good in labels.items() if not good) <= 2
    assert sizes[1] == sizes[0] > sizes[2] > sizes[3]
    assert before.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
