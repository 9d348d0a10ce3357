"""From raw documents to packed training sequences.

Five stages: drop texts in no known language, drop texts of poor quality, keep one document of each group of near copies,
mix the sources by weight, and pack what is left into sequences.  Every stage takes ``(spark, docs, data_dir)``, with the
documents that the stage before it kept, and all but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import additive_quality, bin_completion, centroid_language, pareto_mix, shingle_join
from tarmac.llm.id_joins import without_ids
from tarmac.sources.store import ensure_checkpoint_dir, shared_dir
from tarmac.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are close to no language learned from the column lang, or have no letters."""
    model = centroid_language.train(docs)
    return centroid_language.identify(docs, model, keep=COLUMNS).filter("not lang_rejected").select(COLUMNS)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the table labels, holds for poor."""
    ensure_checkpoint_dir(spark)
    features = additive_quality.measured(docs).checkpoint()
    model = additive_quality.train(features, read_table(spark, data_dir, "labels"))
    return additive_quality.score(docs, model, keep=COLUMNS).filter("quality_score >= 0.5").select(COLUMNS)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group linked by similar word shingles."""
    ensure_checkpoint_dir(spark)
    copies = shingle_join.similar_groups(docs.select("doc_id", "text")).filter("component_id <> doc_id")
    return without_ids(docs.select(COLUMNS), copies.select("doc_id").distinct().checkpoint())


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take every document as many times as the mix of sources wants it, up to three times."""
    mixed = pareto_mix.mix(docs.select(COLUMNS)).filter("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return bin_completion.pack(docs)


STAGES = [
    ("known language", known_language),
    ("good quality", good_quality),
    ("without near copies", without_near_copies),
    ("mixed sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table documents; what each one returns is stored in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
