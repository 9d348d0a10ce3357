"""Training-data jobs over stored tables: each takes ``(spark, data_dir)`` and returns one row per document, page or query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import additive_quality, bin_completion, centroid_language, curve_search, fraction_sketch, line_blocks
from tarmac.llm import line_dedup, pareto_mix, recurrent_lm, shingle_join, token_alignment, url_filter
from tarmac.llm.batches import id_remainder
from tarmac.sources.store import ensure_checkpoint_dir
from tarmac.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every 20th one."""
    return curve_search.nearest_neighbours(read_table(spark, data_dir, "embeddings"), every=20, k=20)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness."""
    return fraction_sketch.fingerprint_documents(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return line_blocks.extract_main_text(read_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the ids: doc_id, held_out, score, predicted."""
    ensure_checkpoint_dir(spark)
    features = additive_quality.measured(read_table(spark, data_dir, "documents")).checkpoint()
    labels = read_table(spark, data_dir, "labels").filter(id_remainder("doc_id", 3) != 1)
    scored = additive_quality.score_measured(features, additive_quality.train(features, labels))
    return scored.select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a language model of six sevenths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = recurrent_lm.score_documents(documents, documents.filter(id_remainder("doc_id", 7) != 2))
    return scored.select("doc_id", (id_remainder("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    mixed = pareto_mix.mix(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the ids: doc_id, held_out, lang_pred, score, rejected."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = centroid_language.train(documents.filter(id_remainder("doc_id", 3) != 1))
    return centroid_language.identify(documents, model, keep=["doc_id"]).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to allow or block each page by its URL."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a word-shingle similarity of 0.8 or more."""
    return shingle_join.similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's pieces in sequences of 2048 tokens."""
    return bin_completion.pack(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses because a later one keeps them, and a digest of what is left."""
    cleaned = line_dedup.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    return token_alignment.alignment_counts(read_table(spark, data_dir, "documents").select("doc_id", "text"))
