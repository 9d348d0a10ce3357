"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed two- and three-byte grams of its letters.  Each language's training vectors are
clustered into a few centroids; a text gets the language of the centroid with the highest cosine, and is rejected when
even that one is much farther away than the texts it was made from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from tarmac.llm.batches import add_columns
from tarmac.llm.shingles import text_blocks
from tarmac.sources.store import ensure_checkpoint_dir

#: Size of the hashed gram space.
DIMENSIONS = 4096
#: Training texts per language, about; the fit uses no more, however large the table.
TEXTS_PER_LANGUAGE = 1000
CENTROIDS = 3
#: A text is rejected below this share of the cosine that 99 % of a centroid's own texts reach.
REJECT_SHARE = 0.4
#: Grams from which a text is held to the full cosine.
FULL_LENGTH = 1000
#: Vectors weighted at once, as that takes several copies of them (16 KB each).
VECTORS_AT_ONCE = 128
#: What a text without letters is said to be written in.
UNDETERMINED = "und"


def _letters() -> np.ndarray:
    """Every byte as a letter: a-z for either case, bytes of other scripts as they are, one blank for the rest."""
    table = np.zeros(256, dtype=np.uint32)
    table[ord("a"):ord("z") + 1] = table[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    table[128:] = np.arange(128, 256)
    return table


_LETTERS = _letters()


def gram_counts(texts: pa.Array) -> np.ndarray:
    """One row of gram counts per text; a text without letters has only zeros."""
    out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for first, data, offsets in text_blocks(texts):
        if len(data) < 3:
            data = np.concatenate([data, np.full(3, 32, dtype=np.uint8)])
        a = _LETTERS[data]
        pairs = a[:-1] * np.uint32(256) + a[1:]
        shift = np.uint32(32 - DIMENSIONS.bit_length() + 1)
        two = (pairs * np.uint32(0x9E3779B1)) >> shift
        three = ((pairs[:-1] * np.uint32(256) + a[2:]) * np.uint32(0x85EBCA6B)) >> shift
        blank_two, blank_three = pairs == 0, (pairs[:-1] == 0) | (pairs[1:] == 0)
        two[blank_two], three[blank_three] = 0, 0
        for row, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), first):
            if end > start:
                out[row] = np.bincount(two[start:end], minlength=DIMENSIONS)
                out[row] += np.bincount(three[start:max(end - 1, start)], minlength=DIMENSIONS)
    out[:, 0] = 0
    return out


def _normalised(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    languages: np.ndarray  # of each centroid
    nearest_allowed: np.ndarray  # cosine of each centroid below which a text is rejected

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and rejection of every text."""
        languages, scores, rejected = [], [], []
        for start in range(0, len(texts), 1024):  # bounds the dense vectors in memory
            part = texts[start:start + 1024]
            counts = gram_counts(part)
            similar = np.concatenate([_normalised(np.log1p(counts[i:i + VECTORS_AT_ONCE]) * self.idf) @ self.centroids.T
                                      for i in range(0, len(part), VECTORS_AT_ONCE)])
            best = similar.argmax(axis=1)
            score = similar[np.arange(len(best)), best]
            none = np.array([not _has_letter(t) for t in part.to_pylist()], dtype=bool)
            languages.append(np.where(none, UNDETERMINED, self.languages[best]))
            scores.append(np.where(none, 0.0, np.clip(score, 0, 1)))
            length = np.minimum(np.sqrt(counts.sum(axis=1) / FULL_LENGTH), 1)  # few grams can't come near a centroid
            rejected.append(none | (score < self.nearest_allowed[best] * length))
        if not languages:
            return np.empty(0, dtype=object), np.empty(0), np.empty(0, dtype=bool)
        return np.concatenate(languages), np.concatenate(scores), np.concatenate(rejected)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _clusters(vectors: np.ndarray, k: int) -> np.ndarray:
    """Spherical k-means from seeds that lie far apart."""
    seeds = [_normalised(vectors.mean(axis=0, keepdims=True))[0]]
    while len(seeds) < min(k, len(vectors)):
        seeds.append(vectors[(vectors @ np.array(seeds).T).max(axis=1).argmin()])
    centres = np.array(seeds)
    for _ in range(10):
        own = (vectors @ centres.T).argmax(axis=1)
        centres = np.array([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
        centres = _normalised(centres)
    return centres


def _counts(table: pa.Table) -> np.ndarray:
    """Gram counts of the sampled texts of one language, in the order of their ids; texts without letters are left out."""
    packed = table.sort_by([("doc_id", "ascending"), ("counts", "ascending")])["counts"]
    counts = np.empty((len(packed), DIMENSIONS), dtype=np.uint32)
    for row, value in enumerate(packed):
        counts[row] = np.frombuffer(value.as_buffer(), dtype=np.uint32)
    known = counts.any(axis=1)
    return counts if known.all() else counts[known]


def _frequencies(table: pa.Table) -> pa.Table:
    """In how many sampled texts of one language each gram occurs."""
    counts = _counts(table)
    found = (counts > 0).sum(axis=0, dtype=np.int64)
    return pa.table({"texts": pa.array([len(counts)], pa.int64()), "found": pa.array([found.tobytes()], pa.binary())})


def _centroids(table: pa.Table, idf: np.ndarray) -> pa.Table:
    """Centroids of one language, with the cosine below which each rejects a text."""
    counts = _counts(table)
    centres, allowed = np.empty((0, DIMENSIONS), np.float32), []
    if len(counts):
        vectors = counts.astype(np.float32)
        del counts
        np.log1p(vectors, out=vectors)
        vectors *= idf
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        centres = _clusters(vectors, CENTROIDS)
        similar = vectors @ centres.T
        nearest = similar.argmax(axis=1)
        allowed = [REJECT_SHARE * float(np.quantile(similar[nearest == i, i], 0.01)) if (nearest == i).any() else 0.0
                   for i in range(len(centres))]
    return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(centres), pa.string()),
                     "place": pa.array(range(len(centres)), pa.int32()),
                     "centroid": pa.array([c.astype(np.float32).tobytes() for c in centres], pa.binary()),
                     "allowed": pa.array(allowed, pa.float64())})


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn from columns doc_id, text and lang: about ``per_language`` texts of each language, picked by hashed id.

    Every value of lang is learned, each clustered in a task of its own; the model holds three centroids of 16 KB a language.
    Rows without lang or text teach nothing.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    labelled = labelled.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    # One row per language; every task holds the model's centroids of all languages anyway.
    share = F.broadcast(labelled.groupBy("lang").agg((F.lit(per_language) / F.count("*")).alias("share")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    packed = add_columns(
        labelled.join(share, "lang").filter(draw < F.col("share")), "text", StructType().add("counts", "binary"),
        lambda texts: [pa.array([row.astype(np.uint32).tobytes() for row in gram_counts(texts)], pa.binary())],
        keep=["doc_id", "lang"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("doc_id"))  # bounds ids that repeat
    sample = packed.withColumn("place", place).filter(F.col("place") <= 2 * per_language).drop("place").checkpoint()
    found = sample.groupBy("lang").applyInArrow(_frequencies, "texts long, found binary").collect()
    texts = sum(row["texts"] for row in found)
    idf = np.log((1 + texts) / (1 + sum(np.frombuffer(row["found"], dtype=np.int64) for row in found)))
    idf = idf.astype(np.float32) + 1
    rows = sample.groupBy("lang").applyInArrow(
        lambda table: _centroids(table, idf), "lang string, place int, centroid binary, allowed double").collect()
    if not rows:
        return LanguageModel(np.ones(DIMENSIONS, np.float32), np.zeros((1, DIMENSIONS), np.float32),
                             np.array([UNDETERMINED], dtype=object), np.zeros(1))
    rows.sort(key=lambda row: (row["lang"], row["place"]))
    return LanguageModel(idf, np.array([np.frombuffer(row["centroid"], dtype=np.float32) for row in rows]),
                         np.array([row["lang"] for row in rows], dtype=object), np.array([row["allowed"] for row in rows]))


def identify(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """Add lang_pred, lang_score (cosine, 0 to 1) and lang_rejected to every row, from its whole text.

    A null text and one without any letter are `und` with score 0, and rejected.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("lang_score", DoubleType()),
                        StructField("lang_rejected", BooleanType())])

    def compute(texts: pa.Array) -> list[pa.Array]:
        languages, scores, rejected = model.predict(texts)
        return [pa.array(languages.tolist(), pa.string()), pa.array(scores.astype(float)), pa.array(rejected)]

    return add_columns(documents, "text", added, compute, keep=keep)
