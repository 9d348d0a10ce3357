"""Document fingerprints from threshold-scaled sketches.

A text's sketch keeps every word-shingle hash below a fixed fraction of the hash range.  The same hashes survive in
every text, so sketches of a page and of a whole book can be compared, their union is the sketch of the texts taken
together, and overlap estimates both resemblance and containment.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shingles import shingle_hashes

#: Share of all shingle hashes that a sketch keeps.
FRACTION = 0.25
#: Bytes per kept hash: enough to tell the shingles of two texts apart.
HASH_BYTES = 6


def sketch(hashes: np.ndarray, fraction: float = FRACTION) -> np.ndarray:
    """The hashes below ``fraction`` of the range; the smallest one alone where a text has none below it."""
    kept = hashes[:np.searchsorted(hashes, np.uint64(int(fraction * 2**64)))]
    return (kept if len(kept) else hashes[:1]) >> np.uint64(64 - 8 * HASH_BYTES)


def encode(kept: np.ndarray) -> str:
    """A sketch as text; the empty sketch is the empty string."""
    return base64.b64encode(kept.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:].tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    """The sketch that ``encode`` wrote."""
    packed = np.frombuffer(base64.b64decode(fingerprint), dtype=np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(packed), 8), dtype=np.uint8)
    wide[:, 8 - HASH_BYTES:] = packed
    return wide.view(">u8").ravel().astype(np.uint64)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two texts taken together (shingles across their seam aside)."""
    return np.union1d(a, b)


def _common(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all shingles of both texts; 1 for two texts without words."""
    if not len(a) and not len(b):
        return 1.0
    common = _common(a, b)
    return common / (len(a) + len(b) - common)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second one has; 1 where the first has no words."""
    return _common(a, b) / len(a) if len(a) else 1.0


def _with_successors(documents: DataFrame, chunks: int) -> DataFrame:
    """Deal documents out in runs of neighbouring ids, each followed by a copy of the next run's first document.

    Runs are cut at ids found by approximate quantiles, so only these ids (one per run) pass through the driver.
    Columns: chunk, extra (the copied row), doc_id, text.
    """
    cuts = documents.agg(
        F.percentile_approx("doc_id", [i / chunks for i in range(chunks + 1)], 10 * chunks).alias("ids"),
        F.max("doc_id").alias("last"), F.count(F.when(F.col("doc_id").isNull(), 1)).alias("nulls")).first()
    heads = np.array(sorted({*(cuts["ids"] or []), *([] if cuts["last"] is None else [cuts["last"]])}), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def runs(ids):
        """The run of each id, counted from the largest; a run's first document also closes the run before it."""
        values = ids.fillna(0).to_numpy(dtype=np.int64)
        place = np.searchsorted(heads, values)
        own = np.where(ids.isna(), max(len(heads) - 1, 0), len(heads) - 1 - place)
        is_head = ~ids.isna().to_numpy() & (heads[np.minimum(place, len(heads) - 1)] == values if len(heads) else False)
        before = np.where(own == 0, max(len(heads) - 1, 0), own - 1)
        return type(ids)([[a, b] if h else [a] for a, b, h in zip(own, before, is_head, strict=True)])

    placed = documents.select("doc_id", "text", F.posexplode(runs(F.col("doc_id"))).alias("copy", "chunk"))
    if not len(heads):  # no ids at all: the first row follows the last one
        placed = placed.unionByName(documents.limit(1).select("doc_id", "text", F.lit(1).alias("copy"),
                                                              F.lit(0).alias("chunk")))
    return placed.select("chunk", (F.col("copy") > 0).alias("extra"), "doc_id", "text")


def fingerprint_documents(documents: DataFrame, chunks: int | None = None) -> DataFrame:
    """Fingerprint every text and an edited version of it that ends in the beginning of the next document.

    The last third (rounded down) of a text's characters gives way to as many first characters of the next document in
    descending doc_id order, or to all of it; the first document follows the last.  A null text counts as empty, rows
    without doc_id come last, repeated rows follow each other.  A text without words has an empty fingerprint.
    """
    spark = documents.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks or 8 * partitions

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # a document whose successor comes with the next row
        for batch in batches:
            out: dict[str, list] = {name: [] for name in names}
            rows = list(zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True))
            sketches = [sketch(h) for h in shingle_hashes(batch.column(3))]
            edited, firsts = [], []
            for (chunk, extra, doc_id, text), kept in zip(rows, sketches, strict=True):
                text = text or ""
                if waiting and waiting[0] == chunk:
                    _, own_id, own_text, own = waiting
                    tail = len(own_text) // 3
                    edited.append(own_text[:len(own_text) - tail] + text[:tail])
                    firsts.append((own_id, len(own_text), own, kept))
                waiting = None if extra else (chunk, doc_id, text, kept)
            changed = [sketch(h) for h in shingle_hashes(pa.array(edited, pa.large_string()))]
            for (own_id, n, own, following), text, new in zip(firsts, edited, changed, strict=True):
                values = (own_id, n, hashlib.sha256(text.encode()).hexdigest(), encode(own), encode(new),
                          resemblance(own, new), resemblance(own, following), containment(own, new))
                for name, value in zip(names, values, strict=True):
                    out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, schema=arrow)

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next",
             "contained_in_edited"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 3]
    arrow = pa.schema(list(zip(names, kinds, strict=True)))
    ordered = (
        _with_successors(documents.select("doc_id", "text"), chunks)
        .repartition(partitions, "chunk")
        .sortWithinPartitions("chunk", "extra", F.col("doc_id").desc_nulls_last(), "text")
    )
    return ordered.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                              "edited_fingerprint string, near_edited double, near_next double, "
                              "contained_in_edited double")
