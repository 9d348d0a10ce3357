"""Removal of lines that many documents share, such as menus, licence notes and signatures.

1. Hashes of all lines, 8 bytes each, are dealt to shards.  A shard streams them past two Bloom filters, of hashes seen once
   and of hashes seen twice; a hash that is already in the second one has come a third time and is suspected.
2. A small filter of the suspected hashes goes to all tasks.  Only lines that it holds are shuffled, as digests, to confirm
   that they repeat and to choose the document that keeps them.

The filters of a shard have a fixed size and the number of shards grows with the corpus, so memory does not.  False
suspicions cost a little shuffling and never change the result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tarmac.llm.shingles import WORD_SEPARATORS, span_hashes, text_blocks, word_spans
from tarmac.sources.store import ensure_checkpoint_dir

#: Shortest line, in code points and without white space at its ends, that counts as a repeat.
LEAST_LENGTH = 20
#: Documents that must share a line.
LEAST_DOCUMENTS = 3
#: Lines a shard expects, and bits of each of its two filters.
SHARD_LINES = 1 << 22
SHARD_BITS = 1 << 26
#: Most bits of the filter of suspected lines (32 MB).  Beyond 16 million of them, more lines are shuffled for nothing.
MOST_SUSPECT_BITS = 1 << 28
BITS_PER_SUSPECT = 16

BLANKS = " \t\n\v\f\r"
_FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]


def _bits(hashes: np.ndarray, size: int) -> list[np.ndarray]:
    """Positions of each hash in a filter of ``size`` bits, a power of two."""
    shift = np.uint64(64 - size.bit_length() + 1)
    return [((hashes * np.uint64(factor)) >> shift).astype(np.int64) for factor in _FACTORS]


class BloomFilter:
    """Set of 64-bit hashes that forgets none and now and then claims one too many."""

    def __init__(self, size: int, words: np.ndarray | None = None):
        self.size = size
        self.words = np.zeros(size // 64, dtype=np.uint64) if words is None else words

    def add(self, hashes: np.ndarray) -> None:
        for at in _bits(hashes, self.size):
            np.bitwise_or.at(self.words, at >> 6, np.uint64(1) << (at & 63).astype(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), dtype=bool)
        for at in _bits(hashes, self.size):
            found &= (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
        return found


def _line_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Long enough lines of each block of texts: row, first and last byte, hash; and the block's bytes."""
    for first, data, offsets in text_blocks(texts):
        start, end = word_spans(data, offsets, WORD_SEPARATORS)
        row = np.searchsorted(offsets, start, side="right") - 1
        # A line's key runs from the start of its first word to the end of its last one.
        line = np.searchsorted(np.flatnonzero(data == 0x0A), start) + row
        opens = np.append(True, line[1:] != line[:-1])[:len(start)]
        closes = np.append(opens[1:], True)[:len(start)]
        start, end, row = start[opens], end[closes], row[opens]
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = characters[end + 1] - characters[start] >= LEAST_LENGTH
        start, end, row = start[long], end[long], row[long]
        yield row + first, start, end, span_hashes(data, start, end), data


def _sharded_hashes(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = []
            for row, _, _, lines, _ in _line_hashes(batch.column(0)):
                order = np.lexsort((lines, row))
                own = np.append(True, (np.diff(lines[order]) != 0) | (np.diff(row[order]) != 0))[:len(order)]
                hashes.append(lines[order][own])  # each line once per document
            values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
            values = np.repeat(values, np.minimum(counts, LEAST_DOCUMENTS))  # more tell nothing new
            shard = (values % np.uint64(shards)).astype(np.int64)
            order = np.argsort(shard, kind="stable")
            present, at = np.unique(shard[order], return_index=True)
            packed = [part.tobytes() for part in np.split(values[order], at[1:])] if len(present) else []
            yield pa.RecordBatch.from_arrays([pa.array(present, pa.int64()), pa.array(packed, pa.binary())], names=["shard", "hashes"])

    return run


def _third_sightings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes that come a third time, from rows sorted by shard."""
    current = None
    for batch in batches:
        found = [np.empty(0, np.uint64)]
        for shard, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if shard != current:
                current, once, twice = shard, BloomFilter(SHARD_BITS), BloomFilter(SHARD_BITS)
            values, counts = np.unique(np.frombuffer(packed.as_buffer(), dtype=np.uint64), return_counts=True)
            seen = counts + once.holds(values) + twice.holds(values)
            found.append(values[seen >= LEAST_DOCUMENTS])
            twice.add(values[seen >= 2])
            once.add(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["hash"])


def suspected_lines(texts: DataFrame) -> BloomFilter:
    """Filter of the hashes of lines that seem to stand in at least LEAST_DOCUMENTS texts of the column ``text``."""
    spark = texts.sparkSession
    ensure_checkpoint_dir(spark)
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = 1 + characters // (LEAST_LENGTH * SHARD_LINES)
    dealt = texts.select("text").mapInArrow(_sharded_hashes(shards), "shard long, hashes binary")
    suspects = (dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(_third_sightings, "hash long")
                .distinct().checkpoint())
    size = min(MOST_SUSPECT_BITS, 1 << max(10, (BITS_PER_SUSPECT * suspects.count()).bit_length()))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.unique(np.concatenate(_bits(batch.column(0).to_numpy().view(np.uint64), size)))
            words, first = np.unique(at >> 6, return_index=True)
            values = np.bitwise_or.reduceat(np.uint64(1) << (at & 63).astype(np.uint64), first) if len(at) else at
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(values.view(np.int64))], names=["word", "bits"])

    # At most one row for each word of the filter reaches the driver.
    words = suspects.mapInArrow(positions, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = BloomFilter(size)
    found.words[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return found


def _key_digest(line: bytes) -> bytes:
    return hashlib.sha256(line.lower()).digest()  # bytes.lower changes A-Z alone


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Lines to drop: id of a document, and keys, the SHA-256 digests of its lines that a later document keeps."""
    suspects = documents.sparkSession.sparkContext.broadcast(suspected_lines(documents))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys = [], []
            for row, start, end, hashes, data in _line_hashes(batch.column(1)):
                for at in np.flatnonzero(suspects.value.holds(hashes)).tolist():
                    rows.append(int(row[at]))
                    keys.append(_key_digest(data[start[at]:end[at] + 1].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(keys, pa.binary())], names=["id", "key"])

    ids = documents.select(F.col("doc_id").alias("id"), "text").filter("id is not null")
    lines = ids.mapInArrow(run, StructType([ids.schema["id"], StructField("key", BinaryType())]))
    lines = lines.distinct().checkpoint()
    shared = lines.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("keeper")).filter(F.col("n") >= LEAST_DOCUMENTS)
    return lines.join(shared, "key").filter("id < keeper").groupBy("id").agg(F.collect_list("key").alias("keys"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Rows of ``documents`` (doc_id, text and any others) with `text` cleaned, and the columns n_lines and n_dropped.

    A line counts without white space at its ends and with A-Z as a-z.  Where at least three documents hold one of at least
    20 code points, only the document with the largest doc_id keeps it, as often as it has it there.  A null or empty text is
    one empty line.  Rows with the same doc_id count as one document; rows with a null doc_id keep all their lines.  Columns
    named n_lines and n_dropped are replaced.
    """
    names = [c for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    joined = rows.join(repeated_lines(documents), F.col("row.doc_id") == F.col("id"), "left").select(
        *[F.col("row").getField(c).alias(f"column_{i}") for i, c in enumerate(names)], F.col("text").alias("line_text"),
        F.col("keys").alias("dropped_keys"))
    added = [StructField("text", StringType()), StructField("n_lines", LongType()), StructField("n_dropped", LongType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column(len(names)), batch.column(len(names) + 1), strict=True):
                text, gone = text.as_py(), set(keys.as_py() or ())
                lines = text.split("\n")
                kept = [line for line in lines if not gone or _key_digest(line.strip(BLANKS).encode()) not in gone]
                texts.append("\n".join(kept))
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
            made = [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *made], names=[*names, *(f.name for f in added)])

    return joined.mapInArrow(run, StructType([documents.schema[c] for c in names] + added))
