"""Passages that repeat the same words over and over, found in whole documents.

A run is a stretch of consecutive words with smallest period q, at least 24 words and three periods long, that neither
neighbouring word continues.  For every period p, a run of that period covers two places of the grid 0, p, 2p, ... that read
alike from there on.  So each place of each grid is compared with the next one: n/1 + n/2 + n/3 + ... pairs for n words, most
of which differ at once.  How far the others agree, forwards and backwards, is looked up in sorted suffixes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tarmac.llm.common_prefixes import CommonPrefixes

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Any run repeats this many words one period later, counted from its first place on the grid.
LEAST_REPEAT = 9
#: Words searched together, if documents are short; pairs of places compared at once.
BLOCK_WORDS = 100_000
PAIRS = 1 << 20

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _grids(bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods of all grids of all documents, in pieces of about PAIRS."""
    sizes = np.diff(bounds)
    periods = sizes // LEAST_PERIODS
    owner = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(owner)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    pairs = (sizes[owner] - 1) // period
    ends = np.cumsum(pairs)
    first = 0
    while first < len(owner):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + PAIRS, side="right")))
        some = pairs[first:last]
        step = np.repeat(period[first:last], some)
        number = np.arange(len(step)) - np.repeat(np.cumsum(some) - some, some)
        yield np.repeat(bounds[owner[first:last]], some) + number * step, step
        first = last


def find_runs(documents: list[np.ndarray]) -> list[np.ndarray]:
    """All runs of each document, an array of word numbers: rows of start, length and period, by start, then period."""
    # A word of its own behind every document keeps documents apart.
    most = max((int(words.max(initial=0)) for words in documents), default=0)
    words = np.concatenate([np.append(words, most + 1 + i) for i, words in enumerate(documents)])
    starts = np.concatenate([[0], np.cumsum([len(words) + 1 for words in documents])])
    bounds, n = starts, len(words)
    ahead, behind, found = CommonPrefixes(words), None, [np.empty((0, 3), dtype=np.int64)]
    for at, period in _grids(bounds):
        for i in range(3):  # most pairs end here
            alike = words[np.minimum(at + i, n - 1)] == words[np.minimum(at + i + period, n - 1)]
            at, period = at[alike], period[alike]
        forwards = ahead(at, at + period)
        least = np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        long = forwards > least - 2 * period
        at, period, forwards, least = at[long], period[long], forwards[long], least[long]
        if not len(at):
            continue
        behind = behind or CommonPrefixes(words[::-1])
        inner = np.flatnonzero(at > 0)
        backwards = np.zeros(len(at), dtype=np.int64)
        backwards[inner] = behind(n - at[inner], n - at[inner] - period[inner])
        length = backwards + period + forwards
        # The first place of the grid in a run speaks for it.
        run = (backwards < period) & (length >= least)
        found.append(np.stack([at - backwards, length, period], axis=1)[run])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a run's period give the same stretch again.
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    document = np.searchsorted(starts, runs[:, 0], side="right") - 1
    runs[:, 0] -= starts[document]
    return np.split(runs, np.searchsorted(document, np.arange(1, len(documents))))


def _repeats_itself(words: np.ndarray) -> bool:
    """Whether some LEAST_REPEAT words stand twice in a document, without which it has no run."""
    if len(words) < LEAST_WORDS:
        return False
    mixed, places = np.zeros(len(words) - LEAST_REPEAT + 1, dtype=np.uint64), len(words) - LEAST_REPEAT + 1
    for i in range(LEAST_REPEAT):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + words[i:i + places].astype(np.uint64) + np.uint64(1)
        mixed ^= mixed >> np.uint64(29)
    mixed.sort()
    return bool((mixed[1:] == mixed[:-1]).any())


def _numbered(words: list[str]) -> np.ndarray:
    numbers: dict[str, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))


def _kept(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of n words are left if every run keeps its first period only."""
    change = np.zeros(n + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def _searched(texts: pa.Array) -> Iterator[tuple[np.ndarray, str]]:
    """Runs and collapsed text of each text."""
    waiting: list[tuple[list[str], np.ndarray | None]] = []

    def search() -> Iterator[tuple[np.ndarray, str]]:
        suspects = [numbers for _, numbers in waiting if numbers is not None]
        runs = iter(find_runs(suspects) if suspects else [])
        for words, numbers in waiting:
            if numbers is None:
                yield np.empty((0, 3), dtype=np.int64), " ".join(words)
            else:
                own = next(runs)
                kept = _kept(len(words), own)
                yield own, " ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept).tolist()])

    size = 0
    for text in texts:
        words = WORD.findall(text.as_py() or "")
        numbers = _numbered(words)
        if size + len(words) > BLOCK_WORDS and waiting:
            yield from search()
            waiting, size = [], 0
        waiting.append((words, numbers if _repeats_itself(numbers) else None))
        size += len(words)
    yield from search()


def collapse_runs(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` with `text` collapsed, and `runs`: start, length and period in words, by start and period.

    Words are separated by white space and compared exactly.  A collapsed text keeps the first period of every run, and joins
    the words left by one space.  A null text has no words and becomes empty.  Repeated rows are searched one by one; a column
    named runs is replaced.
    """
    names = [c for c in documents.columns if c not in ("text", "runs")]
    rows = documents.select(*[F.col(f"`{c}`") for c in names], "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, texts = zip(*_searched(batch.column(len(names))), strict=True) if batch.num_rows else ((), ())
            rows = np.concatenate([np.empty((0, 3), dtype=np.int64), *runs])
            ends = np.concatenate([[0], np.cumsum([len(own) for own in runs])]).astype(np.int32)
            structs = pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(3)], fields=[pa.field(f.name, pa.int64()) for f in RUN])
            made = [pa.array(texts, pa.string()), pa.ListArray.from_arrays(pa.array(ends), structs)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *made], names=[*names, "text", "runs"])

    added = [StructField("text", StringType()), StructField("runs", ArrayType(RUN))]
    return rows.mapInArrow(run, StructType([rows.schema[c] for c in names] + added))


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with the most repetitions, and digests of all runs and of the collapsed text."""
    found = collapse_runs(documents.select("doc_id", "text"))
    # Products compare length / period exactly; the first of equals stays.
    strongest = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run.length * best.period > best.length * run.period, run).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat(listed, F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
