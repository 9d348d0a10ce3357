"""Packing tokenised documents into sequences of fixed length by bin completion.

Documents are cut only where they are longer than a sequence.  What the packing needs to know of all pieces is how many
there are of each length, a table no longer than a sequence.  From it, branch and bound completes one sequence after the
other around the longest piece left, and applies each filling as often as the counts allow.  The last sequences, where
what is left over gathers, are then searched together for a packing that needs fewer of them.  Spark deals the pieces, put
in order of length, to the places of these fillings.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.ranking import with_positions
from tarmac.sources.store import ensure_checkpoint_dir

CAPACITY = 2048
#: Id that ends every document.
END_ID = 0
#: Fillings tried for one sequence before the best one found so far is taken.
MAX_TRIALS = 2000
#: Last sequences that are packed anew together, and pieces placed in that search before it gives up.
LAST_SEQUENCES, LAST_TRIALS = 12, 200_000

#: How the vocabulary's tokenizer splits a text before it looks for tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks_path: str):
    import tiktoken

    with open(ranks_path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.splitext(ranks_path)[0] + ".json", encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _patient_encoding(ranks_path: str):
    """The same tokenizer in a library that is slower, but takes any text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json")


def token_ids(text: str | None, ranks_path: str) -> np.ndarray:
    """A document's ids, with the end id behind them; a null text counts as empty.

    Tokens added to the vocabulary, such as <|endoftext|>, have one id wherever they stand in a text.
    """
    try:
        ids = _encoding(ranks_path).encode(text or "", allowed_special="all")
    except ValueError:  # the splitting pattern gives up on very long runs of white space
        ids = _patient_encoding(ranks_path).encode(text, add_special_tokens=False).ids
    return np.array([*ids, END_ID], dtype="<u4")


def cut_documents(documents: DataFrame, ranks_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every document and cut those longer than ``capacity``: doc_id, piece, start, length, ids_crc32.

    All pieces of a cut document but the first are full.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(text.as_py(), ranks_path)
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(end - capacity, 0)
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.int32() if i == 1 else pa.int64()) for i in range(5)], names=names)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_filling(counts: np.ndarray, room: int) -> list[int]:
    """Lengths, longest first, that fill ``room`` best with the pieces counted.

    Depth-first search that tries the longest piece that fits first, so the first solution is the best-fit one.  A branch
    ends when not even all its pieces could waste less than the best filling so far; a filling with one longer piece
    dominates those that put shorter ones in its place.
    """
    left = counts.copy()
    best: list[int] = []
    waste, trials = room, 0
    lengths = np.arange(len(counts))

    def search(free: int, longest: int, chosen: list[int]) -> None:
        nonlocal best, waste, trials
        if free < waste:
            best, waste = chosen.copy(), free
        options = np.flatnonzero(left[:min(free, longest) + 1])[::-1]
        if not len(options) or free - min(free, int((lengths[options] * left[options]).sum())) >= waste:
            return
        for length in options.tolist():
            if waste == 0 or trials >= MAX_TRIALS:
                return
            trials += 1
            left[length] -= 1
            search(free - length, length, [*chosen, length])
            left[length] += 1

    search(room, room, [])
    return best


def packed_into(pieces: list[int], sequences: int, capacity: int) -> list[list[int]] | None:
    """The pieces in so many sequences, or None if there is no way or LAST_TRIALS do not find one.

    Branches over the fillings around the longest piece left.  A branch ends when its sequences waste more than all may
    together; a filling that has room for one more piece is dominated by the one that takes it.
    """
    trials = 0

    def fillings(left: list[int], start: int, room: int, waste: int) -> Iterator[list[int]]:
        """Places in ``left`` of pieces that fill the room up to the waste."""
        nonlocal trials
        tried = 0
        if room - sum(left[start:]) > waste:
            return
        for i in range(start, len(left)):
            if left[i] <= room and left[i] != tried and trials < LAST_TRIALS:
                trials, tried = trials + 1, left[i]
                for others in fillings(left, i + 1, room - left[i], waste):
                    yield [i, *others]
        if room <= waste:
            yield []

    def search(left: list[int], sequences: int, waste: int) -> list[list[int]] | None:
        if not left:
            return []
        if waste < 0 or not sequences:
            return None
        longest, others = left[0], left[1:]
        for chosen in fillings(others, 0, capacity - longest, waste):
            filling = [longest, *[others[i] for i in chosen]]
            rest = [length for i, length in enumerate(others) if i not in chosen]
            free = capacity - sum(filling)
            if rest and rest[-1] <= free:
                continue
            found = search(rest, sequences - 1, waste - free)
            if found is not None:
                return [filling, *found]
        return None

    return search(sorted(pieces, reverse=True), sequences, sequences * capacity - sum(pieces))


def plan_fillings(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Fillings (lengths) and how often each is used, until every counted piece has its place."""
    left, plan = counts.copy(), []
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        left[longest] -= 1
        filling = [longest, *best_filling(left, capacity - longest)]
        left[longest] += 1
        lengths, uses = np.unique(filling, return_counts=True)
        times = int((left[lengths] // uses).min())
        left[lengths] -= uses * times
        plan.append((filling, times))
    last: list[list[int]] = []
    while plan and len(last) < LAST_SEQUENCES:
        filling, times = plan.pop()
        taken = min(times, LAST_SEQUENCES - len(last))
        last += [filling] * taken
        if taken < times:
            plan.append((filling, times - taken))
    while last and (fewer := packed_into([piece for filling in last for piece in filling], len(last) - 1, capacity)):
        last = fewer
    return plan + [(filling, 1) for filling in last]


def _places(plan: list[tuple[list[int], int]], counts: np.ndarray) -> np.ndarray:
    """Runs of pieces in order of length: position of the first one, its sequence, and the run's offset there."""
    following = np.concatenate([[0], np.cumsum(counts)[:-1]])
    runs, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            runs.append((following[length], sequence, offset))
            following[length] += times
            offset += length
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 3)


def pack(documents: DataFrame, ranks_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack every document: doc_id, piece, start, length, ids_crc32, sequence_id and offset, one row per piece.

    ``ranks_path`` is the vocabulary's rank file, by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR; the JSON file
    of the same name beside it lists the added tokens.  Repeated rows are packed as often as they come.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = cut_documents(documents, ranks_path, capacity).checkpoint()
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():  # at most one row per length
        counts[length] = count
    places = _places(plan_fillings(counts, capacity), counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(position):
        import pandas as pd

        at = position.to_numpy() - 1
        run = places[np.searchsorted(places[:, 0], at, side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + at - run[:, 0], "offset": run[:, 2]})

    ordered = with_positions(pieces, ["length", "doc_id", "piece", "ids_crc32"])
    return ordered.withColumn("_place", place("position")).select(*pieces.columns, "_place.sequence_id", "_place.offset")
