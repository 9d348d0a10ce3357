"""Which tokens of two tokenizers stand for the same text, and how often each pair of tokens meets in a corpus.

Tokenizer A is a byte-level BPE of the library tokenizers, B a sentencepiece model.  Both see a text with one space before it.
The character offsets that A reports and the spans that B reports are the coarse cuts; tokens that end inside a character are
put in place by the bytes they stand for.  A text whose tokens of either kind don't give back its bytes has no alignment.

No token of either kind reaches past a single space into the next word, so both end before it.  A text's alignment is that of
its words in a row, and a word that many texts share is tokenised once for all of them, as far as a task remembers it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources.store import ensure_checkpoint_dir

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Text, in characters, whose links are counted together before they leave a task.
PACKET_CHARACTERS = 8 << 20
#: Different words tokenised as one text.
WORDS_AT_ONCE = 1 << 14
#: Different words after which a task forgets those it knows, and the characters in them.
KNOWN_WORDS, KNOWN_CHARACTERS = 1 << 19, 8 << 20
#: Documents whose links are sorted together.
DOCUMENTS_AT_ONCE = 32
#: Places before a single space, and words that are followed and preceded by such places wherever they stand.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
PLAIN_WORD = re.compile(r" (?!\s)[^▁]*(?<!\s)")


def _byte_level_alphabet() -> dict[str, int]:
    """Characters in which a byte-level vocabulary writes bytes: printable ones as they are, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(0x100 + i): byte for i, byte in enumerate(others)}


class Alignment(NamedTuple):
    """Token ids of both kinds, the byte behind each token, and the bytes behind which tokens of both kinds end."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    cuts: np.ndarray


_NOTHING = Alignment(*[np.empty(0, dtype=np.int64)] * 5)


class Words(NamedTuple):
    """Alignments of many words: tokens of A and B and groups of each, groups as text, and links in one run per word."""

    sizes: np.ndarray
    listed: list[str]
    links: np.ndarray
    link_ends: np.ndarray

    def followed_by(self, more: Words) -> Words:
        return Words(np.concatenate([self.sizes, more.sizes]), self.listed + more.listed, np.concatenate([self.links, more.links]),
                     np.concatenate([self.link_ends, more.link_ends + len(self.links)]))


_NO_WORDS = Words(np.empty((0, 3), dtype=np.int64), [], *[np.empty(0, dtype=np.int64)] * 2)


class Aligner:
    def __init__(self, folder: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        self.a = Tokenizer.from_file(os.path.join(folder, BYTE_LEVEL_FILE))
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        alphabet = _byte_level_alphabet()
        with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
            special = {token["id"] for token in json.load(file)["added_tokens"]}
        self.a_bytes = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.a_bytes[i] = token.encode() if i in special else bytes(alphabet[c] for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_is_byte = np.array([self.b.is_byte(i) for i in range(len(pieces))])
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if is_byte else piece.replace("▁", " ").encode()
                        for piece, is_byte in zip(pieces, self.b_is_byte.tolist(), strict=True)]
        self.a_sizes, self.b_sizes = (np.array([len(token) for token in table]) for table in (self.a_bytes, self.b_bytes))
        self.ends_words = all("▁" not in piece.lstrip("▁") for piece in pieces)
        # Ids as text with what can stand behind them: a token of the same group, the other side, the next group.
        self.written = [f"{i}{mark}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for mark in ",|;"]

    def __call__(self, text: str | None) -> Alignment:
        if not text:
            return _NOTHING
        data = (" " + text).encode()
        b = self.b.encode(text, return_type="offset_mapping")
        b_ids = b["ids"]
        if b"".join(map(self.b_bytes.__getitem__, b_ids)) != data:
            return _NOTHING
        a = self.a.encode(" " + text, add_special_tokens=False)
        a_ids = a.ids
        if b"".join(map(self.a_bytes.__getitem__, a_ids)) != data:
            return _NOTHING
        raw = np.frombuffer(data, dtype=np.uint8)
        byte_at = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))  # first byte of each character
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        start, end = np.fromiter(chain.from_iterable(a.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2).T
        inside = np.append(start[1:] < end[:-1], False)  # the next token begins in this one's last character
        a_ends = _refined(byte_at[end], inside, self.a_sizes[a_ids])
        start, end = np.fromiter(chain.from_iterable(b["offsets"]), np.int64, 2 * len(b_ids)).reshape(-1, 2).T
        inside = self.b_is_byte[b_ids] & (start == end)  # the last byte of a character has its whole span
        b_ends = _refined(byte_at[end + 1], inside, self.b_sizes[b_ids])  # spans don't count the space before the text
        return Alignment(a_ids, b_ids, a_ends, b_ends, np.intersect1d(a_ends, b_ends, assume_unique=True))

    def listed(self, found: Alignment) -> str:
        """All groups as text: `a1,a2|b1;a3|b2,b3`."""
        return "".join(self._marked(found))[:-1]

    def _marked(self, found: Alignment) -> list[str]:
        """Ids of both kinds in the order of their groups, each with the mark behind it."""
        a_group, b_group = np.searchsorted(found.cuts, found.a_ends), np.searchsorted(found.cuts, found.b_ends)
        groups = np.arange(len(found.cuts))
        a_before, b_before = np.searchsorted(a_group, groups, side="right"), np.searchsorted(b_group, groups)
        marked = np.empty(len(a_group) + len(b_group), dtype=np.int64)
        marked[np.arange(len(a_group)) + b_before[a_group]] = 3 * found.a + np.isin(found.a_ends, found.cuts)
        marked[np.arange(len(b_group)) + a_before[b_group]] = 3 * found.b + 2 * np.isin(found.b_ends, found.cuts)
        return list(map(self.written.__getitem__, marked.tolist()))

    def parts(self, text: str | None) -> list[str]:
        """The words of a text, each with the space before it; white space of any other kind stays inside them."""
        return WORD_START.split(" " + text) if text and self.ends_words else [" " + (text or "")]

    def align_words(self, words: list[str]) -> Words:
        """Align different words, most of them as one text; sizes are zero where a word has no alignment."""
        if not words:
            return _NO_WORDS
        tables, order = [], []
        plain = [i for i, word in enumerate(words) if PLAIN_WORD.fullmatch(word)]
        for first in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[first:first + WORDS_AT_ONCE]
            found = self("".join([words[i] for i in some])[1:])
            if len(found.cuts):
                tables.append(self._split(found, np.cumsum([len(words[i].encode()) for i in some])))
                order += some
        rest = sorted(set(range(len(words))).difference(order))
        order += rest
        tables += [self._split(own, own.cuts[-1:] if len(own.cuts) else np.zeros(1, dtype=np.int64)) for own in (self(words[i][1:]) for i in rest)]
        sizes = np.zeros((len(words), 3), dtype=np.int64)
        sizes[order] = np.concatenate([table.sizes for table in tables])
        listed = [""] * len(words)
        for i, groups in zip(order, chain.from_iterable(table.listed for table in tables), strict=True):
            listed[i] = groups
        counts = np.concatenate([np.diff(table.link_ends, prepend=0) for table in tables])
        places = np.argsort(np.repeat(order, counts), kind="stable")
        lengths = np.zeros(len(words), dtype=np.int64)
        lengths[order] = counts
        return Words(sizes, listed, np.concatenate([table.links for table in tables])[places], np.cumsum(lengths))

    def _split(self, found: Alignment, ends: np.ndarray) -> Words:
        """Cut the alignment of a text behind the given bytes, where groups end."""
        a, b, groups = (np.searchsorted(side, ends, side="right") for side in (found.a_ends, found.b_ends, found.cuts))
        tokens, bounds = self._marked(found), (a + b).tolist()
        listed = ["".join(tokens[first:last])[:-1] for first, last in zip([0, *bounds], bounds)]
        # A link ends where a token of either kind does, and only one where both do.
        return Words(np.diff(np.stack([a, b, groups], axis=1), axis=0, prepend=0), listed, self.links(found), a + b - groups)

    def links(self, found: Alignment) -> np.ndarray:
        """Every pair of an A and a B token that share bytes, as one number: A id times the size of B's vocabulary plus B id."""
        ends = np.sort(np.concatenate([found.a_ends, found.b_ends]), kind="stable")
        ends = ends[np.diff(ends, prepend=-1) > 0]
        a, b = found.a[np.searchsorted(found.a_ends, ends)], found.b[np.searchsorted(found.b_ends, ends)]
        return a * len(self.b_bytes) + b


def _refined(coarse: np.ndarray, inside: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Ends in bytes: those of whole characters, and inside a character counted back from its end by the tokens' bytes."""
    places = np.arange(len(coarse))
    whole = np.minimum.accumulate(np.where(inside, len(coarse), places)[::-1])[::-1]
    written = np.cumsum(sizes)
    return coarse[whole] - (written[whole] - written)


@lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    return Aligner(folder)


def align_tokens(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """One row per group of tokens: doc_id, place in the document, first and last byte's end in space + text, a_ids and b_ids.

    ``folder`` holds both tokenizers, by default the one in TOKENIZER_DIR.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "place", "start", "end", "a_ids", "b_ids"]
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                found = aligner(folder)(text.as_py())
                n = len(found.cuts)
                ids = [pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.searchsorted(ends, found.cuts, side="right")), pa.int32()), pa.array(tokens, pa.int64()))
                    for tokens, ends in ((found.a, found.a_ends), (found.b, found.b_ends))]
                places = [pa.array(column, pa.int64()) for column in (np.arange(n), np.append(0, found.cuts)[:n], found.cuts)]
                owner = batch.column(0).take(pa.array([row] * n, pa.int64()))
                yield pa.RecordBatch.from_arrays([owner, *places, *ids], names=names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, place long, start long, end long, a_ids array<long>, b_ids array<long>")


_PACKET = ("packet long, doc_ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, "
           "digests array<string>, pairs array<long>, holders array<long>, doc_pairs binary, times binary, ends array<long>")
_DOCUMENT = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def _packets(folder: str):
    """Rows that hold the alignments of many documents: their distinct pairs once, and each document's as places among these."""
    names = [column.split()[0] for column in _PACKET.split(", ")]
    integers, texts = pa.list_(pa.int64()), pa.list_(pa.string())
    kinds = [pa.int64(), *[integers] * 5, texts, integers, integers, pa.binary(), pa.binary(), integers]

    def packed(number: int, doc_ids: list[int], documents: list[np.ndarray], words: Words) -> pa.RecordBatch:
        every_pair, place = np.unique(words.links, return_inverse=True)
        lengths = np.diff(words.link_ends, prepend=0)
        sizes, digests, doc_pairs, times, pair_counts = [], [], [], [], []
        for first in range(0, len(documents), DOCUMENTS_AT_ONCE):
            some = documents[first:first + DOCUMENTS_AT_ONCE]
            for i, document in enumerate(some):
                own = words.sizes[document]
                if not own[:, 0].all():  # one word without an alignment leaves the text without one
                    some[i], own = document[:0], own[:0]
                sizes.append((*own.sum(axis=0), lengths[some[i]].sum()))
                groups = ";".join(map(words.listed.__getitem__, some[i].tolist()))
                digests.append(hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            said = np.concatenate(some)
            counts = lengths[said]
            links = place[np.repeat(words.link_ends[said] - np.cumsum(counts), counts) + np.arange(counts.sum())]
            owners = np.repeat(np.repeat(np.arange(len(some)), [len(document) for document in some]), counts)
            links = np.sort(owners * len(every_pair) + links)
            starts = np.flatnonzero(np.diff(links, prepend=-1))
            owners, links = np.divmod(links[starts], max(len(every_pair), 1))
            doc_pairs.append(links.astype(np.int32))
            times.append(np.diff(starts, append=counts.sum()).astype(np.int32))
            pair_counts.append(np.bincount(owners, minlength=len(some)))
        every = np.concatenate(doc_pairs)
        holders = np.bincount(every, minlength=len(every_pair))
        met = holders > 0  # known words may not occur in these documents
        every = (np.cumsum(met, dtype=np.int32) - 1)[every] if len(every) else every
        values = [number, doc_ids, *np.array(sizes).T, digests, every_pair[met], holders[met],
                  every.astype(np.int32).tobytes(), np.concatenate(times).tobytes(), np.cumsum(np.concatenate(pair_counts))]
        return pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(values, kinds, strict=True)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, number = aligner(folder), TaskContext.get().partitionId() << 32
        doc_ids, documents, size = [], [], 0
        numbers, known, known_size = defaultdict(), _NO_WORDS, 0
        numbers.default_factory = numbers.__len__  # a new word takes the next number

        def packet() -> pa.RecordBatch:
            nonlocal known, known_size
            new = list(islice(numbers, len(known.listed), None))
            known, known_size = known.followed_by(align.align_words(new)), known_size + sum(map(len, new))
            result = packed(number, doc_ids, documents, known)
            if len(numbers) > KNOWN_WORDS or known_size > KNOWN_CHARACTERS:
                numbers.clear()
                known, known_size = _NO_WORDS, 0
            return result

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py()
                doc_ids.append(doc_id)
                words = align.parts(text)
                documents.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                size += len(text or "")
                if size > PACKET_CHARACTERS:
                    yield packet()
                    number, doc_ids, documents, size = number + 1, [], [], 0
        if doc_ids:
            yield packet()

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of each packet, with the corpus counts of its pairs summed up over their links."""
    names = [column.split()[0] for column in _DOCUMENT.split(", ")]
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            place, times = (np.frombuffer(row[name].as_py(), dtype=np.int32) for name in ("doc_pairs", "times"))
            ends = row["ends"].values.to_numpy()
            sums = []
            for name in ("is_best", "count"):
                values = row[name].values.to_numpy(zero_copy_only=False).astype(np.int64) if row[name].is_valid else np.empty(0, np.int64)
                running = np.concatenate([[0], np.cumsum(values[place] * times)])
                sums.append(pa.array(np.diff(running[ends], prepend=0)))
            yield pa.RecordBatch.from_arrays([*[row[name].values for name in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")], *sums,
                                              row["digests"].values], names=names)


def alignment_counts(documents: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document the numbers of tokens, groups and links, and how usual its links are in the whole corpus.

    An id pair counts once for every document that links it.  n_best counts links whose pair is the most usual one of its A id,
    ties included; count_sum adds up the counts of all links.  Null and empty texts, and those without an alignment, have zeros
    and an empty groups_sha256.  Repeated rows count as documents of their own.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    folder = folder or os.environ["TOKENIZER_DIR"]
    packets = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_packets(folder), _PACKET).checkpoint()
    listed = packets.select("packet", F.explode(F.arrays_zip("pairs", "holders")).alias("_p")).select("packet", "_p.pairs", "_p.holders")
    counts = listed.groupBy("pairs").agg(F.sum("holders").alias("count"))
    of_a = F.expr(f"pairs div {len(aligner(folder).b_bytes)}").alias("_a")
    highest = counts.groupBy(of_a).agg(F.max("count").alias("_highest"))
    known = counts.withColumn("_a", of_a).join(highest, "_a").select("pairs", "count", (F.col("count") == F.col("_highest")).alias("is_best"))
    # A packet's pairs are in order, and so are the counts that come back to it.
    answers = listed.select("packet", "pairs").join(known, "pairs").groupBy("packet").agg(
        F.array_sort(F.collect_list(F.struct("pairs", "count", "is_best"))).alias("_known")).select(
        "packet", F.col("_known.count").alias("count"), F.col("_known.is_best").alias("is_best"))
    return packets.drop("pairs", "holders").join(answers, "packet", "left").mapInArrow(_counted, _DOCUMENT)
