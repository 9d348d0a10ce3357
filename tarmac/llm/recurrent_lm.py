"""Language-model scores of whole documents.

Word counts over all training texts give the base score and the frequencies inside the model's classes.  A gated recurrent
network (``gru``) learns, on top of them, which classes and frequent words follow what came before.  Its weights are
trained side by side on shares of the texts and averaged after every round; together the shares are all the texts.

Words travel as 64-bit keys: a hash whose last bits are the class of the word's ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm import gru
from tarmac.llm.batches import text_slices
from tarmac.llm.shingles import span_hashes, text_blocks, word_spans
from tarmac.sources.store import ensure_checkpoint_dir

#: Most frequent words whose counts every task holds; counts of all others are joined.
HELD_WORDS = 1 << 18
#: Network training: words that one replica reads in a round, and rounds.  The number of replicas grows with the corpus.
REPLICA_WORDS, TRAINING_ROUNDS = 250_000, 3
#: Bytes of text whose words are looked up at once, and whose tokens the network reads side by side: as it takes as many
#: steps as the longest text has tokens, the more texts go along the better.
SLICE_BYTES, SCORED_BYTES = 4 << 20, 16 << 20
#: The first bits of a key tell where to look for it among the held words.
PLACE_BITS = 19
#: Token that ends every text.
END = 0

_ENDING = np.uint64(gru.ENDINGS - 1)


def word_keys(texts: pa.Array) -> list[np.ndarray]:
    """The keys of each text's words, in order."""
    out: list[np.ndarray] = []
    for _, data, offsets in text_blocks(texts):
        start, end = word_spans(data, offsets)
        lower = np.where((data >= ord("A")) & (data <= ord("Z")), data + 32, data).astype(np.uint64)
        last = lower[end] * np.uint64(256) + np.where(end > start, lower[np.maximum(end - 1, 0)], 0).astype(np.uint64)
        ending = (last * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - gru.ENDINGS.bit_length() + 1)
        keys = (span_hashes(data, start, end) & ~_ENDING) | ending
        bounds = np.searchsorted(start, offsets)
        out += [keys[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return out


def count_words(texts: DataFrame) -> DataFrame:
    """How often every word occurs in the column text: key, count.

    Each batch counts its own words first and sends them to the key ranges packed.
    """
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shift = np.uint64(64 - (4 * partitions).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *word_keys(batch.column(0))]), return_counts=True)
            tops = (keys >> shift).astype(np.int64)
            cuts = np.flatnonzero(np.diff(tops, prepend=-1)).tolist()
            parts = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(keys)][:len(cuts)], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(tops[cuts]), pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                 pa.array([counts[p].astype(np.uint32).tobytes() for p in parts], pa.binary())], names=["range", "keys", "counts"])

    def total(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), dtype=np.uint64)
        found, place = np.unique(keys, return_inverse=True)
        counts = np.bincount(place, np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.uint32))
        return pa.table({"key": found.view(np.int64), "count": counts.astype(np.int64)})

    return texts.select("text").mapInArrow(count, "range long, keys binary, counts binary") \
        .groupBy("range").applyInArrow(total, "key long, count long")


@dataclass
class Vocabulary:
    """What every task knows of the word counts."""

    keys: np.ndarray  # of the most frequent words, sorted
    places: np.ndarray  # by a key's first PLACE_BITS, the first of these keys that has them or larger ones
    counts: np.ndarray
    tokens: np.ndarray  # the network's token for each; its ending's where it has none of its own
    texts: int  # training texts, each with one end
    total: int  # training tokens, ends included
    distinct: int
    ending_sizes: np.ndarray  # of each ending, words and occurrences without a token of their own, and one unknown word
    token_counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word whether its count is held here, the count, and the network's token."""
        endings = gru.WORDS + (keys & _ENDING).astype(np.int32)
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys)), endings
        at, last = self.places[keys >> np.uint64(64 - PLACE_BITS)], len(self.keys) - 1
        before = np.flatnonzero(self.keys[at] < keys)
        while len(before := before[at[before] < last]):  # few keys start alike
            at[before] += 1
            before = before[self.keys[at[before]] < keys[before]]
        held = self.keys[at] == keys
        return held, np.where(held, self.counts[at], 0), np.where(held, self.tokens[at], endings).astype(np.int32)


def vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """Summarise the counts (key, count) of all words in a number of texts."""
    top = counts.orderBy(F.desc("count"), "key").limit(HELD_WORDS).toArrow()
    keys, held = np.asarray(top["key"]).view(np.uint64), np.asarray(top["count"])
    own = gru.WORDS - 1
    tokens = np.concatenate([np.arange(1, own + 1)[:len(keys)], gru.WORDS + (keys[own:] & _ENDING).astype(np.int64)])
    sizes, total, distinct = np.ones(gru.ENDINGS), texts, int(texts > 0)
    ending = F.col("key").bitwiseAND(F.lit(gru.ENDINGS - 1)).cast("int")
    for row in counts.groupBy(ending.alias("ending")).agg(F.sum("count").alias("n"), F.count("*").alias("words")).collect():
        sizes[row["ending"]] += row["n"] + row["words"]
        total, distinct = total + row["n"], distinct + row["words"]
    np.subtract.at(sizes, (keys[:own] & _ENDING).astype(np.int64), held[:own] + 1)
    order = np.argsort(keys)
    starts = np.arange(1 << PLACE_BITS, dtype=np.uint64) << np.uint64(64 - PLACE_BITS)
    places = np.minimum(np.searchsorted(keys[order], starts), max(len(keys) - 1, 0)).astype(np.int32)
    return Vocabulary(keys[order], places, held[order], tokens[order], texts, total, distinct, sizes,
                      np.concatenate([[texts], held[:own]]).astype(float))


def _ended(words: Vocabulary, keys: list[np.ndarray]) -> list[np.ndarray]:
    """The network's tokens of each text, with an end."""
    tokens = words.look_up(np.concatenate([np.empty(0, np.uint64), *keys]))[2]
    return [np.append(t, np.int32(END)) for t in np.split(tokens, np.cumsum([len(k) for k in keys])[:-1])]


def deal_texts(texts: DataFrame, words: Vocabulary) -> DataFrame:
    """Deal every text (doc_id, text) to one round of one replica: round, replica, tokens."""
    replicas = max(1, round(words.total / (REPLICA_WORDS * TRAINING_ROUNDS)))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(11)), F.lit(replicas * TRAINING_ROUNDS))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [tokens.tobytes() for _, part in text_slices(batch.column(2), SLICE_BYTES)
                     for tokens in _ended(words, word_keys(part))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.binary())], names=["round", "replica", "tokens"])

    return texts.select((draw % TRAINING_ROUNDS).cast("int").alias("round"),
                        F.floor(draw / TRAINING_ROUNDS).cast("int").alias("replica"), "text") \
        .mapInArrow(tokenise, "round int, replica int, tokens binary")


def train_network(texts: DataFrame, words: Vocabulary) -> dict[str, np.ndarray]:
    """Train the network's weights on all texts (doc_id, text), by replicas that are averaged every round."""
    weights = gru.initial(words.token_counts, words.ending_sizes - 1)
    dealt = deal_texts(texts, words).checkpoint()

    def learner(start: bytes, rate: float):
        def learn(table: pa.Table) -> pa.Table:
            own = sorted(table["tokens"].to_pylist())  # rows arrive in any order
            new, _ = gru.train(gru.unpack(start), [np.frombuffer(t, dtype=np.int32) for t in own], END, REPLICA_WORDS, rate)
            return pa.table({"part": pa.array([table["replica"][0].as_py() % 32], pa.int32()), "weights": [gru.pack(new)]})
        return learn

    def add(table: pa.Table) -> pa.Table:
        packed = table["weights"].to_pylist()
        mean = sum(np.frombuffer(p, dtype=np.float32).astype(np.float64) for p in packed) / len(packed)
        return pa.table({"n": [len(packed)], "weights": [mean.astype(np.float32).tobytes()]})

    for round_ in range(TRAINING_ROUNDS):
        learn = learner(gru.pack(weights), 0.02 / (1 + round_))
        parts = dealt.filter(F.col("round") == round_).groupBy("replica").applyInArrow(learn, "part int, weights binary") \
            .groupBy("part").applyInArrow(add, "n long, weights binary").collect()  # 32 rows at most
        if parts:
            total = sum(p["n"] * np.frombuffer(p["weights"], dtype=np.float32).astype(np.float64) for p in parts)
            weights = gru.unpack((total / sum(p["n"] for p in parts)).astype(np.float32).tobytes())
    return weights


def score_documents(documents: DataFrame, learn_from: DataFrame) -> DataFrame:
    """Log10 probabilities of every whole text under the model and under plain word frequencies.

    Columns: doc_id, n_tokens, n_known (tokens that occur in the training texts), train_tokens, base_score, score.  The
    tokens of a text are its words and one end; a null text has the end alone.  Both scores treat all unknown words as
    one.  Repeated rows are scored each.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    counts = count_words(learn_from).checkpoint()
    words = vocabulary(counts, learn_from.count())
    weights = train_network(learn_from, words)
    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "others", "times"]
    spread, in_ending = np.log10(words.total + words.distinct + 1), np.log10(words.ending_sizes)

    def look_up(texts: pa.Array) -> tuple[list[np.ndarray], pa.RecordBatch]:
        """The network's tokens of each text, and all columns behind doc_id, with what word counts add to the score."""
        keys = word_keys(texts)
        sizes = np.array([len(k) for k in keys])
        joined, owners = np.concatenate([np.empty(0, np.uint64), *keys]), np.repeat(np.arange(len(keys)), sizes)
        held, found, tokens = words.look_up(joined)
        logs = np.log10(found + 1)
        per_text = lambda values: np.bincount(owners, values, minlength=len(keys))
        base = per_text(logs) + np.log10(words.texts + 1) - (sizes + 1) * spread
        rare = tokens >= gru.WORDS
        within = per_text(np.where(rare, logs - in_ending[np.where(rare, tokens - gru.WORDS, 0)], 0))
        ends = np.cumsum(sizes)[:-1]
        others = [np.unique(k[~h], return_counts=True) for k, h in zip(keys, np.split(held, ends), strict=True)]
        return [np.append(t, END) for t in np.split(tokens, ends)], pa.RecordBatch.from_arrays(
            [pa.array(sizes + 1), pa.array(per_text(held).astype(np.int64) + int(words.texts > 0)), pa.array(base),
             pa.array(within), pa.array([o[0].view(np.int64) for o in others], pa.list_(pa.int64())),
             pa.array([o[1] for o in others], pa.list_(pa.int64()))], names=names[2:])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for first, texts in text_slices(batch.column(1), SCORED_BYTES):
                parts = [look_up(part) for _, part in text_slices(texts, SLICE_BYTES)]
                scores = gru.score_texts(weights, [t for tokens, _ in parts for t in tokens], END) / np.log(10)
                place = 0
                for tokens, columns in parts:
                    part = slice(place, place := place + len(tokens))
                    n_tokens, n_known, base, within, *others = columns.columns
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.arange(row, row + len(tokens))),
                         batch.column(0)[first + part.start:first + part.stop].cast(pa.int64()), n_tokens, n_known, base,
                         pa.array(scores[part] + np.asarray(within)), *others], names=names)
                    row += len(tokens)

    scored = documents.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, others array<long>, "
             "times array<long>").checkpoint()
    rest = (
        scored.select("row", F.explode(F.arrays_zip("others", "times")).alias("word"))
        .select("row", F.col("word.others").alias("key"), F.col("word.times").alias("times")).join(counts, "key")
        .groupBy("row").agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("logs"))
    )
    more = F.coalesce("logs", F.lit(0.0))
    return scored.drop("others", "times").join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))
