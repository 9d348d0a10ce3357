"""Quality classifier: a generalised additive model with pairwise interactions over measures of the text.

Boosting goes round the features in turn, fitting a shallow tree to one binned feature at a time, then does the same
with the pairs of features that explain most of what is left.  All trees of a feature add up to one lookup table, so a
text's score is the sum of one table value per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from tarmac.llm.batches import add_columns
from tarmac.llm.shingles import LINE_SEPARATORS, text_blocks, word_hashes

#: Labelled texts that a model learns from at most, however many there are.
TRAINING_TEXTS = 30_000
BINS = 32
ROUNDS = 150
PAIRS = 8
LEARNING_RATE = 0.15

FEATURES = [
    "log_bytes", "log_words", "bytes_per_word", "upper_share", "lower_share", "digit_share", "blank_share",
    "sentence_end_share", "comma_share", "symbol_share", "bar_share", "beyond_ascii_share", "words_per_line",
    "distinct_word_share", "top_word_share", "repeated_next_share", "distinct_pair_share", "distinct_line_share",
    "capital_after_blank_share", "symbol_ending_share",
]

_CLASSES = {
    "upper": range(ord("A"), ord("Z") + 1), "lower": range(ord("a"), ord("z") + 1), "digit": range(ord("0"), ord("9") + 1),
    "blank": [9, 10, 11, 12, 13, 32], "end": b".!?", "comma": b",;:", "symbol": b"#$%&*@^~=+<>[]{}\\/_!", "bar": b"|",
    "beyond": range(128, 256),
}
_MEMBERS = {name: np.isin(np.arange(256), list(values)) for name, values in _CLASSES.items()}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags between neighbouring offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def measure(texts: pa.Array) -> np.ndarray:
    """The FEATURES of every text, one row each; an empty or null text has zeros."""
    out = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for first, data, offsets in text_blocks(texts):
        size = np.maximum(np.diff(offsets), 1)
        count = {name: _per_text(member[data], offsets) for name, member in _MEMBERS.items()}
        blank = _MEMBERS["blank"][data]
        after = np.concatenate([[True], blank[:-1]]) if len(blank) else blank
        before = np.concatenate([blank[1:], [True]]) if len(blank) else blank
        words, bounds = word_hashes(data, offsets)
        lines, line_bounds = word_hashes(data, offsets, LINE_SEPARATORS)
        n_words, n_lines = np.maximum(np.diff(bounds), 1), np.maximum(np.diff(line_bounds), 1)
        repeated = _per_text(words[1:] == words[:-1], np.minimum(bounds, max(len(words) - 1, 0)))
        pairs = words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:]
        varied = np.zeros((len(size), 4), dtype=np.float32)
        for i, (a, b, c, d) in enumerate(zip(bounds[:-1], bounds[1:], line_bounds[:-1], line_bounds[1:], strict=True)):
            if b > a:
                own = np.sort(words[a:b])
                starts = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
                varied[i, 0] = len(starts) / (b - a)
                varied[i, 1] = np.diff(np.append(starts, b - a)).max() / (b - a)
                varied[i, 2] = (np.count_nonzero(np.diff(np.sort(pairs[a:b - 1]))) + 1) / (b - a)
            if d > c:
                varied[i, 3] = len(set(lines[c:d].tolist())) / (d - c)
        out[first:first + len(size)] = np.column_stack([
            np.log1p(np.diff(offsets)), np.log1p(np.diff(bounds)), size / n_words, count["upper"] / size,
            count["lower"] / size, count["digit"] / size, count["blank"] / size, count["end"] / n_words,
            count["comma"] / n_words, count["symbol"] / n_words, count["bar"] / n_words, count["beyond"] / size,
            n_words / n_lines, varied[:, 0], varied[:, 1], repeated / n_words, varied[:, 2], varied[:, 3],
            _per_text(_MEMBERS["upper"][data] & after, offsets) / n_words,
            _per_text(_MEMBERS["symbol"][data] & before, offsets) / n_words])
    out[np.asarray(pa.compute.equal(pa.compute.binary_length(texts.fill_null("")), 0))] = 0
    return out


@dataclass
class AdditiveModel:
    cuts: list[np.ndarray]  # of each feature, between its bins
    base: float
    tables: np.ndarray  # (feature, bin)
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray  # (pair, bin, bin)

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(cut, features[:, j]) for j, cut in enumerate(self.cuts)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of features."""
        bins = self.bins(features)
        total = self.base + self.tables[np.arange(len(self.cuts)), bins].sum(axis=1)
        for table, (a, b) in zip(self.pair_tables, self.pairs, strict=True):
            total += table[bins[:, a], bins[:, b]]
        return 1 / (1 + np.exp(-total))


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient**2 / (weight + 1.0)


def _split(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """Best cut of binned sums in two, and what it gains."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    gains = _gain(g[:-1], w[:-1]) + _gain(g[-1] - g[:-1], w[-1] - w[:-1]) - _gain(g[-1], w[-1])
    best = int(gains.argmax())
    return best + 1, float(gains[best])


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """A shallow tree over one feature's bins: the value it gives each bin."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        options = [(*_split(gradient[a:b], weight[a:b]), a, b) for a, b in parts if b - a > 1]
        if not options or max(o[1] for o in options) <= 1e-6:
            break
        cut, _, a, b = max(options, key=lambda o: o[1])
        parts.remove((a, b))
        parts += [(a, a + cut), (a + cut, b)]
    values = np.zeros(len(gradient))
    for a, b in parts:
        values[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + 1.0)
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two features' bins that splits on the first and then on the second, and what it gains."""
    cut, _ = _split(gradient.sum(axis=1), weight.sum(axis=1))
    values, gain = np.zeros_like(gradient), -_gain(gradient.sum(), weight.sum())
    for rows in (slice(0, cut), slice(cut, None)):
        g, w = gradient[rows].sum(axis=0), weight[rows].sum(axis=0)
        at, _ = _split(g, w)
        for columns in (slice(0, at), slice(at, None)):
            values[rows, columns] = g[columns].sum() / (w[columns].sum() + 1.0)
            gain += _gain(g[columns].sum(), w[columns].sum())
    return values, float(gain)


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn the lookup tables.  Without texts of both labels, every text scores the share of label 1 (or 0.5)."""
    n = len(features)
    share = min(max(float(labels.mean()) if n else 0.5, 0.01), 0.99)
    width = features.shape[1]
    cuts = [np.unique(np.quantile(features[:, j], np.linspace(0, 1, BINS + 1)[1:-1])) if n else np.empty(0)
            for j in range(width)]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), np.zeros((width, BINS)), [],
                          np.zeros((0, BINS, BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = model.bins(features)
    total = np.full(n, model.base)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return (np.bincount(place, labels - p, minlength=size), np.bincount(place, p * (1 - p), minlength=size))

    for _ in range(ROUNDS):
        for j in range(width):
            step = LEARNING_RATE * _tree(*sums(bins[:, j], BINS))
            model.tables[j] += step
            total += step[bins[:, j]]

    def pair_sums(a: int, b: int) -> list[np.ndarray]:
        return [s.reshape(BINS, BINS) for s in sums(bins[:, a] * BINS + bins[:, b], BINS * BINS)]

    gains = {pair: _pair_tree(*pair_sums(*pair))[1] for pair in combinations(range(width), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), BINS, BINS))
    for _ in range(ROUNDS // 3):
        for k, (a, b) in enumerate(model.pairs):
            step = LEARNING_RATE * _pair_tree(*pair_sums(a, b))[0]
            model.pair_tables[k] += step
            total += step[bins[:, a], bins[:, b]]
    return model


def measured(documents: DataFrame) -> DataFrame:
    """doc_id and its whole text's features, packed as 32-bit floats."""
    return add_columns(documents, "text", StructType([StructField("features", BinaryType())]),
                       lambda texts: [pa.array([row.tobytes() for row in measure(texts)], pa.binary())], keep=["doc_id"])


def unpack(features: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(features), dtype=np.float32).reshape(-1, len(FEATURES))


def train(features: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> AdditiveModel:
    """Learn from packed features (doc_id, features) and labels (doc_id, quality): at most ``limit`` texts.

    Where there are more, those with the smallest hashed ids count.  Rows with a null label teach nothing.
    """
    rows = (
        labels.filter("quality is not null").select("doc_id", "quality").join(features, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "features").limit(limit).select("quality", "features").collect()
    )
    return fit(unpack([row["features"] for row in rows]), np.array([row["quality"] for row in rows], dtype=float))


def score(documents: DataFrame, model: AdditiveModel, keep: list[str] | None = None) -> DataFrame:
    """Add quality_score, the probability (0 to 1) that a text is good, to every row; empty texts are scored too."""
    return add_columns(documents, "text", StructType([StructField("quality_score", DoubleType())]),
                       lambda texts: [pa.array(model.score(measure(texts)))], keep=keep)


def score_measured(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and quality_score of texts that are measured already."""
    return add_columns(features, "features", StructType([StructField("quality_score", DoubleType())]),
                       lambda packed: [pa.array(model.score(unpack(packed.to_pylist())))], keep=["doc_id"])
