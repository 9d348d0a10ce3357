"""Vectorised 64-bit hashes of words and word shingles, straight from the UTF-8 bytes of an Arrow string column.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage return; the letters A-Z
count as a-z.  Separators are ASCII, so the rules hold for UTF-8 bytes as they do for characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; one longer text is hashed alone.
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEPARATORS = [0x20, *range(0x09, 0x0E)]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    values = _mixed(np.arange(1, 257, dtype=np.uint64) * _BASE)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[_SEPARATORS] = 0
    return values


_VALUES = _byte_values()
WORD_SEPARATORS = np.isin(np.arange(256), _SEPARATORS)
LINE_SEPARATORS = np.isin(np.arange(256), [0x0A, 0x0D])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up = _powers(int(_BASE), n)
            self.down = _powers(pow(int(_BASE), -1, 1 << 64), n)
        return self.up, self.down


_POWERS = _Powers()


def text_blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of neighbouring texts of about BLOCK_BYTES: (first row, their bytes, the rows' offsets in these bytes)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = WORD_SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte of every word in a block of texts; ``separators`` marks the byte values between words."""
    if not len(data):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    blank = separators[data]
    starts = ~blank
    starts[1:] &= blank[:-1]
    ends = ~blank
    ends[:-1] &= blank[1:]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]  # a word ends with its text
    starts[cuts] = ~blank[cuts]
    ends[cuts - 1] = ~blank[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of stretches of bytes, first and last byte given."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return _mixed((sums[end + 1] - sums[start]) * down[start] + (end - start + 1).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                separators: np.ndarray = WORD_SEPARATORS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in a block of texts, and the offsets of each text's words.

    Lines are hashed by passing LINE_SEPARATORS.
    """
    start, end = word_spans(data, offsets, separators)
    return span_hashes(data, start, end), np.searchsorted(start, offsets)


def shingle_hashes(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, sorted.

    A text with fewer than ``width`` words has its whole word sequence as its one shingle; a null text or one without
    words has none.
    """
    factors = _mixed(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    for _, data, offsets in text_blocks(texts):
        words, bounds = word_hashes(data, offsets)
        n = max(len(words) - width + 1, 0)
        sums = np.zeros(n, dtype=np.uint64)
        for i in range(width):
            sums += words[i:i + n] * factors[i]
        hashes = _mixed(sums)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= width:
                own = np.sort(hashes[a:b - width + 1])
                keep = np.ones(len(own), dtype=bool)
                np.not_equal(own[1:], own[:-1], out=keep[1:])
                yield own[keep]
            elif b > a:
                yield _mixed(np.array([(words[a:b] * factors[:b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
