"""Vectorised words of a batch of texts, as numpy arrays.

The operators that read every word of a corpus (classifiers, language
identification, near-duplicate signatures) spend most of their time finding and
hashing words. Here a whole batch is cut and hashed with a few array operations,
without a Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Every ASCII character but letters and digits; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of consecutive texts. ``bounds[i]:bounds[i + 1]`` are those of text i."""

    data: np.ndarray  # bytes of the texts, each followed by a line feed
    starts: np.ndarray
    ends: np.ndarray
    hasher: SpanHasher
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that holds each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling in which every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _grow_powers(size: int) -> None:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, 1 << 20)
        steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        for column in steps:
            column[0] = 1
        _powers, _inverses = (np.multiply.accumulate(column) for column in steps)


class SpanHasher:
    """64-bit hashes of spans of ``data``, equal for equal bytes wherever they stand.

    Sums of byte times power are taken once; a span's hash is the difference of
    two of them, shifted back to position 0.
    """

    def __init__(self, data: np.ndarray):
        _grow_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _inverses[starts])


def words_of(texts: list[bytes], separators: np.ndarray = WHITE_SPACE) -> Words:
    """Cut UTF-8 texts into the longest runs of bytes that are no separators."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~separators[data]
    edges = np.diff(inside)
    starts = np.flatnonzero(edges == 1)
    ends = np.flatnonzero(edges == -1)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text) + 1 for text in texts], out=offsets[1:])
    hasher = SpanHasher(data)
    return Words(data, starts, ends, hasher, hasher(starts, ends), np.searchsorted(starts, offsets))


def batches(texts: list[bytes], size: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """``(first index, texts)`` in runs of about ``size`` bytes; a longer text is a run of its own."""
    first, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(text) + 1
    if first < len(texts):
        yield first, texts[first:]


def utf8(texts: list[str | None]) -> list[bytes]:
    """Texts as UTF-8, nulls as empty texts."""
    return [text.encode("utf-8", "replace") if isinstance(text, str) else b"" for text in texts]


def text_slices(batch: pa.RecordBatch, column: str, rows: int = 1024) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of ``batch`` with their texts as UTF-8, nulls as empty ones; only one part's texts are held at a time."""
    for first in range(0, batch.num_rows, rows):
        part = batch.slice(first, rows)
        yield part, [text or b"" for text in part[column].cast(pa.binary()).to_pylist()]


class HashIndex:
    """Positions of 64-bit hashes in a fixed list of distinct ones.

    A table of bits turns most absent hashes away before the search.
    """

    BITS = 22

    def __init__(self, keys: np.ndarray):
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.seen = np.zeros(1 << self.BITS, bool)
        self.seen[self.keys >> np.uint64(64 - self.BITS)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash in the list given, -1 where it is absent."""
        found = np.full(len(hashes), -1, np.int32)
        likely = np.flatnonzero(self.seen[hashes >> np.uint64(64 - self.BITS)])
        if len(likely):
            at = np.minimum(np.searchsorted(self.keys, hashes[likely]), len(self.keys) - 1)
            hit = self.keys[at] == hashes[likely]
            found[likely[hit]] = self.order[at[hit]]
        return found
