"""Words of many texts at once, as positions in one byte buffer instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
_BASE = 0x9E3779B97F4A7C15


def word_bytes(separators: Iterable[int]) -> np.ndarray:
    """For each byte: a space if it separates words, else itself, A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[list(separators)] = SPACE
    return table


@dataclass(frozen=True)
class Words:
    """The words of some texts: `text` holds them in order, each followed by one space."""

    text: np.ndarray  # uint8
    ends: np.ndarray  # where in `text` each word ends
    counts: np.ndarray  # number of words of each text

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1] + 1])[: len(self.ends)]

    @property
    def rows(self) -> np.ndarray:
        """Which text each word is from."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 48-bit hash of each word, as uint64."""
        parts, starts = [], self.starts
        for a, b in slices(self.ends, 1 << 20):
            text = self.text[starts[a] : self.ends[b - 1]]
            up, down, of_byte = _powers(1 << max(20, len(text).bit_length()))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(of_byte[text] * up[: len(text)])])
            first, end = starts[a:b] - starts[a], self.ends[a:b] - starts[a]
            parts.append((sums[end] - sums[first]) * down[first])
        hashes = np.concatenate(parts or [np.empty(0, np.uint64)])
        hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return (hashes ^ (hashes >> np.uint64(32))) >> np.uint64(16)


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, and a random number for each byte."""
    up, down = (np.multiply.accumulate(np.full(length, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    return up, down, np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


def find_words(texts: pa.Array, table: np.ndarray) -> Words:
    """The words of `texts` by a table of `word_bytes`; null texts have none."""
    nothing, space = (pa.scalar(b, pa.large_binary()) for b in (b"", b" "))
    closed = pc.binary_join_element_wise(texts.cast(pa.large_binary()).fill_null(nothing), nothing, space)
    offsets = np.frombuffer(closed.buffers()[1], np.int64)[closed.offset :][: len(closed) + 1]
    raw = table[np.frombuffer(closed.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    inside = raw != SPACE
    kept = inside.copy()
    kept[1:] |= inside[:-1]  # the byte after a word closes it
    closing = np.flatnonzero(kept & ~inside)
    text = raw[kept]
    return Words(text, np.flatnonzero(text == SPACE), np.diff(np.searchsorted(closing, offsets - offsets[0])))


def slices(ends: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges (a, b) of consecutive items that take about `size` together, by where each item ends; one at least."""
    a, begin = 0, 0
    while a < len(ends):
        b = max(a + 1, int(np.searchsorted(ends, begin + size, "right")))
        yield a, b
        a, begin = b, int(ends[b - 1])


def text_slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """`texts` in slices of about `size` bytes, one text at least."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    for a, b in slices(np.cumsum(lengths, dtype=np.int64), size):
        yield texts.slice(a, b - a)
