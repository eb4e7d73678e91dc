"""Byte-level BPE: texts to token ids and back, with any .tiktoken rank file.

A text is first cut by the split pattern; each piece is then merged on its own.
In a piece, the pair of neighbouring tokens with the lowest rank is merged first,
the leftmost of equals, until no pair has a rank. A segment tree over the byte
positions holds rank and place of the best pair below each node. Its root names
the next merge, and a merge only updates the paths above the merged pair and its
live neighbours, so a piece of n bytes takes O(n log n) steps however long it is.

The trees of many pieces are worked at once in NumPy: each step merges the best
pair of every piece that still has one. Words repeat a lot, so a task keeps the
ids of the pieces it saw first, up to a fixed number.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import ship_package

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.iinfo(np.int64).max
#: Characters of text, new pieces, and tree leaves that are worked at once; these bound a task's memory.
TEXT_AT_ONCE, PIECES_AT_ONCE, LEAVES_AT_ONCE = 1_000_000, 20_000, 250_000


def read_ranks(lines: Iterable[bytes]) -> list[bytes]:
    """The tokens of a .tiktoken file by id."""
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in (line.split() for line in lines if line.strip()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("ranks must run from 0 without gaps")
    return [token for _, token in ranked]


class PairMerger:
    """Merges the bytes of pieces by the ranks of `tokens` (token bytes by id)."""

    def __init__(self, tokens: list[bytes]):
        ids = {token: i for i, token in enumerate(tokens)}
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)], np.int64)
        self.size = len(tokens)
        pairs = {
            ids[token[:i]] * self.size + ids[token[i:]]: rank
            for token, rank in ids.items()
            for i in range(1, len(token))
            if token[:i] in ids and token[i:] in ids
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, which is also the id of the merged token; -1 if it has none."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.ranks[at], -1)

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """The ids of each piece."""
        out: list[list[int]] = [[]] * len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        widths = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(np.int64)
        for width in np.unique(widths):
            same = np.flatnonzero((widths == width) & (lengths > 0))
            step = max(1, LEAVES_AT_ONCE // int(width))
            for at in range(0, len(same), step):
                rows = same[at : at + step]
                for row, ids in zip(rows.tolist(), self._merge([pieces[i] for i in rows], lengths[rows], int(width))):
                    out[row] = ids
        return out

    def _merge(self, pieces: list[bytes], lengths: np.ndarray, width: int) -> Iterator[list[int]]:
        n, column = len(pieces), np.arange(width)
        inside = column < lengths[:, None]
        token = np.full((n, width + 1), -1, np.int64)  # the last column stands for "no neighbour"
        token[:, :width][inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.where(column + 1 < lengths[:, None], column + 1, width)
        after = np.concatenate([after, np.full((n, 1), width)], axis=1)
        before = np.concatenate([np.where(column > 0, column - 1, width) * np.ones((n, 1), np.int64), np.full((n, 1), width)], axis=1)

        # Node 1 is the root, node i has the children 2i and 2i + 1; the leaves start at `width`.
        best = np.full((n, 2 * width), NO_PAIR)
        ranks = self.rank(token[:, :width], np.take_along_axis(token, after[:, :width], 1))
        best[:, width:] = np.where(ranks >= 0, ranks * width + column, NO_PAIR)
        level = width
        while level > 1:
            best[:, level // 2 : level] = np.minimum(best[:, level : 2 * level : 2], best[:, level + 1 : 2 * level : 2])
            level //= 2

        rows = np.flatnonzero(best[:, 1] != NO_PAIR)
        while len(rows):
            merged, left = np.divmod(best[rows, 1], width)
            right = after[rows, left]
            beyond, prior = after[rows, right], before[rows, left]
            token[rows, left], token[rows, right] = merged, -1
            after[rows, left] = beyond
            before[rows, beyond] = left
            rank_left = self.rank(merged, token[rows, beyond])
            rank_prior = self.rank(token[rows, prior], merged)
            prior_leaf = np.where(prior < width, prior, right)  # without a prior token, the dead leaf is written twice
            leaves = np.stack([left, right, prior_leaf])
            best[rows, width + leaves] = np.stack(
                [
                    np.where(rank_left >= 0, rank_left * width + left, NO_PAIR),
                    np.full(len(rows), NO_PAIR),
                    np.where(rank_prior >= 0, rank_prior * width + prior, NO_PAIR),
                ]
            )
            node = (width + leaves) // 2
            while node[0, 0]:
                best[rows, node] = np.minimum(best[rows, 2 * node], best[rows, 2 * node + 1])
                node //= 2
            rows = rows[best[rows, 1] != NO_PAIR]
        live = token[:, :width] >= 0
        flat, ends = token[:, :width][live].tolist(), np.cumsum(live.sum(1)).tolist()
        return (flat[a:b] for a, b in zip([0, *ends], ends))


class PieceIds:
    """Ids of pieces of text; keeps those of the first `keep` distinct pieces, packed as 32-bit numbers."""

    def __init__(self, encode: Callable[[list], list[list[int]]], keep: int = 400_000):
        self.encode, self.keep = encode, keep
        self.known: dict[object, bytes] = {}

    def __call__(self, lists: list[list]) -> list[np.ndarray]:
        """The ids of each list's pieces, one after the other."""
        known = self.known
        new = list(set().union(*lists).difference(known))
        fits = len(known) + len(new) <= self.keep
        for at in range(0, len(new), PIECES_AT_ONCE):
            some = new[at : at + PIECES_AT_ONCE]
            known.update(zip(some, (np.array(ids, np.int32).tobytes() for ids in self.encode(some))))
        ids = [np.frombuffer(b"".join(map(known.__getitem__, one)), np.int32) for one in lists]
        if not fits:
            for piece in new:
                del known[piece]
        return ids

    def of_texts(self, texts: Iterable[str], cut: Callable[[str], Iterator[list]]) -> Iterator[np.ndarray]:
        """The ids of each text; `cut` gives its pieces, in several lists if it is very long.

        Short texts are taken together, so that rare pieces are encoded many at a time.
        """
        held: list[list] = []
        size = 0
        for text in texts:
            if len(text) > TEXT_AT_ONCE:
                yield from self(held)
                held, size = [], 0
                yield np.concatenate([self([part])[0] for part in cut(text)])
                continue
            held.append([piece for part in cut(text) for piece in part])
            size += len(text)
            if size > TEXT_AT_ONCE:
                yield from self(held)
                held, size = [], 0
        yield from self(held)


def list_array(values: list[np.ndarray]) -> pa.Array:
    """An Arrow array<int> of the given arrays."""
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*values, np.empty(0, np.int32)]), pa.int32()))


@lru_cache(maxsize=2)
def _tokens(file: str) -> list[bytes]:
    with open(SparkFiles.get(file), "rb") as lines:
        return read_ranks(lines)


@lru_cache(maxsize=2)
def _token_array(file: str) -> pa.Array:
    return pa.array(_tokens(file), pa.binary())


@lru_cache(maxsize=2)
def _encoder(file: str, pattern: str) -> Callable[[Iterable[str]], Iterator[np.ndarray]]:
    import regex

    merger, split = PairMerger(_tokens(file)), regex.compile(pattern)
    ids = PieceIds(lambda pieces: merger.encode([p.encode() for p in pieces]))

    def cut(text: str) -> Iterator[list[str]]:
        if len(text) <= TEXT_AT_ONCE:
            yield split.findall(text)
            return
        pieces = (found.group() for found in split.finditer(text))
        while some := list(islice(pieces, TEXT_AT_ONCE // 5)):
            yield some

    return lambda texts: ids.of_texts(texts, cut)


def share_file(spark, path: str) -> str:
    """Send a file of the driver to every executor; returns the name by which tasks find it."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def _encode(texts: pa.Array, file: str, pattern: str) -> pa.Array:
    return list_array(list(_encoder(file, pattern)(t.as_py() or "" for t in texts)))


def _decode(lists: pa.Array, file: str) -> pa.Array:
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(offsets, _token_array(file).take(lists.flatten())), b"")


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """`df` with column ids array<int>: the tokens of the whole `text`, without special tokens.

    A null or empty text has no tokens. A column of `df` named ids is replaced.
    """
    ship_package(df.sparkSession)
    file = share_file(df.sparkSession, ranks_path)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, file, pattern)

    # Nondeterministic to Spark's eyes, so that it isn't run again for each use of the ids.
    return df.withColumn("ids", encode.asNondeterministic()(F.col(text)))


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "ids") -> DataFrame:
    """`df` with column decoded binary: the bytes that `ids` stand for (a null list: none)."""
    ship_package(df.sparkSession)
    file = share_file(df.sparkSession, ranks_path)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        return _decode(lists, file)

    return df.withColumn("decoded", decode(F.col(ids)))


def encode_and_decode(df: DataFrame, ranks_path: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """`df` with the columns of `encode_texts` and then `decode_ids`, to check a vocabulary on whole texts.

    One Python worker does both, which halves the memory that an executor needs beside its heap.
    """
    ship_package(df.sparkSession)
    file = share_file(df.sparkSession, ranks_path)

    @F.arrow_udf("struct<ids array<int>, decoded binary>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, file, pattern)
        return pa.StructArray.from_arrays([ids, _decode(ids, file)], ["ids", "decoded"])

    found = df.withColumn("_found", both.asNondeterministic()(F.col(text)))
    return found.withColumns({"ids": F.col("_found.ids"), "decoded": F.col("_found.decoded")}).drop("_found")
