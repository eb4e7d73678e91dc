"""Removal of passages that repeat word for word across documents.

A window is `size` consecutive words. A word goes if a window that covers it also
starts in a document with a smaller key. The search has three passes over the
texts, with two exchanges of hashes in between:

1. Anchors. Every document's non-overlapping blocks of (size + 1) // 2 words are
   the index; every rolling block of that length is a probe. Any window holds one
   whole index block, so each repeat of a window or more has an anchor.
2. Extension. Windows around an anchor are compared by 64-bit hashes of all their
   words. Neighbouring windows that match make up the maximal repeat.
3. Removal of the words that a match covers.

Hashes travel packed, many documents to a row, by bucket of the hash. A key that
occurs in many documents of one batch is settled there and sent on once, so a
passage that a third of all documents share puts one entry per batch in its
bucket. The number of buckets follows the amount of text, so a bucket's memory
stays the same. Pass 2 and 3 read one shuffle of the documents by key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.groups import map_whole_groups
from slotwise.session import ship_package

#: Hashes that a task gathers before it packs them, and bytes of text to a bucket.
KEYS_AT_ONCE, BYTES_PER_BUCKET = 1_000_000, 16_000_000
BYTES_AT_ONCE = 4_000_000
MULTIPLIER = 0x9E3779B97F4A7C15
PACKED = "bucket long, docs binary, counts binary, is_index binary, keys binary"
INDEX = 1  # flag of a key that is an index block of some document


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, and a random number for each byte."""
    base, inverse = MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)
    up, down = (np.multiply.accumulate(np.full(length, b, np.uint64)) for b in (base, inverse))
    return up, down, np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` words, equal for equal runs."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    text = b" ".join(words) + b" "
    if len(text) > BYTES_AT_ONCE and len(words) > 4 * size:
        half = len(words) // 2
        return np.concatenate([window_hashes(words[: half + size - 1], size), window_hashes(words[half:], size)])
    up, down, of_byte = _powers(1 << max(16, len(text).bit_length()))
    codes = np.frombuffer(text, np.uint8)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(of_byte[codes] * up[: len(codes)])])
    ends = np.flatnonzero(codes == 32) + 1
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - size + 1]
    hashes = (sums[ends[size - 1 :]] - sums[starts]) * down[starts]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _short(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and low 32 bits of each hash, as one number."""
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)) << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where runs of equal rows start."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(change)


def _pack(bucket: np.ndarray, docs: np.ndarray, flags: np.ndarray, keys: np.ndarray) -> Iterator[tuple]:
    """One row for each bucket; keys of one document and flag follow each other."""
    order = np.lexsort((flags, docs, bucket))
    bucket, docs, flags, keys = bucket[order], docs[order], flags[order], keys[order]
    starts = _runs(bucket)
    for a, b in zip(starts, [*starts[1:], len(bucket)]):
        runs = _runs(docs[a:b], flags[a:b])
        counts = np.diff([*runs, b - a]).astype(np.int32)
        yield int(bucket[a]), docs[a:b][runs].tobytes(), counts.tobytes(), flags[a:b][runs].tobytes(), keys[a:b].tobytes()


def _pack_by_doc(docs: np.ndarray, keys: np.ndarray, buckets: int, below_zero: bool = False) -> Iterator[tuple]:
    """One row for each group of documents, as many groups as buckets."""
    group = ((docs.view(np.uint64) * np.uint64(MULTIPLIER) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    return _pack(-1 - group if below_zero else group, docs, np.zeros(len(docs), np.uint8), keys)


def _table(rows: Iterator[tuple]) -> pa.Table:
    """Packed rows as an Arrow table."""
    columns = list(zip(*rows)) or [()] * 5
    types = [pa.int64(), *[pa.binary()] * 4]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], PACKED.replace(",", "").split()[::2])


def _settle(keys: np.ndarray, docs: np.ndarray, flags: np.ndarray, buckets: int, later_only: bool, short: bool) -> Iterator[tuple]:
    """Rows for the buckets (one entry for each key) and, in buckets below 0, what is already known to repeat."""
    order = np.lexsort((docs, keys))
    keys, docs, flags = keys[order], docs[order], flags[order]
    pairs = _runs(keys, docs)
    flags = np.bitwise_or.reduceat(flags, pairs)
    keys, docs = keys[pairs], docs[pairs]
    starts = _runs(keys)
    sizes = np.diff([*starts, len(keys)])
    flags = np.bitwise_or.reduceat(flags, starts)
    repeated = np.repeat((sizes > 1) & (later_only | (flags == INDEX)), sizes)
    if later_only:
        repeated[starts] = False
    if repeated.any():
        yield from _pack_by_doc(docs[repeated], keys[repeated], buckets, below_zero=True)
    keys, docs = keys[starts], docs[starts]
    if short:
        yield from _pack((keys >> np.uint64(32)).astype(np.int64), docs, flags, keys.astype(np.uint32))
    else:
        yield from _pack((keys >> np.uint64(32)).astype(np.int64) % buckets, docs, flags, keys)


def _send(df: DataFrame, columns: list[str], keys_of, buckets: int, later_only: bool, short: bool) -> DataFrame:
    """Packed hashes of all documents; the first of `columns` is the key, `keys_of` takes the others and gives hashes and flags."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        count = 0

        def flush():
            keys, docs, flags = (np.concatenate(x) for x in zip(*held))
            held.clear()
            return _table(_settle(keys, docs, flags, buckets, later_only, short)).to_batches()

        for batch in batches:
            for doc, *values in zip(*(batch.column(c) for c in columns)):
                if not doc.is_valid:
                    continue
                keys, flags = keys_of(*values)
                if len(keys):
                    held.append((keys, np.full(len(keys), doc.as_py(), np.int64), flags))
                    count += len(keys)
                if count > KEYS_AT_ONCE:
                    yield from flush()
                    count = 0
        if held:
            yield from flush()

    return df.mapInArrow(send, PACKED)


def _column(table: pa.Table, name: str, kind: type, a: int, b: int) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name)[a:b].to_pylist()), kind)


def _answer(packed: DataFrame, buckets: int, later_only: bool, short: bool) -> DataFrame:
    """(_doc, _found array<long>): the keys of each document that repeat in others (in smaller ones, if `later_only`).

    The answers of a bucket are packed by groups of documents and unpacked there,
    so that their number doesn't grow with documents times buckets.
    """

    def answer(table: pa.Table) -> pa.Table:
        bucket, rows = table.column("bucket").to_numpy(), []
        starts = _runs(bucket)
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]):
            counts = _column(table, "counts", np.int32, a, b)
            docs = np.repeat(_column(table, "docs", np.int64, a, b), counts)
            keys = _column(table, "keys", np.uint32 if short and bucket[a] >= 0 else np.uint64, a, b)
            if bucket[a] >= 0:
                flags = np.repeat(_column(table, "is_index", np.uint8, a, b), counts)
                order = np.lexsort((docs, keys))
                keys, docs, flags = keys[order], docs[order], flags[order]
                groups = _runs(keys)
                sizes = np.diff([*groups, len(keys)])
                if later_only:
                    hit = docs > np.repeat(docs[groups], sizes)
                else:
                    flag = np.bitwise_or.reduceat(flags, groups)
                    several = docs[groups + sizes - 1] > docs[groups]
                    hit = np.repeat((flag == INDEX) & several, sizes)
                keys, docs = keys[hit].astype(np.uint64), docs[hit]
                if short:
                    keys |= np.uint64(bucket[a] << 32)
            if len(docs):
                rows += _pack_by_doc(docs, keys, buckets)
        return _table(iter(rows))

    def unpack(table: pa.Table) -> pa.Table:
        n = len(table)
        docs = np.repeat(_column(table, "docs", np.int64, 0, n), _column(table, "counts", np.int32, 0, n))
        order = np.argsort(docs, kind="stable")
        docs, keys = docs[order], _column(table, "keys", np.int64, 0, n)[order]
        starts = _runs(docs)
        lists = pa.ListArray.from_arrays(pa.array([*starts, len(docs)], pa.int32()), pa.array(keys))
        return pa.table({"_doc": docs[starts], "_found": lists})

    answers = map_whole_groups(packed, "bucket", answer, PACKED, rows=1)
    return map_whole_groups(answers, "bucket", unpack, "_doc long, _found array<long>", rows=1)


def remove_repeats(df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 13) -> DataFrame:
    """`df` with n_words long, n_removed long and kept string (the words that stay, joined by one space).

    Words are separated by ASCII white space and compared unchanged. Windows are
    judged on the texts as given, not on what is left. A null or empty text has no
    words. Rows with a null key lose nothing and take nothing from others; rows
    that repeat a key count as one document. Columns of `df` with the names of the
    results are replaced.
    """
    ship_package(df.sparkSession)
    block = (size + 1) // 2
    df = df.drop("n_words", "n_removed", "kept")
    total = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = int(total // BYTES_PER_BUCKET) + 1

    def anchors(text: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        hashes = _short(window_hashes((text.as_py() or "").encode("utf-8", "replace").split(), block), buckets)
        return hashes, (np.arange(len(hashes)) % block == 0).astype(np.uint8) * np.uint8(INDEX)

    def windows(text: pa.Scalar, found: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        if not found.is_valid:
            return np.empty(0, np.uint64), np.empty(0, np.uint8)
        words = text.as_py().encode("utf-8", "replace").split()
        anchored = np.isin(_short(window_hashes(words, block), buckets), found.values.to_numpy().view(np.uint64))
        hashes = window_hashes(words, size)
        # A window of `size` words has blocks at size - block + 1 places.
        so_far = np.concatenate([[0], np.cumsum(anchored)])
        near = so_far[size - block + 1 :][: len(hashes)] > so_far[: len(hashes)]
        return hashes[near], np.zeros(int(near.sum()), np.uint8)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            for value, found in zip(batch.column(text), batch.column("_found")):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                n_words.append(len(words))
                if found.is_valid:
                    hit = np.isin(window_hashes(words, size), found.values.to_numpy().view(np.uint64))
                    edge = np.zeros(len(words) + 1, np.int64)
                    edge[: len(hit)] += hit
                    edge[size : size + len(hit)] -= hit
                    words = [w for w, gone in zip(words, np.cumsum(edge)[:-1].tolist()) if not gone]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            found_names = ["n_words", "n_removed", "kept"]
            found_values = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *found_values], [*names, *found_names])

    names = df.columns
    anchored = _answer(_send(df, [key, text], anchors, buckets, False, True), buckets, False, True)
    near = df.join(anchored, F.col(key) == F.col("_doc"), "left").drop("_doc")
    matched = _answer(_send(near, [key, text, "_found"], windows, buckets, True, False), buckets, True, False)
    schema = T.StructType([*df.schema]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return df.join(matched, F.col(key) == F.col("_doc"), "left").drop("_doc").mapInArrow(remove, schema)
