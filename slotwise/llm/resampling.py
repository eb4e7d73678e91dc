"""Importance resampling: draw the documents that look most like a target collection.

Every run of one to three words is a feature, and its CRC-32 picks one of a fixed
number of buckets. A bucket's gain is the log ratio of its share in the target to its
share in the corpus; a document's weight is the sum over its features. Gumbel noise,
made from the document's key, turns "take the highest" into weighted sampling
without replacement.

CRC-32 is linear: a text's value is the exclusive or of what each byte adds, which
depends on the byte and its distance from the end, and of a constant for the length.
With a table of both, all features of a batch are hashed by array operations. A run
of words shares the part of its last words with the shorter run, so each byte is
looked up once for each feature length. Features longer than the table are folded
block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.ranking import global_row_number
from slotwise.llm.words import Words, find_words, slices, text_slices, word_bytes
from slotwise.session import ensure_checkpoint_dir, ship_package

#: Distances from the end that the table covers, and bytes of text that are hashed at once.
REACH, BYTES_AT_ONCE = 1_024, 1_000_000
#: Words are runs of digits, letters and all that is not ASCII.
WORD_BYTES = word_bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


@lru_cache(maxsize=1)
def crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """What each byte adds by its place from the end (flat: place * 256 + byte), and the CRC-32 of zero bytes by length.

    The last byte has place 1. At place 0, behind the end, nothing is added.
    """
    step = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    adds = [np.zeros(256, np.uint32), step]
    for _ in range(REACH - 1):
        adds.append((adds[-1] >> np.uint32(8)) ^ step[adds[-1] & np.uint32(255)])
    return np.concatenate(adds), np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def crc_of_long(span: np.ndarray) -> int:
    """The CRC-32 of bytes of any length, folded block by block: the state so far changes the next four bytes."""
    adds, _ = crc_tables()
    state = 0xFFFFFFFF
    first = (len(span) - 4) % (REACH - 4) + 4
    for a, b in zip([0, *range(first, len(span), REACH - 4)], range(first, len(span) + 1, REACH - 4)):
        block = span[a:b].astype(np.int64)
        block[:4] ^= np.frombuffer(state.to_bytes(4, "little"), np.uint8)
        state = int(np.bitwise_xor.reduce(adds[np.arange(b - a, 0, -1) * 256 + block]))
    return state ^ 0xFFFFFFFF


def feature_hashes(words: Words, a: int, b: int, longest: int = 3) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature length: the first words (positions from `a` to `b`) of all features, and their CRC-32."""
    adds, of_zeros = crc_tables()
    starts, rows = words.starts, words.rows
    stop = min(b + longest - 1, len(starts))  # features that start before b may end behind it
    first, last = starts[a:stop], words.ends[a:stop]
    text = words.text[first[0] : last[-1] + 1]
    size = last - first + 1  # with the space behind the word
    cell = (np.repeat(last, size) - np.arange(first[0], last[-1] + 1)) * 256 + text
    tail = np.zeros(stop - a, np.uint32)  # what the following words add
    reach = np.zeros(stop - a, np.int64)  # place of the space: the length of what follows it
    for n in range(1, longest + 1):
        cells = cell + np.repeat(reach * 256, size) if n > 1 else cell
        length = reach + size - 1
        if length.max() > REACH:
            cells = np.minimum(cells, len(adds) - 1)  # too long for the table, see below
        whole = np.bitwise_xor.reduceat(adds[cells], first - first[0]) ^ tail
        hashes = whole ^ of_zeros[np.minimum(length, REACH)]
        begins = np.arange(a, min(b, len(starts) - n + 1))
        begins = begins[rows[begins] == rows[begins + n - 1]]
        for at in begins[length[begins - a] > REACH]:
            hashes[at - a] = crc_of_long(words.text[starts[at] : words.ends[at + n - 1]])
        yield begins, hashes[begins - a]
        # One word more: this feature, after a space, is the next one's tail.
        tail, reach = np.append(whole[1:], np.uint32(0)), np.append(length[1:] + 1, 1)


def _buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words of some texts with the first word and the bucket of each feature."""
    for some in text_slices(texts, BYTES_AT_ONCE):
        words = find_words(some, WORD_BYTES)
        parts = [part for a, b in slices(words.ends, BYTES_AT_ONCE) for part in feature_hashes(words, a, b)]
        begins, hashes = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64), np.empty(0, np.uint32))
        yield words, begins, (hashes % np.uint32(buckets)).astype(np.int64)


def count_features(df: DataFrame, text: str = "text", buckets: int = 10_000) -> DataFrame:
    """(bucket long, n long): how many features of all texts fall into each bucket that has any."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found in _buckets(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([np.flatnonzero(total), total[total > 0]], ["bucket", "n"])

    return df.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """The gain of each bucket, in thousandths, from the counts of `count_features`.

    floor(1000 ln(((t + 1) / (T + buckets)) / ((s + 1) / (S + buckets)))), where s and t
    are the bucket's counts and S and T their sums.
    """
    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, df in ((s, corpus), (t, target)):
        for row in df.collect():  # a row for each bucket
            counts[row.bucket] = row.n
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio.tolist()], np.int64)


def resample(
    df: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 5,
    min_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
) -> DataFrame:
    """(key, n_features, weight, score, rank), all long: which documents to draw to resemble `target`.

    Of the documents with `min_words` words at least, `percent` in a hundred get a rank,
    from 1 by falling score, ties to the smaller key; the others' rank is null. Null,
    empty and wordless texts have weight 0 and are never drawn. Repeated rows each
    count. A null key draws the noise of an empty key. `target` needs a column named
    like `text`; an empty one makes rare features the better ones.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    gains = spark.sparkContext.broadcast(
        bucket_gains(count_features(df, text, buckets), count_features(target, text, buckets), buckets)
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for words, begins, bucket in _buckets(batch.column(1), buckets):
                row = words.rows[begins]
                weight = np.zeros(len(words.counts), np.int64)
                np.add.at(weight, row, gains.value[bucket])
                found.append((words.counts, np.bincount(row, minlength=len(weight)), weight))
            columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["key", "n_words", "n_features", "weight"])

    keyed = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = f"key {keyed.schema['key'].dataType.simpleString()}, n_words long, n_features long, weight long"
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = keyed.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = scored.checkpoint()  # sorting reads its input twice
    drawn = scored.filter(F.col("n_words") >= min_words).count() * percent // 100
    enough = F.col("n_words") >= min_words
    placed = global_row_number(scored, [enough.desc(), F.desc("score"), F.asc("key"), F.asc("n_features"), F.asc("weight")], "place")
    rank = F.when(enough & (F.col("place") <= drawn), F.col("place"))
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))
