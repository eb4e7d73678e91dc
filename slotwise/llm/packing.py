"""Best-fit packing of token sequences, reduced by dominance first.

Pieces of text (lengths up to a capacity) are to fill as few sequences as they
can. Only their lengths matter, so the plan is made on the number of pieces of
each length: at most `capacity` numbers, whatever the number of documents.

1. Dominance (after Martello and Toth). If a long piece has room for one further
   piece at most, or if some piece fills its sequence to the last token, then the
   pair with the longest piece that fits is at least as good as any other
   sequence with that long piece. Such sequences are fixed for good, which
   shrinks what is left.
2. Best fit, longest first: each piece goes to the fullest open sequence that
   has room for it.

The plan is a short list of slots ("pieces 100 to 299 of length 512, four to a
sequence, from sequence 70 on"). Pieces are numbered within their length by
Spark, and each looks up its own slot.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.bpe import share_file
from slotwise.session import ensure_checkpoint_dir, ship_package


#: Signs between a Latin letter and white space or the end. (İ ends in a mark once it is lower-cased, which belongs to the signs.)
LAST_SIGNS = r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([!-/:-@\[-`{-~]+)([\t-\r ]|$)"
#: Marks that A-Z compose with.
COMPOSING = "[\u0300-\u037f]"
#: Bytes of text, or words of one long text, and new words that are worked at once; these bound a task's memory.
TEXT_AT_ONCE, WORDS_AT_ONCE = 2_000_000, 20_000


class Slot(NamedTuple):
    """Pieces `first` and on of a length: `each` to a sequence, from `offset` in sequence `sequence` and those after it."""

    length: int
    first: int
    each: int
    sequence: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Slots for counts[length] pieces of each length, 1 to `capacity`."""
    left = {length: n for length, n in counts.items() if n > 0}
    placed = dict.fromkeys(left, 0)
    slots: list[Slot] = []
    used = 0

    def place(length: int, n: int, each: int, sequence: int, offset: int) -> None:
        slots.append(Slot(length, placed[length], each, sequence, offset))
        placed[length] += n
        left[length] -= n
        if not left[length]:
            del left[length]

    reduced = True
    while reduced:
        reduced = False
        for length in sorted(left, reverse=True):
            if length not in left:
                continue
            room = capacity - length
            others = [x for x in sorted(left) if x != length or left[x] > 1]
            fits = others[: bisect_left(others, room + 1)]
            if not fits:
                n = left[length]
                place(length, n, 1, used, 0)
                used, reduced = used + n, True
                continue
            mate, least = fits[-1], fits[0]
            spare = left[least] - (least == length)
            second = least if spare > 1 else next((x for x in fits if x != least), capacity)
            if mate == room or least + second > room:
                n = left[length] // 2 if mate == length else min(left[length], left[mate])
                if mate == length:
                    place(length, 2 * n, 2, used, 0)
                else:
                    place(length, n, 1, used, 0)
                    place(mate, n, 1, used, length)
                used, reduced = used + n, True

    # Open sequences as (room, first sequence, number of sequences), the fullest first.
    open_: list[tuple[int, int, int]] = []
    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect_left(open_, (length, -1, -1))
            if at < len(open_):
                room, sequence, n = open_.pop(at)
            else:
                room, sequence, n = capacity, used, -(-left[length] // (capacity // length))
                used += n
            each = room // length
            full = min(n, left[length] // each)
            if full:
                place(length, full * each, each, sequence, capacity - room)
                insort(open_, (room - each * length, sequence, full))
            if full < n:
                rest = left.get(length, 0)
                if rest:
                    place(length, rest, rest, sequence + full, capacity - room)
                    insort(open_, (room - rest * length, sequence + full, 1))
                if n - full - bool(rest):
                    insort(open_, (room, sequence + full + bool(rest), n - full - bool(rest)))
    return slots


def pack(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """`pieces` with sequence_id long and offset long: where each piece lies.

    Every length must be from 1 to `capacity`. Each sequence is filled without
    gaps from offset 0. Repeated rows are pieces of their own; an empty table
    stays empty. Columns of `pieces` with these names are replaced.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    # Written once: the numbers below must mean the same rows whenever a task is run again.
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    size, part = F.col(length).cast("long"), F.shiftrightunsigned("_row", 33)
    parts = pieces.groupBy(size.alias("_size"), part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_size").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0))).checkpoint()
    counts = {row[0]: row[1] for row in starts.groupBy("_size").agg(F.sum("_n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")
    slots = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(slots)

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def locate(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers, slots = lengths.to_numpy(), numbers.to_numpy(), shared.value
        place = slots[np.searchsorted(slots[:, 0] << 44 | slots[:, 1], lengths << 44 | numbers, "right") - 1]
        row, column = np.divmod(numbers - place[:, 1], place[:, 2])
        return pa.StructArray.from_arrays(
            [pa.array(place[:, 3] + row), pa.array(place[:, 4] + column * lengths)], ["sequence_id", "offset"]
        )

    within = F.row_number().over(Window.partitionBy("_size", "_part").orderBy("_row"))
    numbered = pieces.withColumns({"_size": size, "_part": part}).withColumn("_within", within)
    return (
        numbered.join(starts.drop("_n"), ["_size", "_part"])
        .withColumn("_at", locate("_size", F.col("_start") + F.col("_within") - 1))
        .withColumns({"sequence_id": F.col("_at.sequence_id"), "offset": F.col("_at.offset")})
        .drop("_row", "_size", "_part", "_within", "_start", "_at")
    )


def words_of(texts: pa.Array) -> pa.ListArray:
    """The words of each text as the tokenizer sees them, with fewer distinct ones.

    It lower-cases and starts a new piece between letters and signs anyway, so A-Z
    can be lower-cased and signs that end a word can stand alone. Only a capital with
    a combining mark must stay: the tokenizer composes the two first, and some marks
    only compose with the small letter.
    """
    marked = pc.match_substring_regex(texts, COMPOSING)
    texts = pc.if_else(marked, texts, pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, pattern=LAST_SIGNS, replacement=r"\1 \2\3"))


class WordIds:
    """Token ids of texts, put together from those of their words; keeps the ids of the first `keep` distinct words."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], keep: int = 400_000):
        self.encode, self.keep = encode, keep
        self.known: dict[str, bytes] = {}

    def _packed(self, words: list[str]) -> list[bytes]:
        """The ids of each of these distinct words, as 32-bit numbers."""
        packed = list(map(self.known.get, words))
        new = [i for i, ids in enumerate(packed) if ids is None]
        for at in range(0, len(new), WORDS_AT_ONCE):
            some = new[at : at + WORDS_AT_ONCE]
            for i, ids in zip(some, self.encode([words[i] for i in some])):
                packed[i] = np.array(ids, "<u4").tobytes()
        self.known.update((words[i], packed[i]) for i in new[: max(0, self.keep - len(self.known))])
        return packed

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        lists = words_of(texts)
        words, ids, ends = lists.flatten(), [np.empty(0, "<u4")], [np.zeros(1, np.int64)]
        for at in range(0, len(words), TEXT_AT_ONCE):
            coded = words.slice(at, TEXT_AT_ONCE).dictionary_encode()
            packed = self._packed(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
            starts = np.cumsum([0, *map(len, packed)]) // 4
            each = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<u4")))
            found = each.take(coded.indices)
            ids.append(found.flatten().to_numpy())
            ends.append(ends[-1][-1] + np.cumsum(pc.list_value_length(found).to_numpy(), dtype=np.int64))
        counts = pc.list_value_length(lists).to_numpy()
        return np.split(np.concatenate(ids), np.concatenate(ends)[np.cumsum(counts, dtype=np.int64)][:-1])


@lru_cache(maxsize=2)
def _word_ids(file: str) -> WordIds:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already uses every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(SparkFiles.get(file))
    tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
    return WordIds(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])


def text_groups(texts: pa.Array) -> Iterator[pa.Array]:
    """`texts` in slices of about `TEXT_AT_ONCE` bytes, or one longer text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + TEXT_AT_ONCE, "right")))
        yield texts.slice(start, end - start)
        start = end


def token_pieces(
    df: DataFrame, tokenizer_path: str, capacity: int, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> DataFrame:
    """(key, piece int, start long, length long, ids binary): every text's token ids, cut at `capacity`.

    `tokenizer_path` is a `tokenizers` file that lower-cases, drops white space and
    parts letters from signs, so words can be encoded one by one. Each text ends with `end_id`; a null or
    empty text is that id alone. ids holds little-endian unsigned 32-bit numbers.
    """
    ship_package(df.sparkSession)
    file = share_file(df.sparkSession, tokenizer_path)
    df = df.select(key, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids = _word_ids(file)
        names = [key, "piece", "start", "length", "ids"]
        for batch in batches:
            rows, held = [], 0
            texts = pc.fill_null(batch.column(1), "")
            for doc, ids in zip(batch.column(0), (ids for some in text_groups(texts) for ids in word_ids(some))):
                ids = np.append(ids, end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    some = ids[start : start + capacity]
                    rows.append((doc.as_py(), piece, start, len(some), some.tobytes()))
                held += len(ids)
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    from pyspark.sql.pandas.types import to_arrow_type

    types = [to_arrow_type(df.schema[0].dataType), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    schema = T.StructType([df.schema[0]]).add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")
    return df.mapInArrow(cut, schema)
