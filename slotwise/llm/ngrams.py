"""A word-pair language model with interpolated modified Kneser-Ney smoothing.

The probability of a word after another is what its pair count leaves after a
discount, plus the discounted mass times a lower-order probability, which counts
the different words that a word follows. Words not seen in training share one part
of a uniform last level. Discounts come from how many pairs occur once, twice and so on.

Spark counts in two steps. Tasks send their distinct pairs, packed, to a grid of
shards: the row is a range of first words, the column a range of second words, so
that no shard has to take all pairs of a frequent word. What a shard finds about
single words goes on to shards of words. Each shard writes sorted arrays of hashes
and counts to the shared folder. Workers map these files into memory and look the
words and pairs of a batch up in order, one shard at a time. So a worker's memory
doesn't grow with the model, and nothing of it passes through the driver but one
row of sums.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.llm.groups import map_whole_groups
from slotwise.llm.words import Words, find_words, text_slices, word_bytes
from slotwise.session import ship_package

#: Words are separated by ASCII white space.
WORD_BYTES = word_bytes([32, *range(9, 14)])
#: Stands before the first and behind the last word of every text.
BOUNDARY = np.uint64(0)
#: Bytes of text that a task reads at once, tokens whose pairs it counts together, and bytes of text to a shard of pairs.
BYTES_AT_ONCE, TOKENS_AT_ONCE, BYTES_PER_SHARD = 8_000_000, 2_000_000, 8_000_000
PACKED = "shard long, firsts binary, runs binary, seconds binary, counts binary"
WORD_COLUMNS = ["total", "followers", "once", "twice", "thrice", "four_times", "before"]
HASH_BITS, SHARD_BITS = 48, 20


def tokens_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each text (its words, then a boundary), and where each text starts."""
    starts = np.concatenate([[0], np.cumsum(words.counts + 1)[:-1]]).astype(np.int64)
    tokens = np.full(len(words.ends) + len(words.counts), BOUNDARY)
    tokens[np.arange(len(words.ends)) + words.rows] = words.hashes()
    return tokens, starts


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Ranges of hashes of equal width; there may be as many as 2 ** SHARD_BITS."""
    return (hashes >> np.uint64(HASH_BITS - 32)) * np.uint64(shards) >> np.uint64(32)


def pair_keys(first: np.ndarray, second: np.ndarray, side: int) -> np.ndarray:
    """A 64-bit key of each pair of words; the top bits are its shard."""
    mixed = (first * np.uint64(0x9E3779B97F4A7C15) ^ second) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    shard = _shard_of(first, side) * np.uint64(side) + _shard_of(second, side)
    return shard << np.uint64(64 - SHARD_BITS) | (mixed >> np.uint64(SHARD_BITS))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])


def _six_bytes(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six_bytes(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").reshape(-1)


def _pack_pairs(tokens: np.ndarray, side: int) -> pa.RecordBatch:
    """The distinct pairs of tokens of whole texts with their counts, one row for each shard; first words are stored once for each run."""
    first, second = np.roll(tokens, 1), tokens
    order = np.argsort(pair_keys(first, second, side))
    first, second = first[order], second[order]
    starts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    counts = np.diff([*starts, len(first)])
    first, second = first[starts], second[starts]
    shard = (_shard_of(first, side) * np.uint64(side) + _shard_of(second, side)).astype(np.int64)
    order = np.lexsort((first, shard))
    first, second, counts, shard = first[order], second[order], counts[order], shard[order]
    rows, begins = [], _starts(shard)
    for a, b in zip(begins, [*begins[1:], len(shard)]):
        runs, some = _starts(first[a:b]), counts[a:b]
        some = some.astype(np.uint8) if some.max() < 256 else some.astype(np.int64)
        lengths = np.diff([*runs, b - a]).astype(np.int32)
        rows.append((int(shard[a]), _six_bytes(first[a:b][runs]), lengths.tobytes(), _six_bytes(second[a:b]), some.tobytes()))
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.binary()] * 4])], PACKED.replace(",", "").split()[::2]
    )


def _unpack_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first, second, counts = [], [], []
    for row in zip(*(table.column(c) for c in ("firsts", "runs", "seconds", "counts"))):
        heads, runs, tails, times = (cell.as_py() for cell in row)
        first.append(np.repeat(_from_six_bytes(heads), np.frombuffer(runs, np.int32)))
        second.append(_from_six_bytes(tails))
        counts.append(np.frombuffer(times, np.uint8 if len(times) == len(second[-1]) else np.int64).astype(np.int64))
    return np.concatenate(first), np.concatenate(second), np.concatenate(counts)


def _each_shard(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """`work` applied to the rows of one shard after the other."""

    def run(table: pa.Table) -> pa.Table:
        begins = _starts(table.column("shard").to_numpy()).tolist()
        return pa.concat_tables([work(table.slice(a, b - a)) for a, b in zip(begins, [*begins[1:], len(table)])])

    return run


class ShardFiles:
    """Sorted hashes with columns of numbers, one file each, in a folder that all workers reach."""

    def __init__(self, folder: str):
        self.folder = re.sub("^file:/+", "/", folder)

    def write(self, name: str, **columns: np.ndarray) -> None:
        """Write the columns of one shard; a task that is run again writes the same once more."""
        fs, folder = pa.fs.FileSystem.from_uri(self.folder)
        fs.create_dir(folder)
        for column, values in columns.items():
            if column != "keys":
                values = values.astype(np.min_scalar_type(int(values.max(initial=0))))
            path = f"{folder}/{name}.{column}.npy"
            unfinished = f"{path}.{uuid.uuid4().hex}"
            with fs.open_output_stream(unfinished) as out:
                np.lib.format.write_array(out, values)
            fs.move(unfinished, path)

    def map(self, name: str, column: str) -> np.ndarray | None:
        """One column, mapped into memory where the folder is mounted, else read; None if the shard has no rows."""
        fs, folder = pa.fs.FileSystem.from_uri(self.folder)
        path = f"{folder}/{name}.{column}.npy"
        if fs.get_file_info(path).type == pa.fs.FileType.NotFound:
            return None
        if isinstance(fs, pa.fs.LocalFileSystem):
            return np.load(path, mmap_mode="r")
        with fs.open_input_stream(path) as stream:
            return np.lib.format.read_array(pa.PythonFile(stream))

    def look_up(self, kind: str, keys: np.ndarray, shard: np.ndarray, columns: list[str]) -> list[np.ndarray]:
        """The columns' values for sorted `keys`, whose shards are sorted too; 0 for a key that isn't there."""
        found = [np.zeros(len(keys), np.int64) for _ in columns]
        begins = _starts(shard)
        for a, b in zip(begins, [*begins[1:], len(keys)]):
            name = f"{kind}-{int(shard[a])}"
            stored = self.map(name, "keys")
            if stored is None:
                continue
            at = np.minimum(np.searchsorted(stored, keys[a:b]), len(stored) - 1)
            hit = stored[at] == keys[a:b]
            for values, column in zip(found, columns):
                values[a:b][hit] = self.map(name, column)[at[hit]]
        return found


def _discounts(counts: list[int]) -> np.ndarray:
    """Discounts for counts of 0, 1, 2 and more, from how many items occur 1, 2, 3 and 4 times.

    Where too few items occur for an estimate between 0 and the count, the discounts are 0.5, 1 and 1.5.
    """
    one, two, three, four = counts
    if min(counts) > 0:
        share = one / (one + 2 * two)
        found = [0.0, 1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three]
        if all(0 <= d <= k for k, d in enumerate(found)):
            return np.array(found)
    return np.array([0, 0.5, 1.0, 1.5])


@dataclass(frozen=True)
class NgramModel:
    """Where the counts are stored, and the sums and discounts of the whole model."""

    folder: str
    side: int  # there are side * side shards of pairs, and as many of words
    tokens: int
    types: int
    pairs: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    lower_mass: float  # discounted mass of the lower order, shared by all types and the unknown word

    def log_probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of each token's probability after the one before it, and each token's count in training.

        `tokens` are those of whole texts, each closed by a boundary.
        """
        files, shards = ShardFiles(self.folder), self.side**2
        known, word = np.unique(tokens, return_inverse=True)
        names = ["total", "followers", "once", "twice", "before"]
        total, followers, once, twice, left = files.look_up("words", known, _shard_of(known, shards), names)
        lower = (left - self.word_discounts[np.minimum(left, 3)]) / max(self.pairs, 1) + self.lower_mass / (self.types + 1)
        share = np.maximum(total, 1)
        held_back = np.stack([once, twice, followers - once - twice], 1) @ self.pair_discounts[1:]
        mass = np.where(total > 0, held_back / share, 1.0)
        # The last token is a boundary, which is also what stands before the first.
        keys, pair = np.unique(pair_keys(np.roll(tokens, 1), tokens, self.side), return_inverse=True)
        (times,) = files.look_up("pairs", keys, keys >> np.uint64(64 - SHARD_BITS), ["counts"])
        place = np.empty(len(keys), np.int64)
        place[pair] = np.arange(len(tokens))  # one place where each pair stands
        second, first = word[place], word[place - 1]
        found = (times - self.pair_discounts[np.minimum(times, 3)]) / share[first] + mass[first] * lower[second]
        return np.log10(found)[pair], total[word]


def fit_ngrams(df: DataFrame, folder: str, text: str = "text") -> NgramModel:
    """Learn from the whole texts of `df` (null: empty) and write the model to `folder`, a new one that all workers reach.

    Words are separated by ASCII white space; A-Z count as a-z. All pairs are kept.
    Without rows the model knows no word, and every token has probability 1.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.col(text).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = min(int(np.ceil(np.sqrt(size / BYTES_PER_SHARD))) or 1, 1 << SHARD_BITS // 2)
    files = ShardFiles(folder)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for some in text_slices(batch.column(0), BYTES_AT_ONCE):
                held.append(tokens_of(find_words(some, WORD_BYTES))[0])
                count += len(held[-1])
                if count > TOKENS_AT_ONCE:
                    yield _pack_pairs(np.concatenate(held), side)
                    held, count = [], 0
        if count:
            yield _pack_pairs(np.concatenate(held), side)

    def merge_pairs(table: pa.Table) -> pa.Table:
        """Write a shard of pairs; returns what it says about single words."""
        first, second, counts = _unpack_pairs(table)
        keys = pair_keys(first, second, side)
        order = np.argsort(keys)
        starts = _starts(keys[order])
        counts = np.add.reduceat(counts[order], starts)
        kept = order[starts]
        keys, first, second = keys[kept], first[kept], second[kept]
        files.write(f"pairs-{table.column('shard')[0].as_py()}", keys=keys, counts=counts)
        del keys, kept, starts
        order = np.argsort(first)
        begins = _starts(first[order])
        times = counts[order]
        ahead = [np.add.reduceat(times, begins), np.diff([*begins, len(times)])]
        ahead += [np.add.reduceat(times == n, begins, dtype=np.int64) for n in (1, 2, 3, 4)]
        follows, before = np.unique(second, return_counts=True)
        words = np.concatenate([first[order][begins], follows])
        ahead = [np.concatenate([x, np.zeros(len(follows), np.int64)]) for x in ahead]
        before = np.concatenate([np.zeros(len(begins), np.int64), before])
        shard = _shard_of(words, side * side).astype(np.int64)
        return pa.table([shard, words.astype(np.int64), *ahead, before], ["shard", "word", *WORD_COLUMNS])

    def merge_words(table: pa.Table) -> pa.Table:
        """Write a shard of words; returns its sums."""
        words = table.column("word").to_numpy().astype(np.uint64)
        order = np.argsort(words)
        starts = _starts(words[order])
        sums = {c: np.add.reduceat(table.column(c).to_numpy()[order], starts) for c in WORD_COLUMNS}
        stored = {c: sums[c] for c in ("total", "followers", "once", "twice", "before")}
        files.write(f"words-{table.column('shard')[0].as_py()}", keys=words[order][starts], **stored)
        row = [len(starts), *(int(sums[c].sum()) for c in WORD_COLUMNS)]
        row += [int((sums["before"] == n).sum()) for n in (1, 2, 3, 4)] + [int((sums["before"] > 2).sum())]
        return pa.table([[x] for x in row], summary)

    summary = ["types", *WORD_COLUMNS, "left_1", "left_2", "left_3", "left_4", "left_more"]
    word_schema, summary_schema = (", ".join(f"{c} long" for c in names) for names in (["shard", "word", *WORD_COLUMNS], summary))
    found = map_whole_groups(texts.mapInArrow(send, PACKED), "shard", _each_shard(merge_pairs), word_schema, 1, side**2)
    parts = map_whole_groups(found, "shard", _each_shard(merge_words), summary_schema, 1, side**2)
    sums = parts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in summary)).first()
    word_discounts = _discounts([sums.left_1, sums.left_2, sums.left_3, sums.left_4])
    mass = np.array([sums.left_1, sums.left_2, sums.left_more]) @ word_discounts[1:] / sums.before if sums.before else 1.0
    pair_discounts = _discounts([sums.once, sums.twice, sums.thrice, sums.four_times])
    return NgramModel(folder, side, sums.total, sums.types, sums.before, pair_discounts, word_discounts, float(mass))


def score_texts(df: DataFrame, model: NgramModel, text: str = "text") -> DataFrame:
    """`df` with n_tokens, n_known long, base_score and score double for each whole text.

    n_tokens counts the words and the text's end; n_known those seen in training.
    score is the sum of the tokens' log10 probabilities by the model; 10 to the power
    of -score / n_tokens is the perplexity. base_score is the same by single words
    alone, with 0.1 added to every count. A null text is empty: only its end is scored.
    Columns of `df` with these names are replaced.
    """
    ship_package(df.sparkSession)
    results = ["n_tokens", "n_known", "base_score", "score"]
    df = df.drop(*results)
    names = df.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for some in text_slices(batch.column(text), BYTES_AT_ONCE):
                tokens, starts = tokens_of(find_words(some, WORD_BYTES))
                logs, seen = model.log_probabilities(tokens)
                base = np.log10((seen + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
                sums = [np.add.reduceat(x, starts) for x in ((seen > 0).astype(np.int64), base, logs)]
                parts.append([np.diff([*starts, len(tokens)]), *sums])
            columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.empty(0)] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.float64(), pa.float64()])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], [*names, *results])

    schema = T.StructType([*df.schema])
    for name, kind in zip(results, ["long", "long", "double", "double"]):
        schema = schema.add(name, kind)
    return df.mapInArrow(score, schema)
