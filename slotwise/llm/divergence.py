"""How far the sources of each language differ in the words they use.

Counting works on the texts' Arrow buffers. Every word is a pointer into the text of
a slice of documents; pointers are put in order by a multikey quicksort that compares
eight bytes at a time and goes on only within runs that are equal so far. A run of
equal words then gives the word's occurrences and documents for each source, and only
these numbers leave the task.

The distance between two sources is the triangular discrimination of their smoothed
word shares, in whole billionths: the sum over words of (p - q)^2 / (p + q). A word
that a source lacks has the same share there whatever the word, so the sum over all
words follows from the words that both sources have, and from how often each source's
own counts occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.words import Words, find_words, text_slices, word_bytes
from slotwise.session import ensure_checkpoint_dir, ship_package

BYTES_AT_ONCE = 16_000_000
#: Terms are runs of ASCII letters and of all that is not ASCII.
TERM_BYTES = word_bytes([*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
SCALE = 1_000_000_000


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it."""
    change = np.zeros(len(columns[0]), bool)
    change[:1] = True
    for column in columns:
        change[1:] |= column[1:] != column[:-1]
    return change


def sort_pointers(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of words by their bytes, and where in that order a new word begins.

    `text` holds no zero byte, so shorter words come first.
    """
    windows = np.lib.stride_tricks.sliding_window_view(np.concatenate([text, np.zeros(8, np.uint8)]), 8)

    def eight_bytes(words: np.ndarray, depth: int) -> np.ndarray:
        at = np.minimum(starts[words] + depth, ends[words])
        unused = (8 - np.minimum(ends[words] - at, 8)).astype(np.uint64) * np.uint64(8)
        keys = windows[at].view(">u8").reshape(-1).astype(np.uint64)
        return np.where(unused < 64, keys >> np.minimum(unused, np.uint64(63)) << np.minimum(unused, np.uint64(63)), np.uint64(0))

    keys = eight_bytes(np.arange(len(starts)), 0)
    order = np.argsort(keys)
    new = _changes(keys[order])
    depth, active = 8, np.arange(len(order))
    while len(active):
        # Only runs of several words with bytes left are sorted on.
        run = np.cumsum(new[active])
        several = np.bincount(run) > 1
        several &= np.bincount(run, ends[order[active]] - starts[order[active]] > depth) > 0
        active, run = active[several[run]], run[several[run]]
        keys = eight_bytes(order[active], depth)
        place = np.lexsort((keys, run))
        order[active], keys = order[active][place], keys[place]
        new[active] |= _changes(run, keys)
        depth += 8
    return order, new


def _count_terms(words: Words, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(term, group, occurrences, documents) for the terms of some texts; `group` is a small number for each text."""
    starts = words.starts
    order, new = sort_pointers(words.text, starts, words.ends)
    term = np.cumsum(new) - 1
    heads = order[new]
    # Occurrences by term and document, then both by term and group.
    pairs, times = np.unique(term * len(group) + words.rows[order], return_counts=True)
    term, row = np.divmod(pairs, len(group))
    place = np.argsort(cell := term * (group.max() + 1) + group[row])
    begins = np.flatnonzero(_changes(cell[place]))
    term, group = term[place][begins], group[row[place][begins]]
    lengths = words.ends[heads] - starts[heads]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = words.text[np.repeat(starts[heads] - offsets[:-1], lengths) + np.arange(offsets[-1])]
    names = pa.LargeStringArray.from_buffers(len(heads), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())
    return names.take(pa.array(term)), group, np.add.reduceat(times[place], begins), np.diff([*begins, len(place)])


def count_terms(df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """(lang, source, term string, n, n_docs long): occurrences of each term and the documents that hold it."""
    ship_package(df.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for some in text_slices(batch.column(2), BYTES_AT_ONCE):
                langs, sources = (pc.dictionary_encode(batch.column(i).slice(at, len(some))) for i in (0, 1))
                at += len(some)
                words = find_words(some, TERM_BYTES)
                if not len(words.ends):
                    continue
                n_sources = len(sources.dictionary)
                group = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()
                terms, group, times, docs = _count_terms(words, group)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(group // n_sources)), sources.dictionary.take(pa.array(group % n_sources)), terms, times, docs],
                    ["lang", "source", "term", "n", "n_docs"],
                )

    given = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))))
    counted = given.mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    # A task has one row for a term and source, however often they occur. By term, so that terms can be summed up in place.
    return counted.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(n: Column | int, total: str = "total", kept: str = "kept") -> Column:
    """1 + floor(SCALE * (n + 2) / (total + 2 * kept)), exact for any count; null without kept terms."""
    n = F.lit(n) if isinstance(n, int) else n
    up = (n + 2).cast("decimal(24,0)") * F.lit(SCALE).cast("decimal(10,0)")
    down = F.col(total) + 2 * F.col(kept)
    return 1 + F.call_function("div", up, F.when(down > 0, down).cast("decimal(24,0)"))


def _distance(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q)), in whole numbers."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_divergence(
    df: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10, top: int = 10
) -> DataFrame:
    """(lang, source, part, item string, value long, rank int): what sets the sources of each language apart.

    Part `pair` has a row for each other source of the language: its distance over all
    terms that at least `min_docs` of the language's documents hold, the farthest
    first. Part `term` has the `top` terms that are more frequent in the source than
    in its language as a whole, by what they add to that distance. Equal values rank
    by item. Null texts, languages and sources count as empty ones. Sources without
    a kept term have the share of an unseen term everywhere, so they have distances,
    which are 0 if the language keeps no term.
    """
    ensure_checkpoint_dir(df.sparkSession)
    of_term = Window.partitionBy("lang", "term")
    terms = count_terms(df, text, lang, source).withColumns({"in_lang": F.sum("n").over(of_term), "held": F.sum("n_docs").over(of_term)})
    terms = terms.filter(F.col("held") >= min_docs).select("lang", "source", "term", "n", "in_lang").checkpoint()

    given = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source")))).distinct()
    langs = terms.groupBy("lang").agg(F.countDistinct("term").alias("kept"), F.sum("n").alias("lang_total"))
    totals = terms.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = given.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["total", "kept", "lang_total"])
    sources = sources.withColumn("unseen", _share(0)).checkpoint()
    terms = terms.join(sources, ["lang", "source"]).withColumn("p", _share(F.col("n")))

    # Every pair as if the sources had no term, then what the first source's terms add, then what shared terms add.
    one = sources.select("lang", "source", F.col("unseen").alias("p0"), "kept")
    other = sources.select("lang", F.col("source").alias("other"), F.col("unseen").alias("q0"))
    base = one.join(other, "lang").filter("source != other").select("lang", "source", "other", (F.col("kept") * _distance("p0", "q0")).alias("value"))
    levels = terms.groupBy("lang", "source", "p", F.col("unseen").alias("p0")).agg(F.count(F.lit(1)).alias("times"))
    alone = levels.join(other, "lang").filter("source != other")
    alone = alone.withColumn("value", F.col("times") * (_distance("p", "q0") - _distance("p0", "q0")))
    alone = alone.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    alone = alone.unionByName(alone.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    mine = terms.select("lang", "term", "source", "p", F.col("unseen").alias("p0"))
    theirs = terms.select("lang", "term", F.col("source").alias("other"), F.col("p").alias("q"), F.col("unseen").alias("q0"))
    both = mine.join(theirs, ["lang", "term"]).filter("source < other")
    both = both.withColumn("value", _distance("p", "q") - _distance("p", "q0") - _distance("p0", "q") + _distance("p0", "q0"))
    both = both.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = both.unionByName(both.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = base.unionByName(alone).unionByName(both).groupBy("lang", "source", "other").agg(F.coalesce(F.sum("value"), F.lit(0)).alias("value"))

    marked = terms.withColumn("q", _share(F.col("in_lang"), "lang_total")).filter("p > q").withColumn("value", _distance("p", "q"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    parts = [
        pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value").withColumn("rank", rank),
        marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value").withColumn("rank", rank).filter(F.col("rank") <= top),
    ]
    return parts[0].unionByName(parts[1])
