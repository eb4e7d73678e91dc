"""Near-duplicate texts by SimHash fingerprints, searched with BK-trees.

Fingerprints at `radius` or fewer differing bits are linked. Cut into
radius + 1 bands of bits, two such fingerprints agree in one band at least, so
all fingerprints with the same bits in a band form a shard and are only compared
there. Every shard has a BK-tree: a node's children are keyed by their Hamming
distance to it, and by the triangle inequality a search that stands at distance d
from a node follows only the edges d - radius to d + radius.

Shards that a large group of near copies fills are dealt out into chunks, and each
pair of chunks gets a tree of its own, so a task's memory is bounded. Trees travel
with the fingerprints they serve; nothing is gathered on the driver. A tree's links
leave the task already contracted to stars (see `components`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import join_labels, smallest_member
from slotwise.llm.groups import map_whole_groups
from slotwise.session import ensure_checkpoint_dir, ship_package

#: Fingerprints of a shard that are dealt into one chunk, and steps of a search that are held at once.
CHUNK, STEPS_AT_ONCE = 4_096, 1_000_000


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of the word shingles of `text`, as a signed number.

    Words are separated by ASCII white space, A-Z count as a-z. A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(b" ".join(s), 42) for s in shingles], np.uint64)
    ones = sum(
        np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        for some in np.array_split(hashes, len(hashes) // 100_000 + 1)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(df: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """`df` with column fingerprint long: the SimHash of the whole text (null or empty: 0)."""
    ship_package(df.sparkSession)

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", shingle) for t in texts], pa.int64())

    return df.withColumn("fingerprint", simhash(F.col(text)))


class BKForest:
    """One BK-tree for each value of `shard` (sorted) over distinct `prints` (uint64)."""

    def __init__(self, shard: np.ndarray, prints: np.ndarray):
        self.prints = prints
        starts = np.flatnonzero(np.concatenate([[True], shard[1:] != shard[:-1]]))
        self.root = np.repeat(starts, np.diff([*starts, len(shard)]))
        edges, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        rest = np.setdiff1d(np.arange(len(shard)), starts)
        at = self.root[rest]
        while len(rest):
            edge = at * 65 + np.bitwise_count(prints[rest] ^ prints[at])
            order = np.argsort(edge, kind="stable")
            rest, edge = rest[order], edge[order]
            first = np.concatenate([[True], edge[1:] != edge[:-1]])
            edges.append(edge[first])
            children.append(rest[first])
            at = np.repeat(rest[first], np.diff([*np.flatnonzero(first), len(edge)]))[~first]
            rest = rest[~first]
        order = np.argsort(all_edges := np.concatenate(edges))
        self.edges, self.children = all_edges[order], np.concatenate(children)[order]

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (a, b) of prints of one shard at `radius` or fewer differing bits, each pair once."""
        todo = [(np.arange(len(self.prints)), self.root)]
        while todo:
            asked, node = todo.pop()
            if len(asked) > STEPS_AT_ONCE:
                half = len(asked) // 2
                todo += [(asked[:half], node[:half]), (asked[half:], node[half:])]
                continue
            distance = np.bitwise_count(self.prints[asked] ^ self.prints[node]).astype(np.int64)
            near = (distance <= radius) & (asked < node)
            yield asked[near], node[near]
            low = np.searchsorted(self.edges, node * 65 + np.maximum(distance - radius, 0))
            high = np.searchsorted(self.edges, node * 65 + np.minimum(distance + radius, 64), "right")
            fan = high - low
            if total := int(fan.sum()):
                begin = np.repeat(low - np.cumsum(fan) + fan, fan)
                todo.append((np.repeat(asked, fan), self.children[begin + np.arange(total)]))


def _near_links(table: pa.Table, radius: int) -> pa.Table:
    shard, node = (table.column(c).to_numpy() for c in ("shard", "node"))
    forest = BKForest(shard, node.view(np.uint64))
    label = np.arange(len(node))
    for a, b in forest.within(radius):
        label = join_labels(label, a, b)
    moved = np.flatnonzero(label != np.arange(len(node)))
    return pa.table({"a": node[moved], "b": node[label[moved]]})


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all values of `prints` (node long, distinct) at `radius` or fewer differing bits."""
    bands = radius + 1
    ends = [64 * i // bands for i in range(bands + 1)]
    keys = [
        F.shiftrightunsigned("node", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) * bands + i
        for i, (lo, hi) in enumerate(zip(ends, ends[1:]))
    ]
    members = prints.select("node", F.explode(F.array(*keys)).alias("band"))
    large = members.groupBy("band").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks")).filter("chunks > 1")
    dealt = members.join(large, "band", "left").withColumn("mine", F.pmod(F.xxhash64("node"), F.col("chunks")))
    # A chunk meets each of the others; with two chunks or more, that also compares it with itself.
    other = F.explode(F.when(F.col("chunks").isNull(), F.expr("array(-1L)")).otherwise(F.expr("sequence(0L, chunks - 1)")))
    tiles = dealt.select("node", "band", "mine", other.alias("other")).filter("mine IS NULL OR mine != other")
    shard = F.when(F.col("mine").isNull(), F.xxhash64("band")).otherwise(
        F.xxhash64("band", F.least("mine", "other"), F.greatest("mine", "other"))
    )
    return map_whole_groups(
        tiles.select(shard.alias("shard"), "node"), "shard", lambda table: _near_links(table, radius), "a long, b long"
    )


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """(key, fingerprint long, component_id): the near-duplicate group of every row.

    component_id is the smallest key that can be reached over links, the row's
    own included. Texts without words share fingerprint 0 and are linked like any
    other. Repeated rows each get a row. A null key is kept and is never the
    smallest, unless a group has no other.
    """
    ensure_checkpoint_dir(df.sparkSession)
    marked = with_fingerprint(df.select(F.col(key).alias("key"), F.col(text).alias("text")), "text", shingle)
    marked = marked.select("key", F.col("fingerprint").alias("node")).checkpoint()
    nodes = marked.groupBy("node").agg(F.min("key").alias("first")).checkpoint()
    groups = smallest_member(nodes, near_fingerprints(nodes.select("node"), radius)).checkpoint()
    return marked.join(groups, "node").select(F.col("key").alias(key), F.col("node").alias("fingerprint"), "component_id")
