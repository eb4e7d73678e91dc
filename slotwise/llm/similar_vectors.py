"""All pairs of vectors with a high cosine, by tiles in the order of principal components.

Vectors are scaled to length 1 and turned so that their leading dimensions hold
most of their length. Two blocks of vectors form a tile. In a tile the products
over the leading dimensions come first. What the other dimensions can add to a
pair is at most the product of the two vectors' remaining lengths (suffix norms).
Pairs that can't reach the threshold with that are dropped, and only rows and
columns that still hold a pair go on to the next dimensions. The bound costs
nothing extra: a vector's suffix norm is one more dimension of the same matrix
product.

The turn changes no cosine, and what is left at the end is decided on the unturned
vectors in double precision, so the result is exact. Equal vectors are compared
once. A tile reports how many links each vector has and a star of each group, not
the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.components import join_labels, smallest_member
from slotwise.llm.vectors import block_of, is_usable, matrix
from slotwise.session import ensure_checkpoint_dir, ship_package

#: Numbers in a block of vectors, and rows of a tile that are compared at once.
BLOCK_NUMBERS, STRIP = 1 << 19, 1_024
#: Room for the rounding of single precision in the bounds.
ROUNDING = 1e-4


def suffix_cuts(x: np.ndarray) -> list[int]:
    """Where to stop and look: after half of the squared length, and after three quarters of it."""
    share = np.cumsum((x * x).mean(0))
    return sorted({int(np.searchsorted(share, part * share[-1])) + 1 for part in (0.5, 0.75)} - {x.shape[1]})


def with_suffix_norm(x: np.ndarray, start: int, end: int) -> np.ndarray:
    """Dimensions `start` to `end`, and as one more dimension the length of what follows `end`."""
    rest = np.sqrt(np.maximum((x[:, end:] ** 2).sum(1, keepdims=True), 0))
    return np.concatenate([x[:, start:end], rest], axis=1).astype(np.float32)


def similar_pairs(x: np.ndarray, y: np.ndarray, turn: np.ndarray, threshold: float):
    """Yields index arrays (i, j) of all pairs of unit vectors x[i], y[j] with a cosine of `threshold` or more."""
    px, py = x @ turn, y @ turn
    cuts = suffix_cuts(py)
    lead = [(with_suffix_norm(px, 0, c), with_suffix_norm(py, 0, c)) for c in cuts]
    for at in range(0, len(x), STRIP):
        rows, columns = np.arange(at, min(at + STRIP, len(x))), np.arange(len(y))
        for lead_x, lead_y in lead:
            reach = lead_x[rows] @ lead_y[columns].T >= threshold - ROUNDING
            rows, columns = rows[reach.any(1)], columns[reach.any(0)]
            if not len(rows):
                break
        if len(rows):
            i, j = np.nonzero(x[rows] @ y[columns].T >= threshold)
            yield rows[i], columns[j]


def _tile(table: pa.Table, turns: dict[int, np.ndarray], threshold: float) -> pa.Table:
    """(node, links, root): links of each vector within the tile, and the smallest member of its group there."""
    table = table.sort_by([("block", "ascending")])
    node, copies, block = (table.column(c).to_numpy() for c in ("node", "copies", "block"))
    x = matrix(table.column("vector"))
    x /= np.abs(x).max(1, keepdims=True)  # so that squares of very large or small numbers stay in range
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    split = int(np.searchsorted(block, block[0], "right"))
    alone = split == len(x)
    first, second = (slice(0, split), slice(0, split)) if alone else (slice(0, split), slice(split, None))
    links, label = np.zeros(len(x), np.int64), np.arange(len(x))
    for i, j in similar_pairs(x[first], x[second], turns.get(x.shape[1], np.eye(x.shape[1])), threshold):
        j = j + (0 if alone else split)
        i, j = i[i != j], j[i != j]
        links += np.bincount(i, copies[j], len(x)).astype(np.int64)
        if not alone:  # a block with itself meets each pair twice
            links += np.bincount(j, copies[i], len(x)).astype(np.int64)
        label = join_labels(label, i, j)
    found = np.flatnonzero(links)
    return pa.table({"node": node[found], "links": links[found], "root": node[label[found]]})


def similar_vectors(df: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept): links and group of every row by cosine >= `threshold` (above 0).

    n_links counts the other rows linked directly, repeated rows included;
    component_id is the smallest key that links reach, the row's own included;
    kept says whether that is the row's own. Vectors that are null, zero or hold
    null or non-finite numbers link with nothing, and vectors of different lengths
    don't link. A null key is never the smallest unless a group has no other.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = df.select(F.col(key).alias("key"), F.when(is_usable(F.col(vector)), F.col(vector)).alias("vector"))
    distinct = rows.filter("vector IS NOT NULL").groupBy("vector").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()

    sizes = {r[0]: r[1] for r in distinct.groupBy(F.size("vector")).count().collect()}
    turns, tiles = {}, []
    for length, n in sizes.items():
        same = distinct.filter(F.size("vector") == length)
        if n > length:
            scale = F.array_max(F.transform("vector", F.abs))
            scaled = same.select(array_to_vector(F.transform("vector", lambda x: (x / scale).cast("double"))).alias("v"))
            turns[length] = PCA(k=length, inputCol="v", outputCol="turned").fit(scaled).pc.toArray()
        block = max(STRIP, BLOCK_NUMBERS // length)
        blocks = -(-n // block)
        other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        dealt = same.withColumn("block", block_of(F.col("node"), n, block).cast("long")).withColumn("other", other)
        # A tile of a block with itself is its own; else both blocks send their vectors to it.
        tiles.append(dealt.withColumn("tile", F.array(F.lit(length), F.least("block", "other"), F.greatest("block", "other"))))
    if not tiles:
        return rows.select(F.col("key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("key").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    every = tiles[0]
    for more in tiles[1:]:
        every = every.unionByName(more)
    shared = spark.sparkContext.broadcast(turns)
    found = (
        every.select("tile", "block", "node", "copies", "vector")
        .groupBy("tile")
        .applyInArrow(lambda table: _tile(table, shared.value, threshold), "node long, links long, root long")
        .checkpoint()
    )
    groups = smallest_member(distinct.select("node", "first"), found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = distinct.join(links, "node", "left").join(groups, "node").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    result = rows.join(labelled.checkpoint(), "vector", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vector").isNull(), F.col("key")).otherwise(F.col("component_id")).cast("long").alias("component_id"),
    )
    return result.withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
