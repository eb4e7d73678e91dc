"""Nearest neighbours through randomly rotated one-bit codes.

Each vector is taken relative to the common centre, rotated at random and kept as
the signs of its dimensions, packed to bits, with two numbers: its distance from
the centre, and its product with its own sign vector. The product of the signs with
a query, divided by the latter, is an unbiased estimate of the cosine, whose error
has a known bound. A block is searched by the estimates: the best of them are
measured exactly, and then every vector that by its error bound could be nearer
than the k-th of those. So the bounds, not a fixed number, choose what is reranked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.vectors import block_of, is_usable, matrix
from slotwise.session import ensure_checkpoint_dir, ship_package

#: Numbers in a block of vectors, and queries that meet a block at once.
BLOCK_NUMBERS, QUERY_BLOCK = 1 << 20, 1_024
#: Standard errors that an estimate may be off; the bound fails for one pair in some thousands.
ERRORS = 4.0


def rotation(length: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((length, length)))[0]


def one_bit_codes(x: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre, and the product of each unit vector with its unit sign vector."""
    moved = (x - centre) @ turn
    radius = np.linalg.norm(moved, axis=1)
    own = np.abs(moved).sum(1) / np.maximum(radius, 1e-300) / np.sqrt(x.shape[1])
    return np.packbits(moved > 0, axis=1), radius, np.where(radius > 0, own, 1.0)


def search_block(
    ids: np.ndarray, bits: np.ndarray, radius: np.ndarray, own: np.ndarray, x: np.ndarray,
    query_ids: np.ndarray, queries: np.ndarray, centre: np.ndarray, turn: np.ndarray, k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the positions of its k nearest vectors in the block (ties: smaller id) and their distances."""
    length = x.shape[1]
    signs = np.unpackbits(bits, axis=1, count=length).astype(np.float32) * 2 - 1
    moved = (queries - centre) @ turn
    query_radius = np.linalg.norm(moved, axis=1)
    unit = moved / np.maximum(query_radius, 1e-300)[:, None] / np.sqrt(length)
    error = ERRORS * np.sqrt(np.maximum(1 - own**2, 0) / max(length - 1, 1)) / own
    found = []
    for i, query in enumerate(queries):
        cosine = (signs @ unit[i].astype(np.float32)) / own
        product = 2 * radius * query_radius[i]
        estimate = radius**2 + query_radius[i] ** 2 - product * cosine
        others = ids != query_ids[i]
        estimate[~others] = np.inf
        best = np.argpartition(estimate, k)[:k] if len(ids) > k else np.arange(len(ids))
        best = best[others[best]]
        reach = ((x[best] - query) ** 2).sum(1).max(initial=0) if len(best) == k else np.inf
        near = np.flatnonzero(others & (estimate - product * error <= reach * (1 + 1e-6)))
        near = np.union1d(near, best)
        distance = np.sqrt(((x[near] - query) ** 2).sum(1))
        order = np.lexsort((ids[near], distance))[:k]
        found.append((near[order], distance[order]))
    return found


def nearest_vectors(df: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank from 1, key, score): for each row where `is_query` holds, its k nearest other rows.

    score is the Euclidean distance in double precision; ties go to the smaller
    key. All rows are candidates but those with the query's own key. Vectors that
    are null, zero or hold null or non-finite numbers, and rows without a key, take
    no part; vectors of different lengths are never compared. With k candidates or
    fewer, all are returned. A query that is repeated counts once, repeated
    candidates count each.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks"))
    rows = rows.filter(F.col("id").isNotNull() & is_usable(F.col("vector"))).withColumn("length", F.size("vector"))
    as_vector = array_to_vector(F.col("vector").cast("array<double>"))
    centres, sizes = {}, {}
    for row in rows.groupBy("length").agg(Summarizer.mean(as_vector).alias("mean"), F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asked")).collect():
        centres[row.length], sizes[row.length] = row["mean"].toArray(), (row.n, row.asked)
    if not sizes:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    shared = spark.sparkContext.broadcast({n: (centre, rotation(n)) for n, centre in centres.items()})

    def encode(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                some = batch.filter(pa.array(lengths == length))
                bits, radius, own = one_bit_codes(matrix(some.column("vector")), *shared.value[int(length)])
                codes = [pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(radius), pa.array(own)]
                yield pa.RecordBatch.from_arrays([*some.columns, *codes], [*some.schema.names, "bits", "radius", "own"])

    kind = dict(rows.dtypes)["vector"]
    coded = rows.mapInArrow(encode, f"id long, vector {kind}, asks boolean, length int, bits binary, radius double, own double")

    def dealt(block_rows, count) -> tuple[Column, Column]:
        """The block of a row, and the number of blocks, both by vector length."""
        mine, blocks = F.lit(0).cast("long"), F.lit(1)
        for length, n in sizes.items():
            here = F.col("length") == length
            mine = F.when(here, block_of(F.struct("id", "vector"), n[count], block_rows(length))).otherwise(mine)
            blocks = F.when(here, F.lit(-(-n[count] // block_rows(length)) or 1)).otherwise(blocks)
        return mine.cast("long"), blocks

    data_block, data_blocks = dealt(lambda length: max(1_024, BLOCK_NUMBERS // length), 0)
    query_block, query_blocks = dealt(lambda length: QUERY_BLOCK, 1)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
    data = coded.withColumn("data_block", data_block).withColumn("query_block", each(query_blocks))
    asked = rows.filter("asks").dropDuplicates(["id", "vector"])
    asked = asked.withColumn("query_block", query_block).withColumn("data_block", each(data_blocks))
    tile = ["length", "data_block", "query_block"]

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if len(block) and len(queries):
            x, ids, asked = matrix(block.column("vector")), block.column("id").to_numpy(), queries.column("id").to_numpy()
            bits = np.frombuffer(b"".join(block.column("bits").to_pylist()), np.uint8).reshape(len(x), -1)
            numbers = (block.column(c).to_numpy() for c in ("radius", "own"))
            found = search_block(ids, bits, *numbers, x, asked, matrix(queries.column("vector")), *shared.value[x.shape[1]], k)
            out = {
                "query_id": np.repeat(asked, [len(near) for near, _ in found]),
                "id": np.concatenate([ids[near] for near, _ in found]),
                "score": np.concatenate([distance for _, distance in found]),
            }
        return pa.table({n: pa.array(v, t) for (n, v), t in zip(out.items(), (pa.int64(), pa.int64(), pa.float64()))})

    found = data.groupBy(*tile).cogroup(asked.groupBy(*tile)).applyInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
