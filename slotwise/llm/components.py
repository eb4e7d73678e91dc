"""Connected components of links between nodes, without collecting links or labels.

Two levels work together. `join_labels` contracts the links that one task has
found, in memory, so that a group of copies leaves the task as a star and not as
all of its pairs. `component_of` then joins the stars across tasks by
alternating large-star and small-star steps: every node points its neighbours to
the smallest node it knows, until nothing changes (a few rounds in practice,
logarithmic at worst).

The smallest neighbour of each node is written to the checkpoint folder before
it is joined back, so both join sides are plain shuffles and adaptive execution
can split a node that holds a large share of all links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import ensure_checkpoint_dir


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups in `label` (each node's smallest member) along links a[i] - b[i]; returns the new labels."""
    a, b = label[a], label[b]
    while True:
        apart = a != b
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = label[label]
            if np.array_equal(further, label):
                break
            label = further
        a, b = label[a], label[b]


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _with_lowest(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest.checkpoint(), "a")


def component_of(links: DataFrame) -> DataFrame:
    """(node, root) for every node of `links` (a long, b long), root the smallest node of its component.

    Links to itself, repeated links and links with a null end are allowed and
    change nothing; an empty table gives an empty table.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (
        links.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        state = mark
        large = (
            _with_lowest(_both_ways(links)).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        )
        small = _with_lowest(large.checkpoint())
        links = (
            small.filter("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )


def smallest_member(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component_id): the smallest `first` over each component of `nodes` (node long, first long).

    Nodes without links form components of their own. `nodes` should be cheap
    to read again, such as a checkpoint.
    """
    rooted = nodes.join(component_of(links), "node", "left").select(
        "node", "first", F.coalesce("root", "node").alias("root")
    ).checkpoint()
    first = rooted.groupBy("root").agg(F.min("first").alias("component_id")).checkpoint()
    return rooted.join(first, "root").select("node", "component_id")
