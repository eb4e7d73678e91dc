"""Ordering helpers that stay distributed.

`global_row_number` numbers every row of a DataFrame 1..n in a total order
without an unpartitioned window: the data is range-partitioned and sorted by
Spark, each row gets its position inside its partition, and a small table of
per-partition counts (one row per partition) turns those positions into
global numbers. The sorted, position-tagged data is checkpointed once so the
count pass and the numbering pass see the very same partitions, even if an
executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def global_row_number(df: DataFrame, order_by: list[Column], name: str) -> DataFrame:
    """Add column `name` = 1..n following `order_by`, which must be a total order."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order_by).withColumn("_rid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("_rid"), _LOCAL_BITS)
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so a single ordered window is fine.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_off") + local + 1).cast("bigint"))
        .drop("_part", "_off", "_rid")
    )


def sum_before(df: DataFrame, key: str, order_by: list[Column], value: str, name: str) -> DataFrame:
    """Add column `name`: the sum of `value` over the rows of the same `key` that come earlier in `order_by`, a total order.

    No task needs to hold all rows of a key. They are range-partitioned by key and order,
    and each partition adds up its own. Only its first key can have begun in an earlier
    partition, so the table of sums carried over has at most one row for each partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.orderBy(F.col(key), *order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = (Window.unboundedPreceding, -1)
    held = placed.groupBy(key, "_part").agg(F.sum(value).alias("_held"))
    carried = held.withColumn("_carried", F.sum("_held").over(Window.partitionBy(key).orderBy("_part").rowsBetween(*before)))
    carried = carried.filter("_carried IS NOT NULL").drop("_held")
    own = F.sum(value).over(Window.partitionBy(key, "_part").orderBy(*order_by).rowsBetween(*before))
    return (
        placed.withColumn("_own", own)
        .join(F.broadcast(carried), [key, "_part"], "left")
        .select(*df.columns, (F.coalesce("_own", F.lit(0)) + F.coalesce("_carried", F.lit(0))).alias(name))
    )


def top_n_rows(df: DataFrame, order_by: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first `n` rows by `order_by`, numbered 1..n.

    Spark plans `orderBy().limit()` as a per-partition top-n followed by a
    merge of at most n rows per partition; the numbering then runs over n rows.
    """
    head = df.orderBy(*order_by).limit(n)
    w = Window.orderBy(*order_by)
    return head.withColumn(name, F.row_number().over(w).cast("bigint"))
