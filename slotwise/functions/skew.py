"""Joins of a fact table to a keyed lookup that stay balanced when a few keys are hot.

One SKU can sit on a large share of all order lines. A plain shuffle join on
SKU sends all of its lines to one task. `hot_key_left_join` splits the work:

1. Count fact rows per key (map-side combined, one small row per key and
   partition) and call a key hot when it holds more than 1/`max_hot` of all
   rows, by default as many as an average shuffle partition. At most `max_hot` keys can qualify, so the hot part of the lookup has
   a proven size bound and is broadcast.
2. Facts meet the hot lookup rows in a broadcast hash join (no shuffle).
3. For the shuffle join with the remaining lookup rows, a hot row's join key
   is replaced by a salted key that matches nothing and spreads over all
   partitions, so no task receives a hot key's rows.

Everything stays lazy: the hot-key table is a DataFrame, never collected.
Adaptive execution's skew handling remains on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few short columns that one task sorts or groups at once.
ROWS_A_TASK = 500_000


def hot_keys(facts: DataFrame, key: str, max_hot: int | None = None) -> DataFrame:
    """Keys holding more than 1/max_hot of the non-null-key rows (at most max_hot of them).

    `max_hot` is the number of shuffle partitions unless given, and 1,000 at least.
    """
    max_hot = max_hot or max(1000, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = facts.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("_n") * F.lit(max_hot) > F.col("_total"))
        .select(key)
    )


def frequent_keys(facts: DataFrame, key: str, share: float = 0.001) -> DataFrame:
    """Every non-null key on more than `share` of the rows, with some others, 1/share keys at most.

    One pass with a small table of candidates finds them, so that not every key has to be counted.
    """
    found = facts.filter(F.col(key).isNotNull()).select(key).freqItems([key], share)
    return found.select(F.explode(f"{key}_freqItems").alias(key))


def tasks_for(rows: int, spark: SparkSession) -> int:
    """How many tasks to spread `rows` narrow rows over, so that a task's memory doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_A_TASK))


def hot_key_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: Column,
    max_hot: int | None = None,
    tasks: int | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """`facts` LEFT JOIN `lookup` on `key` (unique in `lookup`), balanced for hot keys.

    `spread_by` is a deterministic fact column (such as the order id) used to
    salt hot rows. The result has the fact columns plus the lookup's value
    columns, exactly as a plain left join would. `tasks` is the number of tasks
    that share the shuffle join; Spark chooses it unless given. `counted` is a
    table with about the same keys, to find the hot ones in where `facts` takes long to work out.
    """
    values = [c for c in lookup.columns if c != key]
    hot = F.broadcast(hot_keys(facts if counted is None else counted, key, max_hot).withColumn("_is_hot", F.lit(True)))
    hot_lookup = lookup.join(hot, key).select(key, "_is_hot", *[F.col(c).alias(f"_h_{c}") for c in values])
    cold_lookup = lookup.join(hot, key, "left_anti").select(F.col(key).alias("_cold_key"), *[F.col(c).alias(f"_c_{c}") for c in values])
    salt = F.xxhash64(spread_by).cast("string")
    tagged = facts.join(F.broadcast(hot_lookup), key, "left").withColumn(
        "_join_key",
        F.when(F.col("_is_hot"), F.concat(F.lit("\u0000hot\u0000"), F.col(key), F.lit("\u0000"), salt)).otherwise(F.col(key)),
    )
    if tasks:
        tagged = tagged.repartition(tasks, "_join_key")
    joined = tagged.join(cold_lookup, F.col("_join_key") == F.col("_cold_key"), "left")
    return joined.select(
        *facts.columns,
        *[F.when(F.col("_is_hot"), F.col(f"_h_{c}")).otherwise(F.col(f"_c_{c}")).alias(c) for c in values],
    )
