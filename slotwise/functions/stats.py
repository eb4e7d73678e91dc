"""Statistics used by the stages: quantiles and the Gini coefficient."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import ensure_checkpoint_dir


def exact_quantiles(
    df: DataFrame, quantiles: dict[str, dict[str, float]], weights: dict[str, str] | None = None
) -> DataFrame:
    """One row of exact, linearly interpolated quantiles (same rule as NumPy's default).

    `quantiles` gives {column: {name of the result: quantile}}; nulls and NaN are
    skipped, and a column without values gives nulls. `weights` names a column that tells
    how many times a row counts for a column (null: never). Rows are counted per value and
    the values range-partitioned. The partitions' sizes, one row each, tell which of
    them holds a wanted rank, and only those are read again. So no task sees all
    values, and equal values take one row however many there are.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    times = {c: F.col(weights[c]).cast("long") if weights and c in weights else F.lit(1).cast("long") for c in quantiles}
    cells = [F.struct(F.lit(c).alias("_c"), F.col(c).cast("double").alias("_v"), times[c].alias("_w")) for c in quantiles]
    values = df.select(F.inline(F.array(*cells))).filter(F.col("_v").isNotNull() & ~F.isnan("_v") & (F.col("_w") > 0))
    # Written once, so that both passes over it see the same partitions.
    counted = values.groupBy("_c", "_v").agg(F.sum("_w").alias("_n")).orderBy("_c", "_v")
    counted = counted.withColumn("_part", F.spark_partition_id()).checkpoint()
    sizes: dict[str, list] = {c: [] for c in quantiles}
    for row in sorted(counted.groupBy("_c", "_part").agg(F.sum("_n").alias("rows")).collect()):
        sizes[row["_c"]].append((row["_part"], row["rows"]))
    places, wanted = {}, []
    for c, named in quantiles.items():
        total = sum(rows for _, rows in sizes[c])
        places |= {name: q * (total - 1) for name, q in named.items() if total}
        for rank in {side(places[name]) for name in named if total for side in (math.floor, math.ceil)}:
            before = 0
            for part, rows in sizes[c]:
                if before <= rank < before + rows:
                    wanted.append((c, part, rank, rank - before))
                before += rows
    found = {}
    if wanted:
        ranks = spark.range(1).select(F.inline(F.array(*(F.struct(*map(F.lit, w)) for w in wanted)))).toDF("_c", "_part", "_rank", "_within")
        until = F.sum("_n").over(Window.partitionBy("_c", "_part").orderBy("_v"))
        near = counted.join(F.broadcast(ranks.select("_c", "_part").distinct()), ["_c", "_part"], "left_semi").withColumn("_until", until)
        hits = near.join(F.broadcast(ranks), ["_c", "_part"]).filter("_within < _until AND _within >= _until - _n")
        found = {(r["_c"], r["_rank"]): r["_v"] for r in hits.collect()}  # one row for each wanted rank
    row = {}
    for c, named in quantiles.items():
        for name in named:
            if name in places:
                low, high = (found[c, side(places[name])] for side in (math.floor, math.ceil))
                row[name] = low + (high - low) * (places[name] - math.floor(places[name]))
    return spark.range(1).select(*(F.lit(row.get(n)).cast("double").alias(n) for named in quantiles.values() for n in named))


def approx_quantile(x: Column, q: float, accuracy: int = 10_000) -> Column:
    """A quantile from a mergeable sketch: an input value whose rank is within
    n / accuracy of the exact one."""
    return F.percentile_approx(x, F.lit(q), F.lit(accuracy))


def gini_by_group(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Gini coefficient of `value` per group of `keys`.

    With x sorted ascending and i = 1..n: 2 * sum(i * x_i) / (n * sum(x)) - (n + 1) / n,
    and 0 when n < 2 or the sum is not positive. Ties do not change it.
    Groups are expected to be small (one row per zone), so a window per group
    is cheap.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).asc())
    ranked = df.withColumn("_i", F.row_number().over(w))
    agg = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(value).cast("double")).alias("_s"),
        F.sum(F.col("_i") * F.col(value).cast("double")).alias("_w"),
    )
    gini = F.when(
        (F.col("_n") >= 2) & (F.col("_s") > 0),
        2.0 * F.col("_w") / (F.col("_n") * F.col("_s")) - (F.col("_n") + 1) / F.col("_n"),
    ).otherwise(F.lit(0.0))
    return agg.select(*keys, gini.alias(out))
