"""Splitting a warehouse into tables that keep the data contract and the rows that break it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.skew import ROWS_A_TASK, hot_key_left_join, tasks_for
from slotwise.operators.quality import FOREIGN_KEYS, PRIMARY_KEYS, row_rules
from slotwise.session import stored
from slotwise.sources.tables import FILE_NAMES, NULLABLE, table_path

#: Parents before their children, whose foreign keys are tested against the parents' kept rows.
CLEANING_ORDER = ("zones", "skus", "locations", "orders", "inventory", "order_lines")


def with_broken_rules(entity: str, df: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """The distinct rows of `df` with broken_rules array<string>: the rules that each breaks, such as `not_null: sku_id`.

    `kept` holds the cleaned parents. A key that several rows without another fault
    share breaks `unique` on all of them, since none can be told to be the right one.
    """
    columns, given = df.columns, df
    tasks = tasks_for(df.count(), df.sparkSession)
    df = df.repartition(tasks, *columns).distinct()
    rules = [F.when(condition, F.lit(f"{rule}: {column}")) for rule, column, condition in row_rules(entity, df, NULLABLE[entity])]
    for child, column, parent, key in FOREIGN_KEYS:
        if child == entity:
            # Few keys lack a parent, as a rule, so the rows mostly meet them where they are.
            orphan = f"_orphan_{column}"
            used = given.select(column).filter(F.col(column).isNotNull()).distinct()
            orphans = used.join(kept[parent].select(F.col(key).alias(column)), column, "left_anti").withColumn(orphan, F.lit(True))
            orphans = stored(orphans, f"orphans-{column}")
            if orphans.count() <= ROWS_A_TASK:
                df = df.join(F.broadcast(orphans), column, "left")
            else:
                df = hot_key_left_join(df, orphans, column, F.xxhash64(*columns), tasks=tasks, counted=given)
            rules.append(F.when(F.col(column).isNull() | F.col(orphan), F.lit(f"foreign_key: {column}")))
    checked = stored(df.select(*columns, F.array_compact(F.array(*rules)).alias("broken_rules")), f"checked-{entity}")
    for key in (key for keyed, key in PRIMARY_KEYS if keyed == entity):
        sound = F.size("broken_rules") == 0
        shared = checked.filter(sound).groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(key, F.lit(True).alias("_shared"))
        broken = F.when(sound & F.col("_shared"), F.array(F.lit(f"unique: {key}"))).otherwise(F.col("broken_rules"))
        checked = checked.join(shared, key, "left").select(*columns, broken.alias("broken_rules"))
    return checked


def quarantine_warehouse(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write `<out_dir>/clean`, a warehouse that passes every rule, and `<out_dir>/quarantine`, the rows that don't.

    Of rows equal in every column one stays. Kept rows are written as they are, and
    quarantined ones with the rules they break. Returns the counts of each table:
    (entity, rows_read, copies_removed, rows_quarantined, rows_kept). `out_dir` must be new.
    """
    kept: dict[str, DataFrame] = {}
    rows = []
    for entity in CLEANING_ORDER:
        checked = with_broken_rules(entity, tables[entity], kept)
        clean, apart = (table_path(os.path.join(out_dir, part), FILE_NAMES[entity]) for part in ("clean", "quarantine"))
        checked.filter(F.size("broken_rules") == 0).drop("broken_rules").write.parquet(clean)
        checked.filter(F.size("broken_rules") > 0).write.parquet(apart)
        kept[entity] = spark.read.parquet(clean)
        n_read, n_kept, n_apart = tables[entity].count(), kept[entity].count(), spark.read.parquet(apart).count()
        rows.append((entity, n_read, n_read - n_kept - n_apart, n_apart, n_kept))
    return spark.createDataFrame(
        rows, "entity string, rows_read bigint, copies_removed bigint, rows_quarantined bigint, rows_kept bigint"
    )
