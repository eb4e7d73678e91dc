"""Structured Streaming over landing order lines.

Order lines land as Parquet files in a landing folder. Three continuous
queries keep tables current as files arrive; each keeps its progress in a
checkpoint folder, so a stopped query restarts where it left off without
counting any line twice:

* `run_sku_demand` keeps per-SKU demand. Distinct orders per SKU need to know
  whether an (SKU, order) pair was seen before; Spark's state store remembers
  the pairs, spread by SKU and order, so a batch costs the same however long the history is.
* `run_zone_picks` and `run_order_line_checks` keep counts per zone and day,
  and per day. Each batch is pre-aggregated per SKU (or order) and day before
  it meets the lookup, which is worked out once before the stream starts.

Each micro-batch adds its partial results to a small keyed table, kept as one
snapshot per batch.

All folders come from the caller; on a cluster they belong under the shared
checkpoint folder, never on a machine-local disk.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.session import ensure_checkpoint_dir
from slotwise.sources.storage import list_names, path_exists

ORDER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("sku_id", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def read_landing(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of order lines."""
    reader = spark.readStream.schema(ORDER_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir)


def _run(query_builder, checkpoint_dir: str, available_now: bool, timeout_s: float | None):
    writer = query_builder.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError(f"the stream had not read everything after {timeout_s} s; start it again to go on")
        if query.exception() is not None:
            raise query.exception()
    return query


# -- keyed tables that grow by micro-batch ------------------------------------------


class AdditiveSnapshotSink:
    """foreachBatch sink adding each micro-batch's partial results into a keyed table.

    Snapshot b is the previous snapshot combined by key with batch b's partial
    results: `measures` are summed, of `latest` the greatest value stays. A batch
    that Spark replays after a failure is written to a folder of its own beside the first
    attempt, from the same inputs, so no line is counted twice and no file is overwritten.
    Each micro-batch is read once and cached while its partial results are computed.
    """

    def __init__(self, state_dir: str, keys: list[str], measures: list[str], schema: str, partial, latest: tuple[str, ...] = ()):
        self.snapshots_dir = os.path.join(state_dir, "snapshots")
        self.keys = keys
        self.measures = measures
        self.schema = schema
        self.partial = partial
        self.latest = latest

    def snapshot_path(self, batch_id: int) -> str:
        return os.path.join(self.snapshots_dir, f"batch={batch_id:012d}")

    def _latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        names = [n for n in list_names(spark, self.snapshots_dir) if n.startswith("batch=")]
        for name in reversed(names):
            if before is not None and int(name.split("=")[1]) >= before:
                continue
            folder = os.path.join(self.snapshots_dir, name)
            for attempt in list_names(spark, folder):
                path = os.path.join(folder, attempt)
                if path_exists(spark, os.path.join(path, "_SUCCESS")):
                    return spark.read.schema(self.schema).parquet(path)
        return spark.createDataFrame([], self.schema)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            merged = (
                self._latest(spark, batch_id)
                .unionByName(self.partial(batch))
                .groupBy(*self.keys)
                .agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures], *[F.max(c).alias(c) for c in self.latest])
            )
            merged.write.parquet(os.path.join(self.snapshot_path(batch_id), f"attempt-{uuid.uuid4().hex}"))
        finally:
            batch.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest complete snapshot."""
        return self._latest(spark)


# -- per-SKU demand ------------------------------------------------------------


DEMAND_SCHEMA = "sku_id string, total_demand bigint, order_count bigint, last_loaded_at timestamp"
STATE_STORE = {
    # Keeps state on the executors' disks, with copies in the checkpoint folder; Spark's default keeps all of it in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A batch saves the pairs it adds; counting all pairs would look up each one once more.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def demand_changes(lines: DataFrame) -> DataFrame:
    """What each line adds to its SKU's demand, and a row for each order that asks for a SKU for the first time."""
    lines = lines.filter(F.col("sku_id").isNotNull())
    units = lines.select("sku_id", F.coalesce("quantity", F.lit(0)).alias("total_demand"), F.lit(0).cast("long").alias("order_count"), F.col("loaded_at").alias("last_loaded_at"))
    pairs = lines.select("sku_id", "order_id").filter(F.col("order_id").isNotNull()).dropDuplicates(["sku_id", "order_id"])
    orders = pairs.select("sku_id", F.lit(0).cast("long").alias("total_demand"), F.lit(1).cast("long").alias("order_count"), F.lit(None).cast("timestamp").alias("last_loaded_at"))
    return units.unionByName(orders)


def run_sku_demand(
    spark: SparkSession,
    landing_dir: str,
    state_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
) -> DataFrame:
    """Process landed order lines into the per-SKU demand table and return it."""
    measures = ["total_demand", "order_count"]

    def partial(changes: DataFrame) -> DataFrame:
        sums = [F.sum(m).alias(m) for m in measures]
        return changes.groupBy("sku_id").agg(*sums, F.max("last_loaded_at").alias("last_loaded_at"))

    sink = AdditiveSnapshotSink(state_dir, ["sku_id"], measures, DEMAND_SCHEMA, partial, latest=("last_loaded_at",))
    builder = demand_changes(read_landing(spark, landing_dir, files_per_batch)).writeStream.foreachBatch(sink)
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        _run(builder, os.path.join(state_dir, "checkpoint"), available_now, timeout_s)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return sink.current(spark)


# -- daily tables ----------------------------------------------------------------


ZONE_PICKS_SCHEMA = "zone_id string, load_date date, picks bigint, units bigint"


def zone_picks(lines: DataFrame, primary_zone: DataFrame) -> DataFrame:
    """Daily picks and units per current zone over `lines` (a table or one micro-batch).

    Lines are first reduced to one row per (SKU, day), so a SKU on a large
    share of lines reaches the SKU lookup as one row per day; lines of SKUs
    without a primary zone count under a null zone.
    """
    per_sku = (
        lines.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id", F.to_date("loaded_at").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("_picks"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("_units"))
    )
    return (
        per_sku.join(primary_zone.select("sku_id", "zone_id"), "sku_id", "left")
        .groupBy("zone_id", "load_date")
        .agg(F.sum("_picks").cast("bigint").alias("picks"), F.sum("_units").cast("bigint").alias("units"))
    )


def run_zone_picks(
    spark: SparkSession,
    landing_dir: str,
    primary_zone: DataFrame,
    state_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
) -> DataFrame:
    """Keep the daily zone pick table current; returns it after the run."""
    ensure_checkpoint_dir(spark)
    primary_zone = primary_zone.select("sku_id", "zone_id").checkpoint()
    sink = AdditiveSnapshotSink(
        state_dir, ["zone_id", "load_date"], ["picks", "units"], ZONE_PICKS_SCHEMA, lambda b: zone_picks(b, primary_zone)
    )
    builder = read_landing(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink)
    _run(builder, os.path.join(state_dir, "checkpoint"), available_now, timeout_s)
    return sink.current(spark)


ORDER_LINE_CHECKS_SCHEMA = (
    "load_date date, lines bigint, orphan_order_lines bigint, orphan_sku_lines bigint, bad_quantity_lines bigint"
)


def parent_keys(parents: DataFrame, key: str) -> DataFrame:
    """The distinct values of `key` that a line may refer to."""
    return parents.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))


def order_line_checks(lines: DataFrame, order_keys: DataFrame, sku_keys: DataFrame) -> DataFrame:
    """Per landing day: lines, orphan orders, orphan SKUs and bad quantities over `lines`, given the `parent_keys`.

    Lines are reduced per (day, order) and per (day, SKU) before meeting the
    distinct parent keys, so a hot SKU or order reaches each join as one row
    per day.
    """
    day = F.to_date("loaded_at").alias("load_date")

    def orphans(key: str, parents: DataFrame, name: str) -> DataFrame:
        return (
            lines.groupBy(day, key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .join(parents, key, "left")
            .groupBy("load_date")
            .agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias(name))
        )

    totals = lines.groupBy(day).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.coalesce(F.col("quantity") <= 0, F.lit(True))).cast("bigint").alias("bad_quantity_lines"),
    )
    return (
        totals.join(orphans("order_id", order_keys, "orphan_order_lines"), "load_date", "left")
        .join(orphans("sku_id", sku_keys, "orphan_sku_lines"), "load_date", "left")
        .select(
            "load_date",
            "lines",
            F.coalesce(F.col("orphan_order_lines"), F.lit(0)).cast("bigint").alias("orphan_order_lines"),
            F.coalesce(F.col("orphan_sku_lines"), F.lit(0)).cast("bigint").alias("orphan_sku_lines"),
            "bad_quantity_lines",
        )
    )


def run_order_line_checks(
    spark: SparkSession,
    landing_dir: str,
    orders: DataFrame,
    skus: DataFrame,
    state_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    timeout_s: float | None = None,
) -> DataFrame:
    """Keep the daily check table current; returns it after the run."""
    ensure_checkpoint_dir(spark)
    order_keys, sku_keys = parent_keys(orders, "order_id").checkpoint(), parent_keys(skus, "sku_id").checkpoint()
    sink = AdditiveSnapshotSink(
        state_dir,
        ["load_date"],
        ["lines", "orphan_order_lines", "orphan_sku_lines", "bad_quantity_lines"],
        ORDER_LINE_CHECKS_SCHEMA,
        lambda b: order_line_checks(b, order_keys, sku_keys),
    )
    builder = read_landing(spark, landing_dir, files_per_batch).writeStream.foreachBatch(sink)
    _run(builder, os.path.join(state_dir, "checkpoint"), available_now, timeout_s)
    return sink.current(spark).select(
        "load_date", "lines", "orphan_order_lines", "orphan_sku_lines", "bad_quantity_lines"
    )
