"""Feature stage: demand, footprint, space use, placement and alignment.

All SKU-level measures are grouped aggregates over the fact tables, computed
before any join so that only one row per key takes part in it. A busy SKU's rows
never concentrate on one task: they are combined before the shuffle, or dealt out
by order where distinct orders are counted.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.expressions import percent_clipped
from slotwise.functions.skew import frequent_keys, tasks_for
from slotwise.functions.stats import exact_quantiles
from slotwise.sources.tables import location_master, sku_master


def sku_demand(order_lines: DataFrame) -> DataFrame:
    """Per ordered SKU: total units and distinct orders over all lines.

    Repeated lines count each time; negative or zero quantities are summed as
    given. A SKU is rarely twice in an order, so grouping before the shuffle would
    save nothing: the lines are brought together by SKU once. Those of a busy SKU
    are dealt out by order, which spreads them over all tasks.
    """
    tasks = tasks_for(order_lines.count(), order_lines.sparkSession)
    lines = order_lines.filter(F.col("sku_id").isNotNull()).select("sku_id", "order_id", "quantity")
    busy = frequent_keys(lines, "sku_id").withColumn("_busy", F.lit(True))
    part = F.when(F.col("_busy"), F.pmod(F.xxhash64("order_id"), F.lit(tasks)))
    return (
        lines.join(F.broadcast(busy), "sku_id", "left")
        .withColumn("_part", part)
        .repartition(tasks, "sku_id", "_part")
        .groupBy("sku_id", "_part", "order_id")
        .agg(F.sum("quantity").alias("_units"))
        .groupBy("sku_id", "_part")
        .agg(F.sum("_units").alias("_units"), F.count("order_id").alias("_orders"))
        .groupBy("sku_id")
        .agg(
            F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("total_demand"),
            F.sum("_orders").cast("bigint").alias("order_count"),
        )
    )


def order_sketch(relative_sd: float) -> Column:
    """An aggregate that estimates a group's distinct orders: a HyperLogLog sketch.

    It takes a few bytes an order until it is full, so the many SKUs with few orders stay small.
    """
    registers = min(max(math.ceil(2 * math.log2(1.04 / relative_sd)), 4), 21)  # as a power of two
    return F.hll_sketch_agg(F.when(F.col("order_id").isNotNull(), F.xxhash64("order_id")), registers)


def sku_footprint(inventory: DataFrame) -> DataFrame:
    """Stored volume and weight per stocked SKU (unknown locations included)."""
    return (
        inventory.filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.sum("occupied_volume").alias("total_volume"),
            F.coalesce(F.sum("occupied_weight"), F.lit(0.0)).alias("total_weight"),
        )
    )


def location_utilization(locations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Volume and weight use, SKU count and over-capacity flag per location."""
    used = inventory.groupBy("location_id").agg(
        F.coalesce(F.sum("occupied_volume"), F.lit(0.0)).alias("total_occupied_volume"),
        F.coalesce(F.sum("occupied_weight"), F.lit(0.0)).alias("total_occupied_weight"),
        F.count_distinct("sku_id").alias("sku_count_in_location"),
    )
    joined = location_master(locations).join(used, "location_id", "left")
    vol = F.coalesce(F.col("total_occupied_volume"), F.lit(0.0))
    wt = F.coalesce(F.col("total_occupied_weight"), F.lit(0.0))
    return joined.select(
        "location_id",
        "zone_id",
        "max_volume_capacity",
        "max_weight_capacity",
        vol.alias("total_occupied_volume"),
        wt.alias("total_occupied_weight"),
        percent_clipped(vol, F.col("max_volume_capacity")).alias("volume_utilization_pct"),
        percent_clipped(wt, F.col("max_weight_capacity")).alias("weight_utilization_pct"),
        F.coalesce(F.col("sku_count_in_location"), F.lit(0)).cast("bigint").alias("sku_count_in_location"),
        F.coalesce((vol > F.col("max_volume_capacity")) | (wt > F.col("max_weight_capacity")), F.lit(False)).alias(
            "over_capacity"
        ),
    )


def zone_utilization(zones: DataFrame, location_util: DataFrame) -> DataFrame:
    """Mean location use, location count and over-capacity count per zone.

    Locations are reduced to one row per zone before meeting `zones`; a zone
    without locations keeps NULL means and count, and 0 over capacity.
    """
    per_zone = (
        location_util.filter(F.col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(
            F.avg("volume_utilization_pct").alias("avg_volume_util_pct"),
            F.avg("weight_utilization_pct").alias("avg_weight_util_pct"),
            F.count(F.lit(1)).cast("bigint").alias("location_count"),
            F.count_if(F.col("over_capacity")).cast("bigint").alias("over_capacity_location_count"),
        )
    )
    return zones.join(per_zone, "zone_id", "left").select(
        "zone_id",
        "zone_type",
        "priority_level",
        "distance_to_dispatch",
        "avg_volume_util_pct",
        "avg_weight_util_pct",
        "location_count",
        F.coalesce(F.col("over_capacity_location_count"), F.lit(0)).cast("bigint").alias(
            "over_capacity_location_count"
        ),
    )


def placement(inventory: DataFrame, locations: DataFrame, zones: DataFrame) -> DataFrame:
    """Each stock row with its location's zone and the zone's type, priority and distance.

    Both lookups are keyed joins that adaptive execution turns into broadcasts
    when they are small.
    """
    loc = location_master(locations, ["zone_id"])
    zone_attrs = zones.select("zone_id", "zone_type", "priority_level", "distance_to_dispatch")
    return (
        inventory.select("sku_id", "location_id", "units_on_hand")
        .join(loc, "location_id", "left")
        .join(zone_attrs, "zone_id", "left")
        .select("sku_id", "location_id", "units_on_hand", "zone_id", "zone_type", "priority_level", "distance_to_dispatch")
    )


def feature_base(skus: DataFrame, demand: DataFrame, footprint: DataFrame, placement_summary: DataFrame) -> DataFrame:
    """One row per SKU of the master with demand, footprint and its placement summary.

    Built once and shared by the alignment statistics, the feature rows and
    the diagnostics, so the demand aggregate over the order lines and the
    placement aggregate over stock each run once per plan. `_x`, the SKU's
    mean placement distance, is the summary's `avg_distance_to_dispatch`.
    """
    return (
        sku_master(skus)
        .join(demand, "sku_id", "left")
        .join(footprint, "sku_id", "left")
        .join(placement_summary, "sku_id", "left")
        .withColumn("_d", F.coalesce(F.col("total_demand"), F.lit(0)).cast("bigint"))
        .withColumn("_x", F.col("avg_distance_to_dispatch"))
    )


#: What `with_alignment` needs to know about demand and distance.
ALIGNMENT_QUANTILES = {"_d": {"_d_q80": 0.80}, "_x": {"_x_med": 0.50}}


def with_alignment(base: DataFrame, quantiles: DataFrame | None = None) -> DataFrame:
    """Add the alignment distance, flag and score to a feature base.

    x is the SKU's mean placement distance, filled with the median over placed
    SKUs (999 if none is placed). Filling with the median leaves the median,
    minimum and maximum unchanged, so one statistics pass serves both. `base` is
    read several times and should be cheap to read again, such as a checkpoint.
    `quantiles` is a row that has `ALIGNMENT_QUANTILES`, where they are known.
    """
    if quantiles is None:
        quantiles = exact_quantiles(base, ALIGNMENT_QUANTILES)
    stats = base.agg(F.max("_d").alias("_d_max"), F.min("_x").alias("_x_min"), F.max("_x").alias("_x_max")).crossJoin(quantiles)
    # One-row statistics: a broadcast cross join is the scalar-subquery pattern.
    x = F.coalesce(F.col("_x"), F.col("_x_med"), F.lit(999.0))
    x_med = F.coalesce(F.col("_x_med"), F.lit(999.0))
    x_min = F.coalesce(F.col("_x_min"), F.lit(999.0))
    x_max = F.coalesce(F.col("_x_max"), F.lit(999.0))
    constant = (F.col("_d_max") <= 0) | (x_max == x_min)
    score = F.when(constant, F.lit(0.5)).otherwise(
        (F.col("_d") / F.col("_d_max") + 1.0 - (x - x_min) / (x_max - x_min)) / 2.0
    )
    return base.crossJoin(F.broadcast(stats)).select(
        "*",
        x.alias("avg_distance"),
        ((F.col("_d") >= F.col("_d_q80")) & (x <= x_med)).alias("alignment_flag"),
        score.alias("alignment_score"),
    )


def alignment_score(aligned: DataFrame) -> DataFrame:
    """Per SKU: does demand match how near dispatch the SKU is stored?"""
    return aligned.select(
        "sku_id", F.col("_d").alias("total_demand"), "avg_distance", "alignment_flag", "alignment_score"
    )


def sku_features(aligned: DataFrame) -> DataFrame:
    """The wide per-SKU table: master attributes, demand, footprint and alignment."""
    return aligned.select(
        "sku_id",
        "category",
        "subcategory",
        "unit_volume",
        "unit_weight",
        "rotation_class",
        "avg_daily_demand",
        F.col("_d").alias("total_demand"),
        F.coalesce(F.col("order_count"), F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce(F.col("total_volume"), F.lit(0.0)).alias("total_volume"),
        F.coalesce(F.col("total_weight"), F.lit(0.0)).alias("total_weight"),
        "alignment_flag",
        "alignment_score",
    )


# ---------------------------------------------------------------------------
# DuckDB statements stating what the feature tables hold, over views named
# after the warehouse tables. Used by the tests to check the Spark plans.

SKU_MASTER_CTE = """
sku_master AS (
    SELECT sku_id, category, subcategory, unit_volume, unit_weight, rotation_class, avg_daily_demand
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY sku_id
            ORDER BY category NULLS FIRST, subcategory NULLS FIRST, unit_volume NULLS FIRST,
                     unit_weight NULLS FIRST, rotation_class NULLS FIRST, avg_daily_demand NULLS FIRST) AS rn
        FROM skus WHERE sku_id IS NOT NULL)
    WHERE rn = 1)"""

LOCATION_MASTER_CTE = """
loc_master AS (
    SELECT location_id, zone_id, aisle, rack, level, max_volume_capacity, max_weight_capacity
    FROM (
        SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY zone_id NULLS FIRST) AS rn
        FROM locations WHERE location_id IS NOT NULL)
    WHERE rn = 1)"""

SKU_DEMAND_CTE = """
demand AS (
    SELECT sku_id, coalesce(sum(quantity), 0)::BIGINT AS total_demand,
           count(DISTINCT order_id)::BIGINT AS order_count
    FROM order_lines WHERE sku_id IS NOT NULL GROUP BY sku_id)"""

SKU_FOOTPRINT_CTE = """
footprint AS (
    SELECT sku_id, sum(occupied_volume) AS total_volume, coalesce(sum(occupied_weight), 0.0) AS total_weight
    FROM inventory WHERE sku_id IS NOT NULL GROUP BY sku_id)"""

PLACEMENT_CTE = """
placement AS (
    SELECT i.sku_id, i.location_id, i.units_on_hand, l.zone_id, z.zone_type, z.priority_level,
           z.distance_to_dispatch
    FROM inventory i
    LEFT JOIN loc_master l ON l.location_id = i.location_id
    LEFT JOIN zones z ON z.zone_id = l.zone_id)"""

ALIGNMENT_CTE = """
align_base AS (
    SELECT m.sku_id, coalesce(d.total_demand, 0)::BIGINT AS d, x.x
    FROM sku_master m
    LEFT JOIN demand d ON d.sku_id = m.sku_id
    LEFT JOIN (SELECT sku_id, avg(distance_to_dispatch) AS x FROM placement GROUP BY sku_id) x ON x.sku_id = m.sku_id),
align_stats AS (
    SELECT quantile_cont(d::DOUBLE, 0.8) AS dq, max(d) AS dmax, quantile_cont(x, 0.5) AS xmed,
           min(x) AS xmin, max(x) AS xmax
    FROM align_base),
alignment AS (
    SELECT sku_id, d AS total_demand, coalesce(x, xmed, 999.0) AS avg_distance,
           (d >= dq AND coalesce(x, xmed, 999.0) <= coalesce(xmed, 999.0)) AS alignment_flag,
           CASE WHEN dmax <= 0 OR coalesce(xmax, 999.0) = coalesce(xmin, 999.0) THEN 0.5
                ELSE (d::DOUBLE / dmax + 1.0 - (coalesce(x, xmed, 999.0) - xmin) / (xmax - xmin)) / 2.0 END
               AS alignment_score
    FROM align_base, align_stats)"""

SKU_FEATURES_CTE = """
features AS (
    SELECT m.sku_id, m.category, m.subcategory, m.unit_volume, m.unit_weight, m.rotation_class,
           m.avg_daily_demand, coalesce(d.total_demand, 0)::BIGINT AS total_demand,
           coalesce(d.order_count, 0)::BIGINT AS order_count, coalesce(f.total_volume, 0.0) AS total_volume,
           coalesce(f.total_weight, 0.0) AS total_weight, a.alignment_flag, a.alignment_score
    FROM sku_master m
    LEFT JOIN demand d ON d.sku_id = m.sku_id
    LEFT JOIN footprint f ON f.sku_id = m.sku_id
    LEFT JOIN alignment a ON a.sku_id = m.sku_id)"""

LOCATION_UTILIZATION_CTE = """
loc_used AS (
    SELECT location_id, coalesce(sum(occupied_volume), 0.0) AS uv, coalesce(sum(occupied_weight), 0.0) AS uw,
           count(DISTINCT sku_id) AS n
    FROM inventory GROUP BY location_id),
location_util AS (
    SELECT l.location_id, l.zone_id, l.max_volume_capacity, l.max_weight_capacity,
           coalesce(u.uv, 0.0) AS total_occupied_volume, coalesce(u.uw, 0.0) AS total_occupied_weight,
           CASE WHEN l.max_volume_capacity = 0 THEN (CASE WHEN coalesce(u.uv, 0.0) > 0 THEN 100.0 END)
                ELSE least(greatest(coalesce(u.uv, 0.0) / l.max_volume_capacity * 100.0, 0.0), 100.0) END
               AS volume_utilization_pct,
           CASE WHEN l.max_weight_capacity = 0 THEN (CASE WHEN coalesce(u.uw, 0.0) > 0 THEN 100.0 END)
                ELSE least(greatest(coalesce(u.uw, 0.0) / l.max_weight_capacity * 100.0, 0.0), 100.0) END
               AS weight_utilization_pct,
           coalesce(u.n, 0)::BIGINT AS sku_count_in_location,
           coalesce(coalesce(u.uv, 0.0) > l.max_volume_capacity OR coalesce(u.uw, 0.0) > l.max_weight_capacity,
                    false) AS over_capacity
    FROM loc_master l LEFT JOIN loc_used u ON u.location_id = l.location_id)"""

ZONE_UTILIZATION_CTE = """
zone_util AS (
    SELECT z.zone_id, z.zone_type, z.priority_level, z.distance_to_dispatch, a.avg_volume_util_pct,
           a.avg_weight_util_pct, a.location_count, coalesce(a.oc, 0)::BIGINT AS over_capacity_location_count
    FROM zones z
    LEFT JOIN (
        SELECT zone_id, avg(volume_utilization_pct) AS avg_volume_util_pct,
               avg(weight_utilization_pct) AS avg_weight_util_pct, count(*)::BIGINT AS location_count,
               count(*) FILTER (WHERE over_capacity) AS oc
        FROM location_util WHERE zone_id IS NOT NULL GROUP BY zone_id) a ON a.zone_id = z.zone_id)"""

FEATURE_CTES = ",".join(
    [
        SKU_MASTER_CTE,
        LOCATION_MASTER_CTE,
        SKU_DEMAND_CTE,
        SKU_FOOTPRINT_CTE,
        PLACEMENT_CTE,
        ALIGNMENT_CTE,
        SKU_FEATURES_CTE,
        LOCATION_UTILIZATION_CTE,
        ZONE_UTILIZATION_CTE,
    ]
)

SKU_DEMAND_SQL = f"WITH {SKU_DEMAND_CTE} SELECT * FROM demand"
SKU_FOOTPRINT_SQL = f"WITH {SKU_FOOTPRINT_CTE} SELECT * FROM footprint"
LOCATION_UTILIZATION_SQL = f"WITH {FEATURE_CTES} SELECT * FROM location_util"
ZONE_UTILIZATION_SQL = f"WITH {FEATURE_CTES} SELECT * FROM zone_util"
PLACEMENT_SQL = f"WITH {FEATURE_CTES} SELECT * FROM placement"
ALIGNMENT_SCORE_SQL = f"WITH {FEATURE_CTES} SELECT * FROM alignment"
SKU_FEATURES_SQL = f"WITH {FEATURE_CTES} SELECT * FROM features"
