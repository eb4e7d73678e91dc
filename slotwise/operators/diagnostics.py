"""Diagnostics stage: per-SKU, location, zone and category findings.

Thresholds are data-driven quantiles computed as one-row aggregates and
attached with a broadcast cross join, the DataFrame form of a scalar
subquery: no value ever travels through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.config import DiagnosticConfig
from slotwise.functions.expressions import as_int, is_true, row_mean
from slotwise.functions.stats import approx_quantile, exact_quantiles


def sku_placement_summary(placement_rows: DataFrame) -> DataFrame:
    """Per stocked SKU: locations and zones holding it, mean and best priority and distance."""
    return placement_rows.groupBy("sku_id").agg(
        F.count_distinct("location_id").cast("bigint").alias("location_count"),
        F.count_distinct("zone_id").cast("bigint").alias("zone_count"),
        F.avg("distance_to_dispatch").alias("avg_distance_to_dispatch"),
        F.avg("priority_level").alias("avg_priority_level"),
        F.min("priority_level").cast("bigint").alias("min_priority_level"),
    )


PLACEMENT_SUMMARY_COLUMNS = (
    "location_count",
    "zone_count",
    "avg_distance_to_dispatch",
    "avg_priority_level",
    "min_priority_level",
)


def placed_features(features: DataFrame, placement_summary: DataFrame | None = None) -> DataFrame:
    """Feature rows with their placement summary (null when unstocked).

    When `features` already carries the summary columns (the feature base
    does), no join is needed.
    """
    head = ["sku_id", "category", "rotation_class", "total_demand"]
    if placement_summary is None:
        return features.select(*head, *PLACEMENT_SUMMARY_COLUMNS)
    return features.select(*head).join(placement_summary, "sku_id", "left")


def threshold_quantiles(
    config: DiagnosticConfig, demand: str = "total_demand", distance: str = "avg_distance_to_dispatch"
) -> dict[str, dict[str, float]]:
    """The quantiles that `diagnostic_thresholds` is made of, by column."""
    return {
        demand: {"high_demand_threshold": config.high_demand_quantile, "low_demand_threshold": config.low_demand_quantile},
        distance: {"_far": config.long_distance_quantile},
    }


def diagnostic_thresholds(
    placed: DataFrame,
    config: DiagnosticConfig = DiagnosticConfig(),
    approximate: bool = False,
    quantiles: DataFrame | None = None,
) -> DataFrame:
    """One row: high and low demand quantiles and the long-distance quantile.

    `placed` is `placed_features`: demand quantiles run over every SKU of the
    feature table, the distance quantile over those with a placement (the
    aggregate skips nulls). With `approximate`, values come from mergeable
    sketches instead of exact interpolation. `quantiles` is a row that has the
    `threshold_quantiles`, where they are known.
    """
    if approximate:
        demand = F.col("total_demand").cast("double")
        return placed.agg(
            approx_quantile(demand, config.high_demand_quantile).cast("double").alias("high_demand_threshold"),
            approx_quantile(demand, config.low_demand_quantile).cast("double").alias("low_demand_threshold"),
            F.coalesce(
                approx_quantile(F.col("avg_distance_to_dispatch"), config.long_distance_quantile).cast("double"),
                F.lit(0.0),
            ).alias("long_distance_threshold"),
        )
    if quantiles is None:
        quantiles = exact_quantiles(placed, threshold_quantiles(config))
    return quantiles.select(
        F.col("high_demand_threshold").cast("double").alias("high_demand_threshold"),
        F.col("low_demand_threshold").cast("double").alias("low_demand_threshold"),
        F.coalesce(F.col("_far").cast("double"), F.lit(0.0)).alias("long_distance_threshold"),
    )


def sku_diagnostics(
    placed: DataFrame,
    thresholds: DataFrame,
    config: DiagnosticConfig = DiagnosticConfig(),
) -> DataFrame:
    """Per SKU: fast movers stored far or low, slow movers in premium zones.

    An unstocked SKU counts as placed at the low-priority boundary, so it is
    treated as low-priority placed but never as premium.
    """
    low = float(config.low_priority_min)
    d = F.col("total_demand")
    high = is_true(d >= F.col("high_demand_threshold"))
    slow = is_true(d <= F.col("low_demand_threshold")) | is_true(
        F.col("rotation_class").isin(*config.slow_rotation_classes)
    )
    far = is_true(F.coalesce(F.col("avg_distance_to_dispatch"), F.lit(0.0)) >= F.col("long_distance_threshold"))
    low_priority = F.coalesce(F.col("avg_priority_level"), F.lit(low)) >= F.lit(low)
    premium = F.coalesce(F.col("min_priority_level").cast("double"), F.lit(low)) <= F.lit(
        float(config.premium_priority_max)
    )
    poor = high & (far | low_priority)
    slow_premium = slow & premium
    count = (as_int(poor) + as_int(slow_premium)).cast("bigint")
    return (
        placed.crossJoin(F.broadcast(thresholds))
        .select(
            "sku_id",
            "category",
            "rotation_class",
            "total_demand",
            "location_count",
            "zone_count",
            "avg_distance_to_dispatch",
            "avg_priority_level",
            "min_priority_level",
            high.alias("is_high_demand"),
            slow.alias("is_low_demand_or_rotation"),
            far.alias("has_long_distance_placement"),
            low_priority.alias("has_low_priority_placement"),
            premium.alias("occupies_premium_zone"),
            poor.alias("high_demand_poor_placement_flag"),
            slow_premium.alias("low_demand_premium_zone_flag"),
            count.alias("diagnostic_count"),
            F.when(count == 0, "none").when(count == 1, "review").otherwise("high_review").alias(
                "diagnostic_severity"
            ),
        )
    )


def high_demand_poor_placement(sku_diag: DataFrame) -> DataFrame:
    """High-demand SKUs stored far from dispatch or in low-priority zones."""
    return sku_diag.filter(F.col("high_demand_poor_placement_flag")).select(
        "sku_id",
        "category",
        "rotation_class",
        "total_demand",
        "avg_distance_to_dispatch",
        "avg_priority_level",
        "has_long_distance_placement",
        "has_low_priority_placement",
    )


# Stock rows are far fewer than order lines, and a SKU's stock rows are bounded
# by the number of locations, so these joins stay plain shuffle joins; adaptive
# execution splits a skewed partition if the busy SKU's rows dominate one.


def location_diagnostics(
    location_util: DataFrame,
    placement_rows: DataFrame,
    features: DataFrame,
    config: DiagnosticConfig = DiagnosticConfig(),
) -> DataFrame:
    """Per location: use, SKU and category mix, demand held and four flags."""
    mix = (
        placement_rows.select("location_id", "sku_id")
        .join(features.select("sku_id", "category", "total_demand"), "sku_id", "left")
        .groupBy("location_id")
        .agg(
            F.count_distinct("category").alias("category_count"),
            F.count_distinct("sku_id").alias("assigned_sku_count"),
            F.sum("total_demand").alias("total_location_demand"),
        )
    )
    avg = row_mean(F.col("volume_utilization_pct"), F.col("weight_utilization_pct"))
    base = location_util.join(mix, "location_id", "left").select(
        "location_id",
        "zone_id",
        "volume_utilization_pct",
        "weight_utilization_pct",
        "sku_count_in_location",
        "over_capacity",
        F.coalesce(F.col("category_count"), F.lit(0)).cast("bigint").alias("category_count"),
        F.coalesce(F.col("assigned_sku_count"), F.lit(0)).cast("bigint").alias("assigned_sku_count"),
        F.coalesce(F.col("total_location_demand"), F.lit(0)).cast("bigint").alias("total_location_demand"),
        avg.alias("avg_utilization_pct"),
    )
    over = is_true(F.col("avg_utilization_pct") >= config.overutilized_pct) | is_true(F.col("over_capacity"))
    under = is_true(F.col("avg_utilization_pct") <= config.underutilized_pct)
    dense = is_true(F.col("sku_count_in_location") >= config.dense_location_sku_count)
    mixed = is_true(F.col("category_count") > config.category_mix_min_exclusive)
    return base.select(
        "*",
        over.alias("overutilized_flag"),
        under.alias("underutilized_flag"),
        dense.alias("density_concern_flag"),
        mixed.alias("category_mix_flag"),
        (as_int(over) + as_int(under) + as_int(dense) + as_int(mixed)).cast("bigint").alias("diagnostic_count"),
    )


def zone_diagnostics(
    zone_util: DataFrame,
    placement_rows: DataFrame,
    features: DataFrame,
    config: DiagnosticConfig = DiagnosticConfig(),
    quantiles: DataFrame | None = None,
) -> DataFrame:
    """Per zone: use, SKUs held, slow movers held and three flags.

    The low-demand cut is the quantile of demand over placement rows (a SKU
    counts once per stock row), and both slow-mover counts count rows.
    `quantiles` is a row that has it as `_low_stocked`, where it is known.
    """
    enriched = placement_rows.select("zone_id", "sku_id").join(
        features.select("sku_id", "total_demand", "rotation_class"), "sku_id", "left"
    )
    if quantiles is None:
        quantiles = exact_quantiles(enriched, {"total_demand": {"_low_stocked": config.low_demand_quantile}})
    cut = quantiles.select(F.coalesce(F.col("_low_stocked"), F.lit(0.0)).alias("_q"))
    mix = (
        enriched.filter(F.col("zone_id").isNotNull())
        .crossJoin(F.broadcast(cut))
        .groupBy("zone_id")
        .agg(
            F.count_distinct("sku_id").alias("assigned_sku_count"),
            F.count_if(F.coalesce(F.col("total_demand"), F.lit(0)) <= F.col("_q")).alias("low_demand_sku_count"),
            F.count_if(is_true(F.col("rotation_class").isin(*config.slow_rotation_classes))).alias(
                "slow_rotation_sku_count"
            ),
        )
    )
    avg = row_mean(F.col("avg_volume_util_pct"), F.col("avg_weight_util_pct"))
    base = zone_util.join(mix, "zone_id", "left").select(
        *zone_util.columns,
        F.coalesce(F.col("assigned_sku_count"), F.lit(0)).cast("bigint").alias("assigned_sku_count"),
        F.coalesce(F.col("low_demand_sku_count"), F.lit(0)).cast("bigint").alias("low_demand_sku_count"),
        F.coalesce(F.col("slow_rotation_sku_count"), F.lit(0)).cast("bigint").alias("slow_rotation_sku_count"),
        avg.alias("avg_utilization_pct"),
    )
    over = is_true(F.col("avg_utilization_pct") >= config.overutilized_pct) | is_true(
        F.col("over_capacity_location_count") > 0
    )
    under = is_true(F.col("avg_utilization_pct") <= config.underutilized_pct)
    premium_slow = is_true(F.col("priority_level") <= config.premium_priority_max) & (
        (F.col("low_demand_sku_count") > 0) | (F.col("slow_rotation_sku_count") > 0)
    )
    return base.select(
        "*",
        over.alias("overutilized_zone_flag"),
        under.alias("underutilized_zone_flag"),
        premium_slow.alias("premium_zone_slow_mover_flag"),
    )


def category_diagnostics(
    placement_rows: DataFrame,
    features: DataFrame,
    config: DiagnosticConfig = DiagnosticConfig(),
) -> DataFrame:
    """Per stocked category: zones, locations and SKUs it spans, and a misgrouping flag."""
    enriched = placement_rows.select("sku_id", "location_id", "zone_id").join(
        features.select("sku_id", "category", "total_demand"), "sku_id"
    ).filter(F.col("category").isNotNull())
    per_category = enriched.groupBy("category").agg(
        F.count_distinct("zone_id").cast("bigint").alias("zone_count"),
        F.count_distinct("location_id").cast("bigint").alias("location_count"),
        F.count_distinct("sku_id").cast("bigint").alias("sku_count"),
        F.sum("total_demand").cast("bigint").alias("total_demand"),
    )
    top_zone = (
        enriched.filter(F.col("zone_id").isNotNull())
        .groupBy("category", "zone_id")
        .agg(F.count_distinct("sku_id").alias("_n"))
        .groupBy("category")
        .agg(F.max("_n").alias("_top"))
    )
    share = F.col("_top") / F.col("sku_count")
    spread = F.col("zone_count") >= config.category_spread_zone_min
    return per_category.join(top_zone, "category", "left").select(
        "category",
        "zone_count",
        "location_count",
        "sku_count",
        "total_demand",
        share.alias("top_zone_sku_share"),
        spread.alias("category_spread_flag"),
        (spread & (F.coalesce(share, F.lit(0.0)) <= config.category_dominance_max)).alias(
            "category_misgrouping_indicator"
        ),
    )


def diagnostic_summary(
    sku_diag: DataFrame,
    location_diag: DataFrame,
    zone_diag: DataFrame,
    category_diag: DataFrame,
) -> DataFrame:
    """Seven headline counts of findings, one row per metric."""
    parts = [
        sku_diag.agg(
            F.count_if(F.col("high_demand_poor_placement_flag")).alias("high_demand_poor_placement_skus"),
            F.count_if(F.col("low_demand_premium_zone_flag")).alias("low_demand_premium_zone_skus"),
        ),
        location_diag.agg(
            F.count_if(F.col("overutilized_flag")).alias("overutilized_locations"),
            F.count_if(F.col("underutilized_flag")).alias("underutilized_locations"),
        ),
        zone_diag.agg(
            F.count_if(F.col("overutilized_zone_flag")).alias("overutilized_zones"),
            F.count_if(F.col("underutilized_zone_flag")).alias("underutilized_zones"),
        ),
        category_diag.agg(F.count_if(F.col("category_misgrouping_indicator")).alias("misgrouped_categories")),
    ]
    wide = parts[0]
    for p in parts[1:]:
        wide = wide.crossJoin(p)
    names = [c for p in parts for c in p.columns]
    return wide.select(*[F.col(n).cast("bigint").alias(n) for n in names]).unpivot(
        [], names, "metric", "count"
    )


# ---------------------------------------------------------------------------
# DuckDB statements for the diagnostic tables, built on the feature CTEs.

PLACEMENT_SUMMARY_CTE = """
placement_summary AS (
    SELECT sku_id, count(DISTINCT location_id)::BIGINT AS location_count,
           count(DISTINCT zone_id)::BIGINT AS zone_count, avg(distance_to_dispatch) AS avg_distance_to_dispatch,
           avg(priority_level) AS avg_priority_level, min(priority_level)::BIGINT AS min_priority_level
    FROM placement GROUP BY sku_id)"""

THRESHOLDS_CTE = """
thresholds AS (
    SELECT (SELECT quantile_cont(total_demand::DOUBLE, 0.8) FROM features) AS high_demand_threshold,
           (SELECT quantile_cont(total_demand::DOUBLE, 0.2) FROM features) AS low_demand_threshold,
           coalesce((SELECT quantile_cont(p.avg_distance_to_dispatch, 0.75)
                     FROM features f JOIN placement_summary p ON p.sku_id = f.sku_id
                     WHERE p.avg_distance_to_dispatch IS NOT NULL), 0.0) AS long_distance_threshold)"""

SKU_DIAGNOSTICS_CTE = """
sku_flags AS (
    SELECT f.sku_id, f.category, f.rotation_class, f.total_demand, p.location_count, p.zone_count,
           p.avg_distance_to_dispatch, p.avg_priority_level, p.min_priority_level,
           coalesce(f.total_demand >= t.high_demand_threshold, false) AS is_high_demand,
           coalesce(f.total_demand <= t.low_demand_threshold, false)
               OR coalesce(f.rotation_class IN ('C', 'D'), false) AS is_low_demand_or_rotation,
           coalesce(coalesce(p.avg_distance_to_dispatch, 0.0) >= t.long_distance_threshold, false)
               AS has_long_distance_placement,
           coalesce(p.avg_priority_level, 3.0) >= 3.0 AS has_low_priority_placement,
           coalesce(p.min_priority_level::DOUBLE, 3.0) <= 2.0 AS occupies_premium_zone
    FROM features f LEFT JOIN placement_summary p ON p.sku_id = f.sku_id, thresholds t),
sku_flags2 AS (
    SELECT *, is_high_demand AND (has_long_distance_placement OR has_low_priority_placement)
                  AS high_demand_poor_placement_flag,
              is_low_demand_or_rotation AND occupies_premium_zone AS low_demand_premium_zone_flag
    FROM sku_flags),
sku_diagnostics AS (
    SELECT *, (high_demand_poor_placement_flag::INT + low_demand_premium_zone_flag::INT)::BIGINT
                  AS diagnostic_count,
              CASE high_demand_poor_placement_flag::INT + low_demand_premium_zone_flag::INT
                   WHEN 0 THEN 'none' WHEN 1 THEN 'review' ELSE 'high_review' END AS diagnostic_severity
    FROM sku_flags2)"""

LOCATION_DIAGNOSTICS_CTE = """
loc_mix AS (
    SELECT p.location_id, count(DISTINCT f.category) AS category_count, count(DISTINCT p.sku_id) AS assigned,
           sum(f.total_demand) AS demand
    FROM placement p LEFT JOIN features f ON f.sku_id = p.sku_id GROUP BY p.location_id),
loc_diag1 AS (
    SELECT u.location_id, u.zone_id, u.volume_utilization_pct, u.weight_utilization_pct, u.sku_count_in_location,
           u.over_capacity, coalesce(m.category_count, 0)::BIGINT AS category_count,
           coalesce(m.assigned, 0)::BIGINT AS assigned_sku_count,
           coalesce(m.demand, 0)::BIGINT AS total_location_demand,
           CASE WHEN u.volume_utilization_pct IS NULL AND u.weight_utilization_pct IS NULL THEN NULL
                ELSE (coalesce(u.volume_utilization_pct, 0.0) + coalesce(u.weight_utilization_pct, 0.0))
                     / ((u.volume_utilization_pct IS NOT NULL)::INT + (u.weight_utilization_pct IS NOT NULL)::INT)
           END AS avg_utilization_pct
    FROM location_util u LEFT JOIN loc_mix m ON m.location_id = u.location_id),
loc_diag2 AS (
    SELECT *, coalesce(avg_utilization_pct >= 85.0, false) OR coalesce(over_capacity, false) AS overutilized_flag,
              coalesce(avg_utilization_pct <= 20.0, false) AS underutilized_flag,
              coalesce(sku_count_in_location >= 3, false) AS density_concern_flag,
              coalesce(category_count > 2, false) AS category_mix_flag
    FROM loc_diag1),
location_diagnostics AS (
    SELECT *, (overutilized_flag::INT + underutilized_flag::INT + density_concern_flag::INT
               + category_mix_flag::INT)::BIGINT AS diagnostic_count
    FROM loc_diag2)"""

ZONE_DIAGNOSTICS_CTE = """
zone_enriched AS (
    SELECT p.zone_id, p.sku_id, f.total_demand, f.rotation_class
    FROM placement p LEFT JOIN features f ON f.sku_id = p.sku_id),
zone_cut AS (SELECT coalesce(quantile_cont(total_demand::DOUBLE, 0.2), 0.0) AS q FROM zone_enriched),
zone_mix AS (
    SELECT zone_id, count(DISTINCT sku_id) AS assigned,
           count(*) FILTER (WHERE coalesce(total_demand, 0) <= q) AS low_n,
           count(*) FILTER (WHERE coalesce(rotation_class IN ('C', 'D'), false)) AS slow_n
    FROM zone_enriched, zone_cut WHERE zone_id IS NOT NULL GROUP BY zone_id),
zone_diag1 AS (
    SELECT u.*, coalesce(m.assigned, 0)::BIGINT AS assigned_sku_count,
           coalesce(m.low_n, 0)::BIGINT AS low_demand_sku_count,
           coalesce(m.slow_n, 0)::BIGINT AS slow_rotation_sku_count,
           CASE WHEN u.avg_volume_util_pct IS NULL AND u.avg_weight_util_pct IS NULL THEN NULL
                ELSE (coalesce(u.avg_volume_util_pct, 0.0) + coalesce(u.avg_weight_util_pct, 0.0))
                     / ((u.avg_volume_util_pct IS NOT NULL)::INT + (u.avg_weight_util_pct IS NOT NULL)::INT)
           END AS avg_utilization_pct
    FROM zone_util u LEFT JOIN zone_mix m ON m.zone_id = u.zone_id),
zone_diagnostics AS (
    SELECT *, coalesce(avg_utilization_pct >= 85.0, false) OR coalesce(over_capacity_location_count > 0, false)
                  AS overutilized_zone_flag,
              coalesce(avg_utilization_pct <= 20.0, false) AS underutilized_zone_flag,
              coalesce(priority_level <= 2, false) AND (low_demand_sku_count > 0 OR slow_rotation_sku_count > 0)
                  AS premium_zone_slow_mover_flag
    FROM zone_diag1)"""

CATEGORY_DIAGNOSTICS_CTE = """
cat_enriched AS (
    SELECT p.sku_id, p.location_id, p.zone_id, f.category, f.total_demand
    FROM placement p JOIN features f ON f.sku_id = p.sku_id WHERE f.category IS NOT NULL),
cat_top AS (
    SELECT category, max(n) AS top FROM (
        SELECT category, zone_id, count(DISTINCT sku_id) AS n FROM cat_enriched
        WHERE zone_id IS NOT NULL GROUP BY category, zone_id) GROUP BY category),
cat1 AS (
    SELECT category, count(DISTINCT zone_id)::BIGINT AS zone_count,
           count(DISTINCT location_id)::BIGINT AS location_count, count(DISTINCT sku_id)::BIGINT AS sku_count,
           sum(total_demand)::BIGINT AS total_demand
    FROM cat_enriched GROUP BY category),
category_diagnostics AS (
    SELECT c.*, t.top::DOUBLE / c.sku_count AS top_zone_sku_share, c.zone_count >= 3 AS category_spread_flag,
           c.zone_count >= 3 AND coalesce(t.top::DOUBLE / c.sku_count, 0.0) <= 0.6
               AS category_misgrouping_indicator
    FROM cat1 c LEFT JOIN cat_top t ON t.category = c.category)"""

DIAGNOSTIC_CTES = ",".join(
    [PLACEMENT_SUMMARY_CTE, THRESHOLDS_CTE, SKU_DIAGNOSTICS_CTE, LOCATION_DIAGNOSTICS_CTE, ZONE_DIAGNOSTICS_CTE,
     CATEGORY_DIAGNOSTICS_CTE]
)


def _with_diagnostics(select: str) -> str:
    from slotwise.operators.features import FEATURE_CTES

    return f"WITH {FEATURE_CTES},{DIAGNOSTIC_CTES} {select}"


SKU_PLACEMENT_SUMMARY_SQL = _with_diagnostics("SELECT * FROM placement_summary")
DIAGNOSTIC_THRESHOLDS_SQL = _with_diagnostics("SELECT * FROM thresholds")
SKU_DIAGNOSTICS_SQL = _with_diagnostics("SELECT * FROM sku_diagnostics")
HIGH_DEMAND_POOR_PLACEMENT_SQL = _with_diagnostics(
    """SELECT sku_id, category, rotation_class, total_demand, avg_distance_to_dispatch, avg_priority_level,
              has_long_distance_placement, has_low_priority_placement
       FROM sku_diagnostics WHERE high_demand_poor_placement_flag"""
)
LOCATION_DIAGNOSTICS_SQL = _with_diagnostics("SELECT * FROM location_diagnostics")
ZONE_DIAGNOSTICS_SQL = _with_diagnostics("SELECT * FROM zone_diagnostics")
CATEGORY_DIAGNOSTICS_SQL = _with_diagnostics(
    """SELECT category, zone_count, location_count, sku_count, total_demand, top_zone_sku_share,
              category_spread_flag, category_misgrouping_indicator FROM category_diagnostics"""
)
DIAGNOSTIC_SUMMARY_SQL = _with_diagnostics(
    """SELECT 'high_demand_poor_placement_skus' AS metric,
              (SELECT count(*) FROM sku_diagnostics WHERE high_demand_poor_placement_flag)::BIGINT AS count
       UNION ALL SELECT 'low_demand_premium_zone_skus',
              (SELECT count(*) FROM sku_diagnostics WHERE low_demand_premium_zone_flag)
       UNION ALL SELECT 'overutilized_locations', (SELECT count(*) FROM location_diagnostics WHERE overutilized_flag)
       UNION ALL SELECT 'underutilized_locations',
              (SELECT count(*) FROM location_diagnostics WHERE underutilized_flag)
       UNION ALL SELECT 'overutilized_zones', (SELECT count(*) FROM zone_diagnostics WHERE overutilized_zone_flag)
       UNION ALL SELECT 'underutilized_zones', (SELECT count(*) FROM zone_diagnostics WHERE underutilized_zone_flag)
       UNION ALL SELECT 'misgrouped_categories',
              (SELECT count(*) FROM category_diagnostics WHERE category_misgrouping_indicator)"""
)
