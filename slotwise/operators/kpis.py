"""Site headline figures for a status page, computed from the stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.expressions import row_mean
from slotwise.functions.ranking import top_n_rows


def warehouse_kpis(skus: DataFrame, zones: DataFrame, locations: DataFrame, location_util: DataFrame) -> DataFrame:
    """SKUs, zones, locations, mean utilisation, locations over capacity and an alert."""
    counts = (
        skus.agg(F.count_distinct("sku_id").cast("bigint").alias("sku_count"))
        .crossJoin(zones.agg(F.count_distinct("zone_id").cast("bigint").alias("zone_count")))
        .crossJoin(locations.agg(F.count_distinct("location_id").cast("bigint").alias("location_count")))
    )
    use = location_util.agg(
        F.avg(row_mean(F.col("volume_utilization_pct"), F.col("weight_utilization_pct"))).alias("mean_utilization_pct"),
        F.count_if(F.col("over_capacity")).cast("bigint").alias("over_capacity_locations"),
    )
    return counts.crossJoin(use).withColumn("capacity_alert", F.col("over_capacity_locations") > 0)


def top_utilized_locations(location_util: DataFrame, n: int = 25) -> DataFrame:
    """The n most used locations by mean of volume and weight utilisation."""
    u = location_util.withColumn(
        "avg_utilization_pct", row_mean(F.col("volume_utilization_pct"), F.col("weight_utilization_pct"))
    ).filter(F.col("avg_utilization_pct").isNotNull())
    ranked = top_n_rows(u, [F.col("avg_utilization_pct").desc(), F.col("location_id").asc()], n, "rank")
    return ranked.select(
        "rank", "location_id", "zone_id", "volume_utilization_pct", "weight_utilization_pct", "avg_utilization_pct"
    )


def zone_capacity_alerts(zone_util: DataFrame) -> DataFrame:
    """Zones holding at least one location over capacity."""
    return zone_util.filter(F.col("over_capacity_location_count") > 0).select(
        "zone_id",
        "zone_type",
        "avg_volume_util_pct",
        "avg_weight_util_pct",
        "location_count",
        "over_capacity_location_count",
    )


def finding_counts(sku_diag: DataFrame, zone_diag: DataFrame) -> DataFrame:
    """Finding counts from the real diagnostic flags."""
    s = sku_diag.agg(
        F.count_if(F.col("high_demand_poor_placement_flag")).cast("bigint").alias("far_fast_movers"),
        F.count_if(F.col("low_demand_premium_zone_flag")).cast("bigint").alias("slow_movers_in_premium"),
    )
    z = zone_diag.agg(F.count_if(F.col("over_capacity_location_count") > 0).cast("bigint").alias("zones_over_capacity"))
    return s.crossJoin(z).select(
        (F.col("far_fast_movers") + F.col("slow_movers_in_premium") + F.col("zones_over_capacity")).alias(
            "total_findings"
        ),
        "far_fast_movers",
        "slow_movers_in_premium",
        "zones_over_capacity",
    )


def queue_kpis(queue: DataFrame) -> DataFrame:
    """Queue size, mean score, top entry and scores of 80 or more."""
    return queue.agg(
        F.count(F.lit(1)).cast("bigint").alias("queue_size"),
        F.avg("opportunity_score").alias("mean_score"),
        F.min_by("entity_id", "queue_position").alias("top_entity_id"),
        F.min_by("opportunity_score", "queue_position").alias("top_score"),
        F.count_if(F.col("opportunity_score") >= 80).cast("bigint").alias("scores_at_least_80"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements for the headline figures, on the stage CTEs.


def _with_stages(select: str) -> str:
    from slotwise.operators.scoring import _with_scores

    return _with_scores(select)


_ROW_MEAN = """CASE WHEN volume_utilization_pct IS NULL AND weight_utilization_pct IS NULL THEN NULL
         ELSE (coalesce(volume_utilization_pct, 0.0) + coalesce(weight_utilization_pct, 0.0))
              / ((volume_utilization_pct IS NOT NULL)::INT + (weight_utilization_pct IS NOT NULL)::INT) END"""

WAREHOUSE_KPIS_SQL = _with_stages(
    f"""SELECT (SELECT count(DISTINCT sku_id) FROM skus)::BIGINT AS sku_count,
              (SELECT count(DISTINCT zone_id) FROM zones)::BIGINT AS zone_count,
              (SELECT count(DISTINCT location_id) FROM locations)::BIGINT AS location_count,
              (SELECT avg({_ROW_MEAN}) FROM location_util) AS mean_utilization_pct,
              (SELECT count(*) FROM location_util WHERE over_capacity)::BIGINT AS over_capacity_locations,
              (SELECT count(*) FROM location_util WHERE over_capacity) > 0 AS capacity_alert"""
)
TOP_UTILIZED_LOCATIONS_SQL = _with_stages(
    f"""SELECT row_number() OVER (ORDER BY u DESC, location_id)::BIGINT AS rank, location_id, zone_id,
              volume_utilization_pct, weight_utilization_pct, u AS avg_utilization_pct
       FROM (SELECT *, {_ROW_MEAN} AS u FROM location_util) WHERE u IS NOT NULL
       ORDER BY u DESC, location_id LIMIT 25"""
)
ZONE_CAPACITY_ALERTS_SQL = _with_stages(
    """SELECT zone_id, zone_type, avg_volume_util_pct, avg_weight_util_pct, location_count,
              over_capacity_location_count FROM zone_util WHERE over_capacity_location_count > 0"""
)
FINDING_COUNTS_SQL = _with_stages(
    """SELECT (a + b + c)::BIGINT AS total_findings, a::BIGINT AS far_fast_movers, b::BIGINT AS slow_movers_in_premium,
              c::BIGINT AS zones_over_capacity
       FROM (SELECT (SELECT count(*) FROM sku_diagnostics WHERE high_demand_poor_placement_flag) AS a,
                    (SELECT count(*) FROM sku_diagnostics WHERE low_demand_premium_zone_flag) AS b,
                    (SELECT count(*) FROM zone_diagnostics WHERE over_capacity_location_count > 0) AS c)"""
)
QUEUE_KPIS_SQL = _with_stages(
    """SELECT count(*)::BIGINT AS queue_size, avg(opportunity_score) AS mean_score,
              arg_min(entity_id, queue_position) AS top_entity_id,
              arg_min(opportunity_score, queue_position) AS top_score,
              count(*) FILTER (WHERE opportunity_score >= 80)::BIGINT AS scores_at_least_80
       FROM queue"""
)
