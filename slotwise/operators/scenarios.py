"""Scenario stage: re-weight the scored findings under several lenses.

Lenses form a tiny table (one row per lens, weights as maps) that is
broadcast against the score table. The top N per lens uses a row-number
filter with a literal bound, which Spark executes as a per-partition group
limit before the shuffle, so only N rows per lens and partition move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.config import PRIORITY_MULTIPLIERS, Lens, default_lenses
from slotwise.functions.expressions import round_half_even

LENS_SCHEMA = T.StructType(
    [
        T.StructField("scenario", T.StringType(), False),
        T.StructField("lens_order", T.IntegerType(), False),
        T.StructField("top_n", T.LongType(), False),
        T.StructField("score_weight", T.DoubleType(), False),
        T.StructField("priority_weight", T.DoubleType(), False),
        T.StructField("action_weights", T.MapType(T.StringType(), T.DoubleType()), False),
        T.StructField("entity_weights", T.MapType(T.StringType(), T.DoubleType()), False),
    ]
)


def lens_table(spark: SparkSession, lenses: tuple[Lens, ...] = default_lenses()) -> DataFrame:
    """The lenses as a small DataFrame."""
    rows = [
        (l.name, i, int(l.top_n), float(l.score_weight), float(l.priority_weight), dict(l.action_weights), dict(l.entity_weights))
        for i, l in enumerate(lenses)
    ]
    return spark.createDataFrame(rows, LENS_SCHEMA)


def _multiplier_map():
    return F.create_map(*[x for k, v in PRIORITY_MULTIPLIERS for x in (F.lit(k), F.lit(v))])


def scenario_comparison(scores: DataFrame, lenses: tuple[Lens, ...] = default_lenses()) -> DataFrame:
    """Top N findings per lens by lens-weighted score.

    weighted = round2(score * score_weight * action_weight * entity_weight
    + priority_multiplier * priority_weight); missing weights are 1.
    """
    spark = scores.sparkSession
    lens_df = lens_table(spark, lenses)
    score = F.coalesce(F.col("opportunity_score").try_cast("double"), F.lit(0.0))
    action_w = F.coalesce(F.try_element_at(F.col("action_weights"), F.col("candidate_action")), F.lit(1.0))
    entity_w = F.coalesce(F.try_element_at(F.col("entity_weights"), F.col("entity_type")), F.lit(1.0))
    mult = F.coalesce(F.try_element_at(_multiplier_map(), F.col("priority")), F.lit(1.0))
    weighted = round_half_even(
        score * F.col("score_weight") * action_w * entity_w + mult * F.col("priority_weight"), 2
    )
    scored = scores.crossJoin(F.broadcast(lens_df)).select(
        "scenario",
        "top_n",
        "entity_type",
        "entity_id",
        "candidate_action",
        score.alias("opportunity_score"),
        "priority",
        weighted.alias("scenario_weighted_score"),
    )
    w = Window.partitionBy("scenario").orderBy(
        F.col("scenario_weighted_score").desc(),
        F.col("opportunity_score").desc(),
        F.col("entity_type").asc(),
        F.col("entity_id").asc(),
        F.col("candidate_action").asc(),
    )
    max_n = max((l.top_n for l in lenses), default=0)
    ranked = (
        scored.withColumn("scenario_rank", F.row_number().over(w).cast("bigint"))
        # The literal bound lets Spark cut each lens to max_n rows per partition
        # before the window shuffle; the per-lens bound is applied afterwards.
        .filter(F.col("scenario_rank") <= F.lit(max_n))
        .filter(F.col("scenario_rank") <= F.col("top_n"))
    )
    return ranked.select(
        "scenario",
        "scenario_rank",
        "entity_type",
        "entity_id",
        "candidate_action",
        "opportunity_score",
        "priority",
        "scenario_weighted_score",
    )


def scenario_action_mix(comparison: DataFrame) -> DataFrame:
    """Per lens and action: count, share of the lens, high count and scores."""
    grouped = comparison.groupBy("scenario", "candidate_action").agg(
        F.count(F.lit(1)).cast("bigint").alias("selected_count"),
        F.count_if(F.col("priority") == "high").cast("bigint").alias("high_priority_count"),
        F.avg("opportunity_score").alias("_avg"),
        F.sum("scenario_weighted_score").alias("_tot"),
    )
    totals = comparison.groupBy("scenario").agg(F.count(F.lit(1)).alias("_lens_rows"))
    return grouped.join(totals, "scenario").select(
        "scenario",
        "candidate_action",
        "selected_count",
        round_half_even(F.col("selected_count") / F.col("_lens_rows"), 4).alias("selected_share"),
        "high_priority_count",
        round_half_even(F.col("_avg"), 2).alias("average_opportunity_score"),
        round_half_even(F.col("_tot"), 2).alias("total_weighted_opportunity"),
    )


def scenario_summary(comparison: DataFrame, lenses: tuple[Lens, ...] = default_lenses()) -> DataFrame:
    """One comparable row per lens: totals, means, mix and most frequent action."""
    spark = comparison.sparkSession
    lens_n = lens_table(spark, lenses).select("scenario", "top_n")
    per_action = comparison.groupBy("scenario", "candidate_action").agg(F.count(F.lit(1)).alias("_n"))
    top_action = per_action.groupBy("scenario").agg(
        # Most frequent action; among equals the first by text.
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("candidate_action").alias("a"))).alias("_best")
    )
    summary = comparison.groupBy("scenario").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        round_half_even(F.sum("scenario_weighted_score"), 2).alias("total_weighted_score"),
        round_half_even(F.avg("scenario_weighted_score"), 2).alias("mean_weighted_score"),
        round_half_even(F.avg("opportunity_score"), 2).alias("mean_opportunity_score"),
        F.count_if(F.col("priority") == "high").cast("bigint").alias("high_priority_count"),
        F.count_if(F.col("entity_type") == "sku").cast("bigint").alias("sku_count"),
        F.count_if(F.col("entity_type") == "zone").cast("bigint").alias("zone_count"),
        F.count_distinct("candidate_action").cast("bigint").alias("distinct_actions"),
    )
    return (
        summary.join(F.broadcast(lens_n), "scenario", "left")
        .join(top_action, "scenario")
        .select(
            "scenario",
            "row_count",
            F.col("top_n").cast("bigint").alias("top_n"),
            "total_weighted_score",
            "mean_weighted_score",
            "mean_opportunity_score",
            "high_priority_count",
            "sku_count",
            "zone_count",
            "distinct_actions",
            F.col("_best.a").alias("top_action"),
        )
    )


# ---------------------------------------------------------------------------
# DuckDB statements for the default lenses, built on the score CTEs.

SCENARIO_CTES = """
lenses AS (
    SELECT * FROM (VALUES ('baseline', 0.0::DOUBLE), ('demand_first', 0.0::DOUBLE),
                          ('capacity_first', 0.0::DOUBLE), ('balanced_review', 8.0::DOUBLE)) AS l(scenario, pw)),
weighted AS (
    SELECT l.scenario, s.entity_type, s.entity_id, s.candidate_action, s.opportunity_score, s.priority,
           round_even((s.opportunity_score * 1.0::DOUBLE
                       * (CASE WHEN l.scenario = 'demand_first' AND s.candidate_action = 'review_high_demand_far_sku'
                                    THEN 1.35::DOUBLE
                               WHEN l.scenario = 'capacity_first'
                                    AND s.candidate_action = 'review_zone_capacity_pressure' THEN 1.4::DOUBLE
                               WHEN l.scenario = 'balanced_review' THEN 1.1::DOUBLE ELSE 1.0::DOUBLE END)
                       * (CASE WHEN l.scenario = 'demand_first' AND s.entity_type = 'sku' THEN 1.05::DOUBLE
                               WHEN l.scenario = 'capacity_first' AND s.entity_type = 'zone' THEN 1.25::DOUBLE
                               ELSE 1.0::DOUBLE END)
                       + (CASE s.priority WHEN 'high' THEN 1.25::DOUBLE WHEN 'medium' THEN 1.0::DOUBLE
                                          ELSE 0.75::DOUBLE END) * l.pw) * 100.0, 0) / 100.0
               AS scenario_weighted_score
    FROM scores s, lenses l),
comparison AS (
    SELECT * FROM (
        SELECT scenario, row_number() OVER (
                   PARTITION BY scenario ORDER BY scenario_weighted_score DESC, opportunity_score DESC,
                   entity_type, entity_id, candidate_action)::BIGINT AS scenario_rank,
               entity_type, entity_id, candidate_action, opportunity_score, priority, scenario_weighted_score
        FROM weighted)
    WHERE scenario_rank <= 50)"""


def _with_scenarios(select: str) -> str:
    from slotwise.operators.diagnostics import DIAGNOSTIC_CTES
    from slotwise.operators.features import FEATURE_CTES
    from slotwise.operators.scoring import SCORE_CTES

    return f"WITH {FEATURE_CTES},{DIAGNOSTIC_CTES},{SCORE_CTES},{SCENARIO_CTES} {select}"


SCENARIO_COMPARISON_SQL = _with_scenarios("SELECT * FROM comparison")
SCENARIO_ACTION_MIX_SQL = _with_scenarios(
    """SELECT c.scenario, c.candidate_action, count(*)::BIGINT AS selected_count,
              round_even(count(*)::DOUBLE / any_value(t.n) * 10000.0, 0) / 10000.0 AS selected_share,
              count(*) FILTER (WHERE c.priority = 'high')::BIGINT AS high_priority_count,
              round_even(avg(c.opportunity_score) * 100.0, 0) / 100.0 AS average_opportunity_score,
              round_even(sum(c.scenario_weighted_score) * 100.0, 0) / 100.0 AS total_weighted_opportunity
       FROM comparison c JOIN (SELECT scenario, count(*) AS n FROM comparison GROUP BY scenario) t
            ON t.scenario = c.scenario
       GROUP BY c.scenario, c.candidate_action"""
)
SCENARIO_SUMMARY_SQL = _with_scenarios(
    """SELECT scenario, count(*)::BIGINT AS row_count, 50::BIGINT AS top_n,
              round_even(sum(scenario_weighted_score) * 100.0, 0) / 100.0 AS total_weighted_score,
              round_even(avg(scenario_weighted_score) * 100.0, 0) / 100.0 AS mean_weighted_score,
              round_even(avg(opportunity_score) * 100.0, 0) / 100.0 AS mean_opportunity_score,
              count(*) FILTER (WHERE priority = 'high')::BIGINT AS high_priority_count,
              count(*) FILTER (WHERE entity_type = 'sku')::BIGINT AS sku_count,
              count(*) FILTER (WHERE entity_type = 'zone')::BIGINT AS zone_count,
              count(DISTINCT candidate_action)::BIGINT AS distinct_actions,
              (SELECT candidate_action FROM comparison c2 WHERE c2.scenario = c.scenario
               GROUP BY candidate_action ORDER BY count(*) DESC, candidate_action LIMIT 1) AS top_action
       FROM comparison c GROUP BY scenario"""
)
