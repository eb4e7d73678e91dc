"""Scoring stage: 0-100 opportunity scores, a global rank and the review queue.

Each SKU gets two scored actions and each zone one, flagged or not. Ranks
over the whole score table use `global_row_number`, which sorts with a range
partitioning instead of pulling every score onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.config import (
    ACTION_FAR_FAST,
    ACTION_ORDER,
    ACTION_SLOW_PREMIUM,
    ACTION_ZONE_PRESSURE,
    ScoringConfig,
)
from slotwise.functions.expressions import as_int, clip, priority_label, ratio, round_half_even
from slotwise.functions.ranking import global_row_number

SCORE_COLUMNS = ("entity_type", "entity_id", "candidate_action", "opportunity_score", "priority", "reason")


def _finding(raw: Column, flag: Column, entity_type: str, entity_id: Column, action: str, what: str) -> list[Column]:
    """What `_scored` needs of a finding: whom it is about, its raw score and whether its flag is raised."""
    return [
        F.lit(entity_type).alias("entity_type"),
        entity_id.alias("entity_id"),
        F.lit(action).alias("candidate_action"),
        raw.alias("_raw"),
        is_on(flag).alias("_on"),
        F.lit(what).alias("_what"),
    ]


def _scored(findings: DataFrame, config: ScoringConfig) -> DataFrame:
    """Findings with their score, priority and reason.

    Clipping and the priority read the score several times. The raw score is a column of
    its own by then, so its formula is worked out once for each finding.
    """
    score = round_half_even(clip(F.col("_raw"), 0.0, 100.0), 2)
    reason = F.concat(
        F.col("_what"),
        F.when(F.col("_on"), F.lit(": diagnostic flag raised")).otherwise(F.lit(": no flag, supporting signals only")),
    )
    return findings.select(
        "entity_type",
        "entity_id",
        "candidate_action",
        score.alias("opportunity_score"),
        priority_label(score, config.high_priority_min, config.medium_priority_min).alias("priority"),
        reason.alias("reason"),
    )


def is_on(flag: Column) -> Column:
    return F.coalesce(flag, F.lit(False))


def _far_columns(config: ScoringConfig):
    flag = F.col("high_demand_poor_placement_flag")
    raw = F.lit(100.0) * (
        F.lit(config.demand_weight) * ratio(F.col("total_demand").cast("double"), F.col("high_demand_threshold"))
        + F.lit(config.distance_weight) * ratio(F.col("avg_distance_to_dispatch"), F.col("long_distance_threshold"))
        + F.lit(config.priority_weight) * ratio(F.col("avg_priority_level"), config.priority_scale)
        + F.lit(config.diagnostic_weight) * as_int(flag).cast("double")
    )
    return _finding(raw, flag, "sku", F.col("sku_id"), ACTION_FAR_FAST, "High-demand SKU stored far or low")


def _slow_columns(config: ScoringConfig):
    flag = F.col("low_demand_premium_zone_flag")
    slow = (as_int(F.col("is_low_demand_or_rotation")) + as_int(flag)).cast("double") / 2.0
    premium = F.lit(1.0) - ratio(F.col("min_priority_level").cast("double"), config.priority_scale)
    diag = F.least(F.coalesce(F.col("diagnostic_count"), F.lit(0)), F.lit(2)).cast("double") / 2.0
    raw = F.lit(100.0) * (
        F.lit(config.slow_mover_weight) * slow
        + F.lit(config.premium_zone_weight) * premium
        + F.lit(config.diagnostic_weight) * diag
    )
    return _finding(raw, flag, "sku", F.col("sku_id"), ACTION_SLOW_PREMIUM, "Slow mover in a premium zone")


def far_fast_mover_scores(
    sku_diag: DataFrame, thresholds: DataFrame, config: ScoringConfig = ScoringConfig()
) -> DataFrame:
    """Score each SKU for 'review high-demand SKU stored far'."""
    return _scored(sku_diag.crossJoin(F.broadcast(thresholds)).select(*_far_columns(config)), config)


def slow_mover_scores(sku_diag: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Score each SKU for 'review slow mover held in a premium zone'.

    An unstocked SKU has no minimum priority, so its ratio is 0 and it earns
    the whole premium term.
    """
    return _scored(sku_diag.select(*_slow_columns(config)), config)


def sku_scores(sku_diag: DataFrame, thresholds: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Both SKU actions in one pass over the diagnostics: two rows per SKU."""
    far = F.struct(*_far_columns(config))
    slow = F.struct(*_slow_columns(config))
    both = sku_diag.crossJoin(F.broadcast(thresholds)).select(F.explode(F.array(far, slow)).alias("_s"))
    return _scored(both.select("_s.*"), config)


def zone_pressure_scores(zone_diag: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Score each zone for 'review zone capacity pressure'.

    The utilisation term shares the distance weight.
    """
    over = as_int(F.col("overutilized_zone_flag")).cast("double")
    premium = as_int(F.col("premium_zone_slow_mover_flag")).cast("double")
    raw = F.lit(100.0) * (
        F.lit(config.capacity_weight) * over
        + F.lit(config.distance_weight) * ratio(F.col("avg_utilization_pct"), 100.0)
        + F.lit(config.diagnostic_weight) * (F.least(over + premium, F.lit(2.0)) / 2.0)
    )
    flag = is_on(F.col("overutilized_zone_flag")) | is_on(F.col("premium_zone_slow_mover_flag"))
    zones = zone_diag.select(*_finding(raw, flag, "zone", F.col("zone_id"), ACTION_ZONE_PRESSURE, "Zone capacity pressure"))
    return _scored(zones, config)


def _action_index() -> Column:
    idx = F.lit(len(ACTION_ORDER))
    for i, action in reversed(list(enumerate(ACTION_ORDER))):
        idx = F.when(F.col("candidate_action") == action, F.lit(i)).otherwise(idx)
    return idx


def opportunity_scores(*parts: DataFrame) -> DataFrame:
    """All scored findings (the union of `parts`) with a gap-free global rank.

    Order: score descending, then the fixed action order, then entity id.
    """
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    ranked = global_row_number(
        union.withColumn("_action_idx", _action_index()),
        [F.col("opportunity_score").desc(), F.col("_action_idx").asc(), F.col("entity_id").asc()],
        "rank",
    )
    return ranked.select("rank", *SCORE_COLUMNS)


def priority_queue(scores: DataFrame, config: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Findings worth a look (score >= the queue minimum), numbered in review order."""
    queued = scores.filter(F.col("opportunity_score") >= config.queue_min_score).select(*SCORE_COLUMNS)
    ranked = global_row_number(
        queued,
        [
            F.col("opportunity_score").desc(),
            F.col("entity_type").asc(),
            F.col("entity_id").asc(),
            F.col("candidate_action").asc(),
        ],
        "queue_position",
    )
    return ranked.select("queue_position", *SCORE_COLUMNS)


def queue_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Every finding of two review queues, with its place and score in each and what became of it."""
    keys = ["entity_type", "entity_id", "candidate_action"]

    def side(queue: DataFrame, name: str) -> DataFrame:
        return queue.select(*keys, F.col("queue_position").alias(f"position_{name}"), F.col("opportunity_score").alias(f"score_{name}"))

    change = (
        F.when(F.col("position_before").isNull(), "new")
        .when(F.col("position_now").isNull(), "gone")
        .when(F.col("score_now") > F.col("score_before"), "up")
        .when(F.col("score_now") < F.col("score_before"), "down")
        .otherwise("same")
    )
    return side(before, "before").join(side(now, "now"), keys, "full").withColumn("change", change)


def scoring_summary(scores: DataFrame, queue: DataFrame) -> DataFrame:
    """Headline counts and score statistics, one (metric, value) row each."""
    s = scores.agg(
        F.count(F.lit(1)).cast("double").alias("total_scored_opportunities"),
        F.count_if(F.col("priority") == "high").cast("double").alias("high_priority_opportunities"),
        F.count_if(F.col("priority") == "medium").cast("double").alias("medium_priority_opportunities"),
        F.count_if(F.col("priority") == "low").cast("double").alias("low_priority_opportunities"),
        F.max("opportunity_score").cast("double").alias("max_opportunity_score"),
        F.avg("opportunity_score").cast("double").alias("mean_opportunity_score"),
    )
    q = queue.agg(F.count(F.lit(1)).cast("double").alias("queued_opportunities"))
    names = [
        "total_scored_opportunities",
        "queued_opportunities",
        "high_priority_opportunities",
        "medium_priority_opportunities",
        "low_priority_opportunities",
        "max_opportunity_score",
        "mean_opportunity_score",
    ]
    return s.crossJoin(q).unpivot([], names, "metric", "value")


# ---------------------------------------------------------------------------
# DuckDB statements for the score tables, built on the diagnostic CTEs.


def _ratio_sql(a: str, b: str) -> str:
    return f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL OR ({b}) = 0 THEN 0.0 ELSE least(greatest(({a})::DOUBLE / ({b}), 0.0), 1.0) END)"


def _finish_sql(raw: str) -> str:
    return f"round_even(least(greatest({raw}, 0.0), 100.0) * 100.0, 0) / 100.0"


_REASON_SQL = "(CASE WHEN coalesce({flag}, false) THEN 'diagnostic flag raised' ELSE 'no flag, supporting signals only' END)"

SCORE_CTES = f"""
far_raw AS (
    SELECT 'sku' AS entity_type, d.sku_id AS entity_id, 'review_high_demand_far_sku' AS candidate_action,
           {_finish_sql("100.0 * (0.35::DOUBLE * " + _ratio_sql("d.total_demand", "t.high_demand_threshold")
                        + " + 0.25::DOUBLE * " + _ratio_sql("d.avg_distance_to_dispatch", "t.long_distance_threshold")
                        + " + 0.15::DOUBLE * " + _ratio_sql("d.avg_priority_level", "4.0::DOUBLE")
                        + " + 0.25::DOUBLE * d.high_demand_poor_placement_flag::INT::DOUBLE)")} AS opportunity_score,
           d.high_demand_poor_placement_flag AS flag,
           'High-demand SKU stored far or low: ' || {_REASON_SQL.format(flag="d.high_demand_poor_placement_flag")}
               AS reason
    FROM sku_diagnostics d, thresholds t),
slow_raw AS (
    SELECT 'sku' AS entity_type, sku_id AS entity_id, 'review_slow_mover_in_premium_zone' AS candidate_action,
           {_finish_sql("100.0 * (0.30::DOUBLE * ((is_low_demand_or_rotation::INT + low_demand_premium_zone_flag::INT)::DOUBLE / 2.0)"
                        + " + 0.25::DOUBLE * (1.0 - " + _ratio_sql("min_priority_level", "4.0::DOUBLE") + ")"
                        + " + 0.25::DOUBLE * (least(diagnostic_count, 2)::DOUBLE / 2.0))")} AS opportunity_score,
           low_demand_premium_zone_flag AS flag,
           'Slow mover in a premium zone: ' || {_REASON_SQL.format(flag="low_demand_premium_zone_flag")} AS reason
    FROM sku_diagnostics),
zone_raw AS (
    SELECT 'zone' AS entity_type, zone_id AS entity_id, 'review_zone_capacity_pressure' AS candidate_action,
           {_finish_sql("100.0 * (0.40::DOUBLE * overutilized_zone_flag::INT::DOUBLE"
                        + " + 0.25::DOUBLE * " + _ratio_sql("avg_utilization_pct", "100.0::DOUBLE")
                        + " + 0.25::DOUBLE * (least(overutilized_zone_flag::INT + premium_zone_slow_mover_flag::INT, 2)::DOUBLE / 2.0))")}
               AS opportunity_score,
           overutilized_zone_flag OR premium_zone_slow_mover_flag AS flag,
           'Zone capacity pressure: '
               || {_REASON_SQL.format(flag="(overutilized_zone_flag OR premium_zone_slow_mover_flag)")} AS reason
    FROM zone_diagnostics),
all_scores AS (
    SELECT *, 0 AS action_idx FROM far_raw UNION ALL SELECT *, 1 FROM slow_raw UNION ALL SELECT *, 2 FROM zone_raw),
scores AS (
    SELECT row_number() OVER (ORDER BY opportunity_score DESC, action_idx, entity_id)::BIGINT AS rank,
           entity_type, entity_id, candidate_action, opportunity_score,
           CASE WHEN opportunity_score >= 70 THEN 'high' WHEN opportunity_score >= 40 THEN 'medium' ELSE 'low' END
               AS priority, reason
    FROM all_scores),
queue AS (
    SELECT row_number() OVER (ORDER BY opportunity_score DESC, entity_type, entity_id, candidate_action)::BIGINT
               AS queue_position, entity_type, entity_id, candidate_action, opportunity_score, priority, reason
    FROM scores WHERE opportunity_score >= 1)"""


def _with_scores(select: str) -> str:
    from slotwise.operators.diagnostics import DIAGNOSTIC_CTES
    from slotwise.operators.features import FEATURE_CTES

    return f"WITH {FEATURE_CTES},{DIAGNOSTIC_CTES},{SCORE_CTES} {select}"


def _score_select(table: str) -> str:
    return f"""SELECT entity_type, entity_id, candidate_action, opportunity_score,
       CASE WHEN opportunity_score >= 70 THEN 'high' WHEN opportunity_score >= 40 THEN 'medium' ELSE 'low' END
           AS priority, reason
       FROM {table}"""


FAR_FAST_MOVER_SCORES_SQL = _with_scores(_score_select("far_raw"))
SLOW_MOVER_SCORES_SQL = _with_scores(_score_select("slow_raw"))
ZONE_PRESSURE_SCORES_SQL = _with_scores(_score_select("zone_raw"))
OPPORTUNITY_SCORES_SQL = _with_scores("SELECT * FROM scores")
PRIORITY_QUEUE_SQL = _with_scores("SELECT * FROM queue")
SCORING_SUMMARY_SQL = _with_scores(
    """SELECT 'total_scored_opportunities' AS metric, (SELECT count(*) FROM scores)::DOUBLE AS value
       UNION ALL SELECT 'queued_opportunities', (SELECT count(*) FROM queue)::DOUBLE
       UNION ALL SELECT 'high_priority_opportunities', (SELECT count(*) FROM scores WHERE priority = 'high')::DOUBLE
       UNION ALL SELECT 'medium_priority_opportunities',
                        (SELECT count(*) FROM scores WHERE priority = 'medium')::DOUBLE
       UNION ALL SELECT 'low_priority_opportunities', (SELECT count(*) FROM scores WHERE priority = 'low')::DOUBLE
       UNION ALL SELECT 'max_opportunity_score', (SELECT max(opportunity_score) FROM scores)
       UNION ALL SELECT 'mean_opportunity_score', (SELECT avg(opportunity_score) FROM scores)"""
)

# The queue as it is now beside that from the order lines loaded before June 2026.
QUEUE_CHANGES_SQL = f"""
WITH earlier AS (
    WITH order_lines AS (SELECT * FROM order_lines WHERE loaded_at < TIMESTAMP '2026-06-01') SELECT * FROM ({PRIORITY_QUEUE_SQL})),
current_queue AS (SELECT * FROM ({PRIORITY_QUEUE_SQL}))
SELECT entity_type, entity_id, candidate_action, b.queue_position AS position_before, b.opportunity_score AS score_before,
       n.queue_position AS position_now, n.opportunity_score AS score_now,
       CASE WHEN b.queue_position IS NULL THEN 'new' WHEN n.queue_position IS NULL THEN 'gone'
            WHEN n.opportunity_score > b.opportunity_score THEN 'up' WHEN n.opportunity_score < b.opportunity_score THEN 'down'
            ELSE 'same' END AS change
FROM earlier b FULL JOIN current_queue n USING (entity_type, entity_id, candidate_action)
"""
