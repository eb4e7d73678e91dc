"""Plan shape: stays JVM-side, prunes columns, pushes filters, and ranks do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotwise.plans import queries as q
from tests.conftest import assert_same_rows

JVM_ONLY = [
    q.sku_features,
    q.sku_diagnostics,
    q.location_diagnostics,
    q.zone_diagnostics,
    q.category_diagnostics,
    q.priority_queue,
    q.scenario_comparison,
    q.order_travel,
    q.zone_workload,
    q.travel_by_plan,
    q.warehouse_violations,
    q.stock_upload_audit,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", JVM_ONLY, ids=[f.__name__ for f in JVM_ONLY])
def test_no_python_in_plan(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_optimal_assignment_is_the_only_grouped_python(spark, sf001):
    assert "FlatMapGroupsInPandas" in _plan(q.assign_optimal(spark, sf001))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(q.sku_features(spark, sf001))
    assert "description" not in plan  # the free-text column never leaves the file
    travel = _plan(q.order_travel(spark, sf001))
    scans = [line for line in travel.splitlines() if "order_lines.parquet" in line or "FileScan parquet" in line]
    assert not any("quantity" in line and "order_lines" in line for line in scans)


def test_contract_checks_read_order_lines_three_times_at_most(spark, sf001):
    plan = _plan(q.warehouse_violations(spark, sf001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_lines" in line]
    assert 1 <= len(scans) <= 3


def test_null_filters_reach_the_scan(spark, sf001):
    plan = _plan(q.sku_demand(spark, sf001))
    assert "PushedFilters: [IsNotNull(sku_id)]" in plan


def test_top_n_per_lens_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(q.scenario_comparison(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2


def test_ranks_do_not_depend_on_partition_count(spark, sf001):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = q.opportunity_scores(spark, sf001).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = q.opportunity_scores(spark, sf001)
        assert_same_rows(many, few)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_picks_are_conserved_when_unplanned_skus_stay(spark, sf01):
    from slotwise.operators import impact as im
    from slotwise.sources.tables import read_entity, read_proposals

    zones = read_entity(spark, sf01, "zones")
    lines = read_entity(spark, sf01, "order_lines")
    primary = im.sku_primary_zone(read_entity(spark, sf01, "inventory"), read_entity(spark, sf01, "locations"), zones)
    # Moves of stocked SKUs only, so every pick has a zone before and after.
    targets = im.sku_target_zone(im.select_plan(read_proposals(spark, sf01), None), zones).join(
        primary.select("sku_id"), "sku_id", "left_semi"
    )
    workload = im.zone_workload(im.sku_picks(lines), primary, targets, "stay")
    totals = workload.agg(F.sum("picks_current").alias("c"), F.sum("picks_optimized").alias("o")).first()
    assert totals["c"] == totals["o"]


def test_hot_key_join_equals_plain_join_and_splits_the_hot_sku(spark, sf01):
    from slotwise.functions.skew import hot_key_left_join, hot_keys
    from slotwise.sources.tables import read_entity

    lines = read_entity(spark, sf01, "order_lines").select("order_id", "sku_id", "quantity")
    lookup = lines.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(F.max("quantity").alias("v"))
    hot = [r["sku_id"] for r in hot_keys(lines, "sku_id", 100).collect()]
    assert "SKU-0000000000" in hot  # the busy SKU sits on about a tenth of the lines
    got = hot_key_left_join(lines, lookup, "sku_id", F.col("order_id"), max_hot=100)
    expected = lines.join(lookup, "sku_id", "left").select("order_id", "sku_id", "quantity", "v")
    assert_same_rows(got, expected.toPandas())
    plan = _plan(got)
    assert "BroadcastHashJoin" in plan


def test_raw_score_is_worked_out_once_for_each_finding(spark):
    from slotwise.operators.scoring import sku_scores

    # The numbers are made up for the test.
    diagnostics = spark.sql(
        "SELECT 'S1' AS sku_id, id AS total_demand, 5D AS avg_distance_to_dispatch, 2D AS avg_priority_level, 1L AS min_priority_level, "
        "true AS is_low_demand_or_rotation, false AS high_demand_poor_placement_flag, true AS low_demand_premium_zone_flag, id AS diagnostic_count "
        "FROM range(3)"
    )
    thresholds = spark.range(1).select(F.lit(4.0).alias("high_demand_threshold"), F.rand(1).alias("long_distance_threshold"))
    scores = sku_scores(diagnostics, thresholds)
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    # Clipping reads a ratio twice; each further use of the formula would double that.
    assert 1 <= plan.count("/ long_distance_threshold") + plan.count("try_divide(5.0, long_distance_threshold") <= 2, plan
