"""Approximate queries hold their stated error bounds against the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from slotwise.operators.features import order_sketch
from slotwise.plans import queries as q


def test_distinct_orders_within_bounds(spark, sf01):
    approx = q.approx_distinct_orders_per_sku(spark, sf01)
    exact = q.sku_demand(spark, sf01)
    rows = approx.join(exact, "sku_id").select(
        "approx_order_count", "order_count", approx["total_demand"].alias("a"), exact["total_demand"].alias("e")
    ).collect()
    assert rows and all(r["a"] == r["e"] for r in rows)
    err = [abs(r["approx_order_count"] - r["order_count"]) / max(r["order_count"], 1) for r in rows]
    assert sum(e <= 0.05 for e in err) >= 0.95 * len(err)
    assert all(e <= 0.15 for r, e in zip(rows, err) if r["order_count"] > 1000)


def test_sketch_of_few_orders_is_small(spark):
    lines = spark.sql("SELECT concat('O', id % 3) order_id FROM range(9) UNION ALL SELECT '' UNION ALL SELECT NULL")
    size, count = lines.agg(order_sketch(0.01).alias("s")).selectExpr("length(s)", "hll_sketch_estimate(s)").first()
    assert count == 4 and size < 100


def _rank_ok(values: list[float], value: float, q_: float) -> bool:
    values = sorted(values)
    n = len(values)
    exact_rank = q_ * (n - 1)
    lo = bisect.bisect_left(values, value)
    hi = bisect.bisect_right(values, value) - 1
    return value in values and (lo - 0.001 * n - 1 <= exact_rank <= hi + 0.001 * n + 1)


def test_approx_thresholds_are_input_values_near_the_exact_rank(spark, sf01):
    from slotwise.plans.stages import SlottingPlan

    plan = SlottingPlan.from_path(spark, sf01)
    approx = q.approx_diagnostic_thresholds(spark, sf01).first()
    placed = plan.placed_features.select("total_demand", "avg_distance_to_dispatch").collect()
    demand = [float(r["total_demand"]) for r in placed]
    dist = [r["avg_distance_to_dispatch"] for r in placed if r["avg_distance_to_dispatch"] is not None]
    assert _rank_ok(demand, approx["high_demand_threshold"], 0.8)
    assert _rank_ok(demand, approx["low_demand_threshold"], 0.2)
    assert _rank_ok(dist, approx["long_distance_threshold"], 0.75)
    assert plan.placed_features.filter(F.col("avg_distance_to_dispatch").isNotNull()).count() == len(dist)
