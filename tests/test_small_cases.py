"""Exact values on small hand-built tables, including odd rows."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from slotwise.config import AssignmentConfig, ImpactConfig
from slotwise.functions.stats import gini_by_group
from slotwise.operators import assignment as asg
from slotwise.operators import impact as im
from slotwise.operators import quality as qa
from slotwise.operators import scoring as sc

SKU_DIAG = (
    "sku_id string, total_demand bigint, avg_distance_to_dispatch double, avg_priority_level double, "
    "min_priority_level bigint, is_low_demand_or_rotation boolean, high_demand_poor_placement_flag boolean, "
    "low_demand_premium_zone_flag boolean, diagnostic_count bigint"
)


def _scores(df):
    return {r["entity_id"]: r["opportunity_score"] for r in df.collect()}


def test_sku_scores(spark):
    diag = spark.createDataFrame(
        [("pump", 30, 48.0, 3.0, 2, False, True, False, 2), ("lamp", 12, 12.0, 2.0, 3, True, False, False, 1)], SKU_DIAG
    )
    thresholds = spark.createDataFrame([(60.0, 4.0, 96.0)], "high_demand_threshold double, low_demand_threshold double, long_distance_threshold double")
    # pump: 100 (0.35 x 30/60 + 0.25 x 48/96 + 0.15 x 3/4 + 0.25); lamp: 100 (0.35 x 12/60 + 0.25 x 12/96 + 0.15 x 2/4)
    assert _scores(sc.far_fast_mover_scores(diag, thresholds)) == {"pump": 66.25, "lamp": 17.62}
    # pump: 100 (0.25 x (1 - 2/4) + 0.25 x 2/2); lamp: 100 (0.30 x 1/2 + 0.25 x (1 - 3/4) + 0.25 x 1/2)
    assert _scores(sc.slow_mover_scores(diag)) == {"pump": 37.5, "lamp": 33.75}


def test_zone_scores_round_half_even(spark):
    zones = spark.createDataFrame(
        [("Z-A", 90.0, True, True), ("Z-B", 7.5, False, False), ("Z-C", None, None, None)],
        "zone_id string, avg_utilization_pct double, overutilized_zone_flag boolean, premium_zone_slow_mover_flag boolean",
    )
    got = sc.zone_pressure_scores(zones).collect()
    scores = {r["entity_id"]: (r["opportunity_score"], r["priority"]) for r in got}
    assert scores == {"Z-A": (87.5, "high"), "Z-B": (1.88, "low"), "Z-C": (0.0, "low")}


def test_opportunity_rank_breaks_ties_by_action_then_id(spark):
    rows = [
        ("sku", "S2", "review_slow_mover_in_premium_zone", 50.0, "medium", "r"),
        ("sku", "S1", "review_slow_mover_in_premium_zone", 50.0, "medium", "r"),
        ("sku", "S3", "review_high_demand_far_sku", 50.0, "medium", "r"),
        ("zone", "Z-1", "review_zone_capacity_pressure", 50.0, "medium", "r"),
        ("sku", "S9", "review_high_demand_far_sku", 99.0, "high", "r"),
        ("sku", "S0", "review_high_demand_far_sku", 0.5, "low", "r"),
    ]
    schema = "entity_type string, entity_id string, candidate_action string, opportunity_score double, priority string, reason string"
    df = spark.createDataFrame(rows, schema).repartition(4)
    empty = spark.createDataFrame([], schema)
    ranked = sc.opportunity_scores(df, empty).orderBy("rank").collect()
    assert [r["entity_id"] for r in ranked] == ["S9", "S3", "S1", "S2", "Z-1", "S0"]
    assert [r["rank"] for r in ranked] == [1, 2, 3, 4, 5, 6]
    queue = sc.priority_queue(sc.opportunity_scores(df, empty)).orderBy("queue_position").collect()
    assert [r["entity_id"] for r in queue] == ["S9", "S1", "S2", "S3", "Z-1"]


def test_assignment_costs_and_solvers(spark):
    cfg = AssignmentConfig(max_slots_per_zone=4)
    zones = spark.createDataFrame(
        [("near", 2, 5.0), ("far", 3, 45.0)], "zone_id string, priority_level bigint, distance_to_dispatch double"
    )
    zone_diag = spark.createDataFrame([("near", 75.0), ("far", 0.0)], "zone_id string, avg_utilization_pct double")
    slots = asg.zone_slots(zones, zone_diag, cfg)
    assert sorted(r["target_zone_slot"] for r in slots.collect()) == ["far-1", "far-2", "far-3", "far-4", "near-1"]
    context = spark.createDataFrame(
        [("belt", "B", 40.0, 100.0, 60.0), ("pump", "A", 80.0, 100.0, 60.0)],
        "sku_id string, rotation_class string, demand double, opportunity_score double, scenario_score double",
    )
    costs = asg.assignment_cost_matrix(context, slots, zones, cfg)
    by_pair = {(r["sku_id"], r["target_zone_id"]): r["assignment_cost"] for r in costs.collect()}
    # Demand is 1/2 and 1 of the highest; the near zone adds 0.20 x 0.75 for its pressure.
    assert by_pair == {("belt", "near"): 0.225, ("belt", "far"): 0.175, ("pump", "near"): 0.15, ("pump", "far"): 0.35}
    greedy = {r["sku_id"]: r["target_zone_slot"] for r in asg.assign_greedy(costs).collect()}
    assert greedy == {"pump": "near-1", "belt": "far-1"}
    assert abs(sum(r["assignment_cost"] for r in asg.assign_optimal(costs).collect()) - 0.325) < 1e-9


def test_optimal_assignment_with_thousands_of_zones(spark):
    # Three SKUs, 8,000 slots; all want slot 0, which only the first gains much from.
    slots = spark.range(8000).select(F.concat(F.lit("Z-"), "id").alias("target_zone_id"), "id")
    cost = F.when(F.col("id") == 0, 0.0).otherwise(F.col("gap") + F.col("id") / 1e6)
    skus = spark.createDataFrame([("a", 0.9), ("b", 0.5), ("c", 0.1)], "sku_id string, gap double")
    costs = skus.crossJoin(slots).select(
        "sku_id", "target_zone_id", F.concat("target_zone_id", F.lit("-1")).alias("target_zone_slot"), cost.alias("assignment_cost")
    )
    got = {r["sku_id"]: r for r in asg.assign_optimal(costs).collect()}
    assert got["a"]["target_zone_id"] == "Z-0"
    assert abs(sum(r["assignment_cost"] for r in got.values()) - 0.600003) < 1e-9


def test_assignment_fails_without_enough_slots(spark):
    costs = spark.createDataFrame(
        [("A", "Z-1", "Z-1-1", 0.1), ("B", "Z-1", "Z-1-1", 0.2)],
        "sku_id string, target_zone_id string, target_zone_slot string, assignment_cost double",
    )
    with pytest.raises(asg.AssignmentError):
        asg.assign_greedy(costs)


def _sequential_greedy(rows):
    used_s, used_t, out = set(), set(), []
    for cost, sku, zone, slot_no, slot in sorted(rows):
        if sku in used_s or slot in used_t:
            continue
        used_s.add(sku)
        used_t.add(slot)
        out.append((sku, slot))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_greedy_equals_sequential_rule_with_ties(spark, seed):
    rnd = random.Random(seed)
    skus = [f"S{i:02d}" for i in range(rnd.randint(5, 9))]
    caps = {f"Z-{z}": rnd.randint(1, 3) for z in range(1, rnd.randint(3, 6))}
    while sum(caps.values()) < len(skus):
        caps[rnd.choice(list(caps))] += 1
    rows = []
    for s in skus:
        for z, k in caps.items():
            cost = rnd.choice([0.1, 0.2, 0.3, 0.25])  # few values: many ties
            for n in range(1, k + 1):
                rows.append((cost, s, z, n, f"{z}-{n}"))
    costs = spark.createDataFrame(
        [(s, z, t, c) for c, s, z, n, t in rows],
        "sku_id string, target_zone_id string, target_zone_slot string, assignment_cost double",
    )
    got = asg.assign_greedy(costs).orderBy("assignment_rank").collect()
    assert [(r["sku_id"], r["target_zone_slot"]) for r in got] == _sequential_greedy(rows)


def test_greedy_settles_many_zones_in_one_round(spark):
    # SKU i is cheapest in zone i, dearer SKUs further on: no two compete, though a single zone comes first overall.
    rows = [("all", f"S{i:02}", f"Z{j:02}", float(i + 100 * (i != j)), 1) for i in range(20) for j in range(20)]
    pairs = spark.createDataFrame(rows, "_problem string, sku_id string, _group string, cost double, _left long")
    accepted, rounds = asg.greedy_rounds(pairs)
    assert rounds == 1
    assert sorted((r["sku_id"][1:], r["_group"][1:]) for r in accepted.collect()) == [(f"{i:02}", f"{i:02}") for i in range(20)]


def test_greedy_takes_slots_by_number_where_their_costs_differ(spark):
    rows = [(0.2 if n in (2, 10) else 0.5, s, "Z-1", n, f"Z-1-{n}") for s in ("S1", "S2", "S3") for n in range(1, 12)]
    costs = spark.createDataFrame(
        [(s, z, t, c) for c, s, z, n, t in rows],
        "sku_id string, target_zone_id string, target_zone_slot string, assignment_cost double",
    )
    got = asg.assign_greedy(costs).orderBy("assignment_rank").collect()
    assert [(r["sku_id"], r["target_zone_slot"]) for r in got] == [("S1", "Z-1-2"), ("S2", "Z-1-10"), ("S3", "Z-1-1")]


def test_hungarian_equals_brute_force():
    rnd = np.random.default_rng(7)
    for _ in range(300):
        n = int(rnd.integers(1, 5))
        m = int(rnd.integers(n, 7))
        cost = np.round(rnd.random((n, m)), 2)
        cols = asg.hungarian(cost)
        assert len(set(cols)) == n
        best = min(sum(cost[i, p[i]] for i in range(n)) for p in itertools.permutations(range(m), n))
        assert abs(sum(cost[i, cols[i]] for i in range(n)) - best) < 1e-9


def _travel_fixture(spark):
    zones = spark.createDataFrame([("dock", 8.0), ("hall", 20.0), ("yard", 65.0)], "zone_id string, distance_to_dispatch double")
    locations = spark.createDataFrame(
        [("d1", "dock"), ("h1", "hall"), ("h2", "hall"), ("y1", "yard")], "location_id string, zone_id string"
    ).select(
        "location_id", "zone_id", *[F.lit(None).cast(t).alias(c) for c, t in [("aisle", "string"), ("rack", "string"), ("level", "string"), ("max_volume_capacity", "double"), ("max_weight_capacity", "double")]]
    )
    inventory = spark.createDataFrame(
        [("lamp", "d1", 7), ("pump", "h1", 3), ("pump", "h2", 9), ("belt", "y1", 2)],
        "sku_id string, location_id string, units_on_hand bigint",
    )
    lines = spark.createDataFrame(
        [("o1", "pump"), ("o1", "lamp"), ("o2", "belt"), ("o3", "pump"), ("o4", "lamp"), ("o4", "belt"), ("o5", "pump")],
        "order_id string, sku_id string",
    )
    return zones, locations, inventory, lines


def _plan(spark, moves, zones):
    proposals = spark.createDataFrame(
        [("P", i + 1, s, z) for i, (s, z) in enumerate(moves)],
        "plan_id string, assignment_rank bigint, sku_id string, target_zone_id string",
    )
    return im.sku_target_zone(proposals, zones)


@pytest.mark.parametrize(
    "mode,after,saved,picks_after,gini_after",
    [
        # The plan moves the belts to the dock. Other SKUs stay, or count as no travel at all.
        ("stay", [28, 8, 20, 16, 20], 114, {"dock": 4, "hall": 3, "yard": 0}, 0.381),
        ("drop", [0, 8, 0, 8, 0], 190, {"dock": 2, "hall": 0, "yard": 0}, 0.6667),
    ],
)
def test_travel_and_workload(spark, mode, after, saved, picks_after, gini_after):
    zones, locations, inventory, lines = _travel_fixture(spark)
    primary = im.sku_primary_zone(inventory, locations, zones)
    targets = _plan(spark, [("belt", "dock")], zones)
    travel = im.order_travel(lines, im.sku_distance_lookup(primary, targets, mode)).orderBy("order_id").collect()
    assert [r["distance_current_m"] for r in travel] == [28, 65, 20, 73, 20]
    assert [r["distance_optimized_m"] for r in travel] == after
    assert sum(r["distance_saved_m"] for r in travel) == saved
    assert abs(sum(r["time_saved_s"] for r in travel) - saved * 1.3) < 1e-9
    picks = im.sku_picks(lines.withColumn("quantity", F.lit(1)))
    workload = im.zone_workload(picks, primary, targets, mode)
    got = {r["zone_id"]: (r["picks_current"], r["picks_optimized"]) for r in workload.collect()}
    assert {z: p[0] for z, p in got.items()} == {"dock": 2, "hall": 3, "yard": 2}
    assert {z: p[1] for z, p in got.items()} == picks_after
    balance = im.workload_balance(workload).first()
    assert balance["gini_current"] == 0.0952
    assert balance["gini_optimized"] == gini_after


@pytest.mark.parametrize(
    "values,expected", [([10, 10, 10], 0.0), ([50], 0.0), ([], 0.0), ([0, 0, 0], 0.0), ([100, 0, 0], 2 / 3)]
)
def test_gini(spark, values, expected):
    df = spark.createDataFrame([("g", float(v)) for v in values], "g string, x double")
    got = gini_by_group(df, ["g"], "x", "gini").collect()
    value = got[0]["gini"] if got else 0.0
    assert abs(value - expected) < 1e-12


@pytest.mark.parametrize(
    "saved,orders,current,opt",
    [(5000.0, 1000, 768.0, {"optimistic": (950.1, 23.71), "balanced": (936.6, 21.95), "conservative": (927.2, 20.72)})],
)
def test_throughput(spark, saved, orders, current, opt):
    travel = spark.createDataFrame(
        [("all", saved / orders)] * orders, "k string, time_saved_s double"
    )
    rows = {r["scenario"]: r for r in im.throughput(travel, ["k"], ImpactConfig()).collect()}
    for name, (rate, gain) in opt.items():
        assert rows[name]["orders_per_shift_current"] == current
        assert rows[name]["orders_per_shift_optimized"] == rate
        assert rows[name]["gain_pct"] == gain
    assert [n for n, r in rows.items() if r["recommended"]] == ["balanced"]


def _clean_tables(spark):
    return {
        "skus": spark.createDataFrame(
            [("S1", "c", None, 1.0, 1.0, "A", 1.0), ("S2", "c", "x", 2.0, 2.0, "B", 0.0), ("S3", "d", "y", 3.0, 3.0, "D", 5.0)],
            "sku_id string, category string, subcategory string, unit_volume double, unit_weight double, rotation_class string, avg_daily_demand double",
        ),
        "zones": spark.createDataFrame(
            [("Z1", "picking", 1, 10.0, 100.0, 100.0), ("Z2", "bulk", 2, 20.0, 100.0, 100.0)],
            "zone_id string, zone_type string, priority_level bigint, distance_to_dispatch double, max_volume_capacity double, max_weight_capacity double",
        ),
        "locations": spark.createDataFrame(
            [("L1", "Z1", "A1", None, None, 10.0, 10.0), ("L2", "Z1", "A1", "R1", "1", 10.0, 10.0), ("L3", "Z2", "A2", "R2", "2", 10.0, 10.0)],
            "location_id string, zone_id string, aisle string, rack string, level string, max_volume_capacity double, max_weight_capacity double",
        ),
        "inventory": spark.createDataFrame(
            [("S1", "L1", 1, 1.0, 1.0), ("S2", "L2", 2, 4.0, 4.0), ("S3", "L3", 0, 0.0, 0.0)],
            "sku_id string, location_id string, units_on_hand bigint, occupied_volume double, occupied_weight double",
        ),
        "orders": spark.createDataFrame(
            [("O1", "2026-01-01", "online"), ("O2", "2026-01-02", None)], "order_id string, order_date string, channel string"
        ).withColumn("order_date", F.to_date("order_date")),
        "order_lines": spark.createDataFrame(
            [("O1", "S1", 1), ("O1", "S2", 2), ("O2", "S1", 3)], "order_id string, sku_id string, quantity bigint"
        ),
    }


def _failing_rules(spark, tables):
    rows = qa.warehouse_violations(spark, tables).filter("violations > 0").collect()
    return {(r["entity"], r["rule"], r["column_name"]) for r in rows}


def test_clean_tables_pass(spark):
    assert _failing_rules(spark, _clean_tables(spark)) == set()


# Each damage is made up for the test: one broken cell or column.
DAMAGES = [
    ("skus", "sku_id = CASE WHEN sku_id = 'S1' THEN NULL ELSE sku_id END", ("skus", "not_null", "sku_id")),
    ("skus", "sku_id = CASE WHEN sku_id = 'S2' THEN 'S1' ELSE sku_id END", ("skus", "unique", "sku_id")),
    ("skus", "unit_volume = CASE WHEN sku_id = 'S1' THEN 0.0 ELSE unit_volume END", ("skus", "gt_zero", "unit_volume")),
    ("skus", "unit_weight = CASE WHEN sku_id = 'S1' THEN -1.0 ELSE unit_weight END", ("skus", "gt_zero", "unit_weight")),
    ("skus", "rotation_class = CASE WHEN sku_id = 'S1' THEN 'E' ELSE rotation_class END", ("skus", "rotation_domain", "rotation_class")),
    ("skus", "rotation_class = CASE WHEN sku_id = 'S1' THEN ' a' ELSE rotation_class END", ("skus", "rotation_domain", "rotation_class")),
    ("zones", "max_volume_capacity = CASE WHEN zone_id = 'Z1' THEN 0.0 ELSE max_volume_capacity END", ("zones", "gt_zero", "max_volume_capacity")),
    ("zones", "zone_id = CASE WHEN zone_id = 'Z2' THEN NULL ELSE zone_id END", ("zones", "not_null", "zone_id")),
    ("locations", "zone_id = CASE WHEN location_id = 'L3' THEN 'Z9' ELSE zone_id END", ("locations", "foreign_key", "zone_id")),
    ("inventory", "units_on_hand = CASE WHEN sku_id = 'S1' THEN -5 ELSE units_on_hand END", ("inventory", "ge_zero", "units_on_hand")),
    ("orders", "order_id = CASE WHEN order_id = 'O2' THEN NULL ELSE order_id END", ("orders", "not_null", "order_id")),
    ("order_lines", "order_id = CASE WHEN quantity = 3 THEN 'O9' ELSE order_id END", ("order_lines", "foreign_key", "order_id")),
    ("order_lines", "quantity = CASE WHEN quantity = 3 THEN 0 ELSE quantity END", ("order_lines", "gt_zero", "quantity")),
]


@pytest.mark.parametrize("entity,change,rule", DAMAGES, ids=[d[2][1] + ":" + d[2][2] for d in DAMAGES])
def test_each_damage_is_caught(spark, entity, change, rule):
    tables = _clean_tables(spark)
    column, expr = change.split(" = ", 1)
    tables[entity] = tables[entity].withColumn(column, F.expr(expr))
    assert rule in _failing_rules(spark, tables)


def test_missing_column_and_table_are_reported(spark):
    tables = _clean_tables(spark)
    tables["skus"] = tables["skus"].drop("category")
    tables["orders"] = None
    failing = _failing_rules(spark, tables)
    assert ("skus", "required_column", "category") in failing
    assert ("orders", "table_present", None) in failing


def test_upload_audit_rules(spark):
    # Made-up upload rows covering each rule.
    uploads = spark.createDataFrame(
        [
            ("B1", 1, "S1", "L1", "12.0", "1e3", "-3", None),
            ("B1", 2, " s1 ", "L1", "7.5", "12,5", "NaN", "counted twice"),
            ("B1", 3, None, "L1", "n/a", "", None, None),
            ("B2", 1, "S2", "L2", "-3", "1.5", "2", None),
        ],
        "batch_id string, line_no bigint, sku_id string, location_id string, units_on_hand string, "
        "occupied_volume string, occupied_weight string, remarks string",
    )
    skus = _clean_tables(spark)["skus"]
    got = {(r["batch_id"], r["rule"]): (r["violations"], r["batch_passed"]) for r in qa.stock_upload_audit(uploads, skus).collect()}
    assert got[("B1", "missing_value")] == (2, False)
    assert got[("B1", "non_numeric")] == (4, False)
    assert got[("B1", "fractional_integer")] == (1, False)
    assert got[("B1", "unknown_sku")] == (1, False)
    assert got[("B1", "extra_column")] == (1, False)
    assert all(v == 0 for (b, r), (v, _) in got.items() if b == "B2")
    assert got[("B2", "missing_value")][1] is True


def test_throughput_travel_baseline(spark):
    travel = spark.createDataFrame(
        [("all", 100.0, 2, 65.0), ("all", 100.0, 2, 65.0)],
        "k string, distance_current_m double, line_count bigint, time_saved_s double",
    )
    rows = {r["scenario"]: r for r in im.throughput(travel, ["k"], ImpactConfig(), baseline="travel").collect()}
    per_order = 100.0 * 1.3 + 2 * 5.0
    current = 28800 * 0.8 / per_order
    r = 1.08 * 130.0 / (2 * per_order)
    after = current / (1 - r)
    assert rows["balanced"]["orders_per_shift_current"] == round(current, 1)
    assert rows["balanced"]["orders_per_shift_optimized"] == round(after, 1)
    assert abs(rows["balanced"]["gain_pct"] - round((after - current) / current * 100, 2)) < 1e-9


def test_greedy_per_problem_equals_sequential_rule_per_problem(spark):
    rnd = random.Random(11)
    rows, per_problem = [], {}
    for problem in ("lens-a", "lens-b", "lens-c"):
        skus = [f"S{i}" for i in range(rnd.randint(3, 6))]
        caps = {f"Z-{z}": rnd.randint(1, 2) for z in range(1, 5)}
        while sum(caps.values()) < len(skus):
            caps["Z-1"] += 1
        mine = []
        for s in skus:
            for z, k in caps.items():
                cost = rnd.choice([0.1, 0.2, 0.3])
                for n in range(1, k + 1):
                    mine.append((cost, s, z, n, f"{z}-{n}"))
                    rows.append((problem, s, z, f"{z}-{n}", cost))
        per_problem[problem] = _sequential_greedy(mine)
    costs = spark.createDataFrame(
        rows, "scenario string, sku_id string, target_zone_id string, target_zone_slot string, assignment_cost double"
    )
    got = asg.assign_greedy_grouped(costs, "scenario").collect()
    for problem, expected in per_problem.items():
        mine = sorted((r for r in got if r["scenario"] == problem), key=lambda r: r["assignment_rank"])
        assert [(r["sku_id"], r["target_zone_slot"]) for r in mine] == expected


def test_greedy_per_lens_on_sample_equals_sequential_rule(spark, sf001):
    from slotwise.plans.stages import SlottingPlan

    plan = SlottingPlan.from_path(spark, sf001)
    costs = plan.lens_cost_matrix.collect()  # bounded: lenses x candidates x slots
    got = plan.assign_greedy_per_lens.collect()
    for lens in {r["scenario"] for r in costs}:
        rows = []
        for r in costs:
            if r["scenario"] == lens:
                n = int(r["target_zone_slot"].rsplit("-", 1)[1])
                rows.append((r["assignment_cost"], r["sku_id"], r["target_zone_id"], n, r["target_zone_slot"]))
        mine = sorted((r for r in got if r["scenario"] == lens), key=lambda r: r["assignment_rank"])
        assert [(r["sku_id"], r["target_zone_slot"]) for r in mine] == _sequential_greedy(rows)


def test_throughput_counts_each_differing_header(spark):
    travel = spark.createDataFrame([("o1", 10.0), ("o2", 30.0), ("o3", 50.0)], "order_id string, time_saved_s double")
    orders = spark.createDataFrame(
        [("o1", "2026-03-01", "web", 1), ("o1", "2026-03-01", "web", 2), ("o2", "2026-03-01", "web", 1), ("o2", "2026-03-01", "web", 1)],
        "order_id string, order_date string, channel string, received_at int",
    )
    # o1 has two headers that differ in their arrival, o2 one that was sent twice, o3 none.
    joined = im.travel_with_headers(travel, orders)
    assert sorted(r["order_id"] for r in joined.collect()) == ["o1", "o1", "o2"]
    assert {r["order_count"] for r in im.throughput(joined, ["channel"]).collect()} == {3}


def test_demand_brings_lines_together_once_and_splits_a_busy_sku(spark):
    from slotwise.functions.skew import frequent_keys
    from slotwise.operators.features import sku_demand

    # Made up for the test: a busy SKU, one twice in an order, one without a quantity, and lines without order or SKU.
    rows = [(f"O{i}", "busy", 1) for i in range(500)] + [("O1", "busy", 2), ("O1", "cup", 4), ("O1", "cup", -1), ("O2", "cup", 5)]
    rows += [(None, "cup", 7), ("O3", "hat", None), (None, "pen", 3), ("O4", None, 9)]
    lines = spark.createDataFrame(rows, "order_id string, sku_id string, quantity long")
    got = sku_demand(lines)
    demand = {r["sku_id"]: (r["total_demand"], r["order_count"]) for r in got.collect()}
    assert demand == {"busy": (502, 500), "cup": (15, 2), "hat": (0, 1), "pen": (3, 0)}
    assert [r["sku_id"] for r in frequent_keys(lines, "sku_id", 0.1).collect()].count("busy") == 1
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and not re.search(r"hashpartitioning\(sku_id#\d+, order_id#", plan)
