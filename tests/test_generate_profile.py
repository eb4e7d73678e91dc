"""Generator determinism and consistency; table profile of present and absent tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from slotwise.operators import quality as qa
from slotwise.operators.generate import GenerationConfig, generate_warehouse
from slotwise.plans import queries as q
from slotwise.sources.tables import read_entity


def _fingerprint(df):
    cols = sorted(df.columns)
    return df.select(F.sum(F.pmod(F.xxhash64(*cols), F.lit(1_000_000_007))).alias("h"), F.count(F.lit(1)).alias("n")).first()


def test_same_seed_same_tables_whatever_the_partitioning(spark, sf001):
    zones = read_entity(spark, sf001, "zones")
    cfg = GenerationConfig(seed=7, skus=300, locations_per_zone=6, orders=400)
    a = generate_warehouse(spark, zones, cfg)
    b = generate_warehouse(spark, zones.repartition(5), cfg)
    for name in a:
        assert _fingerprint(a[name]) == _fingerprint(b[name].repartition(3)), name
    other = generate_warehouse(spark, zones, GenerationConfig(seed=8, skus=300, locations_per_zone=6, orders=400))
    assert _fingerprint(a["order_lines"]) != _fingerprint(other["order_lines"])


def test_generated_keys_are_consistent(spark, sf001):
    zones = read_entity(spark, sf001, "zones")
    t = generate_warehouse(spark, zones, GenerationConfig(skus=200, locations_per_zone=5, orders=300))
    assert t["order_lines"].join(t["skus"], "sku_id", "left_anti").count() == 0
    assert t["order_lines"].join(t["outbound_orders"], "order_id", "left_anti").count() == 0
    assert t["inventory"].join(t["locations"], "location_id", "left_anti").count() == 0
    shares = {r["rotation_class"]: r["n"] for r in t["skus"].groupBy("rotation_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert shares == {"A": 40, "B": 60, "C": 60, "D": 40}


def test_storage_layout_of_any_size(spark, sf001):
    zones = q.synthetic_storage_layout(spark, sf001, n_zones=15, locations_per_zone=3).orderBy("priority_level").collect()
    assert [z.zone_id for z in zones][:2] == ["Z-01", "Z-02"] and len(zones) == 15
    assert [z.zone_type for z in zones][2:11] == ["picking"] + ["reserve"] * 4 + ["bulk"] * 2 + ["cross_dock", "picking"]
    last = zones[-1]
    assert (last.distance_to_dispatch, last.max_volume_capacity, last.max_weight_capacity, last.location_count) == (220, 500, 200, 3)


def test_lines_follow_the_rotation_weight_of_each_sku(spark, sf001):
    cfg = GenerationConfig(skus=100, orders=4_000)
    t = generate_warehouse(spark, read_entity(spark, sf001, "zones"), cfg)
    lines = t["order_lines"].join(t["skus"], "sku_id").groupBy("rotation_class").count().collect()
    total = sum(r["count"] for r in lines)
    # 20, 30, 30 and 20 SKUs of weight 4, 3, 2 and 1.
    expected = {"A": 80 / 250, "B": 90 / 250, "C": 60 / 250, "D": 20 / 250}
    for r in lines:
        assert abs(r["count"] / total - expected[r["rotation_class"]]) < 0.02


def test_profile_reports_absent_tables(spark, sf001):
    got = {r["table_name"]: r for r in qa.table_profile(spark, sf001, ["skus", "no_such_table"]).collect()}
    assert got["skus"]["present"] and got["skus"]["row_count"] > 0 and got["skus"]["read_error"] is None
    missing = got["no_such_table"]
    assert missing["present"] is False and missing["row_count"] is None and missing["read_error"]
