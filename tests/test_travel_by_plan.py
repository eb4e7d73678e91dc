"""Comparing plans that all move the same busy SKU."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slotwise.operators import impact as im
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("unplanned", ["drop", "stay"])
def test_each_plan_is_totalled_as_if_it_were_alone(spark, unplanned):
    # Made-up orders: S0 and S1 are on most lines, and some orders hold them several times.
    lines = spark.sql(
        "SELECT concat('O', id % 97) order_id, CASE WHEN id % 3 = 0 THEN 'S0' WHEN id % 7 = 0 THEN 'S1' ELSE concat('S', id % 211) END sku_id FROM range(600)"
    )
    primary = spark.sql("SELECT concat('S', id) sku_id, double(7.1 * (id % 9)) distance_to_dispatch FROM range(200)")
    targets = spark.sql(
        """SELECT concat('P', p.id) plan_id, concat('S', s.id) sku_id,
        CASE WHEN s.id % 10 != 9 THEN double(5.3 * ((p.id + s.id) % 4)) END distance_to_dispatch
        FROM range(6) p, range(60) s WHERE s.id = 0 AND p.id != 5 OR s.id % 6 = p.id"""
    )
    plans = spark.sql("SELECT concat('P', id) plan_id FROM range(7)")
    got = im.travel_by_plan(lines, primary, targets, plans, unplanned)
    columns = [c for c in got.columns if c not in ("plan_id", "planned_skus")]
    for plan in range(7):
        lookup = im.sku_distance_lookup(primary, targets.filter(F.col("plan_id") == f"P{plan}"), unplanned)
        alone = im.travel_summary(im.order_travel(lines, lookup)).select(columns)
        assert_same_rows(got.filter(F.col("plan_id") == f"P{plan}").select(columns), alone.toPandas())


def test_more_order_lines_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("slotwise.functions.skew.ROWS_A_TASK", 50)
    lines = spark.sql("SELECT concat('O', id % 97) order_id, concat('S', id % 7) sku_id FROM range(600)")
    lookup = spark.sql("SELECT concat('S', id) sku_id, 1.0D current_m, 2.0D planned_m, true placed FROM range(5)")
    assert im.order_travel(lines, lookup).rdd.getNumPartitions() == 12


def test_comparing_plans_spreads_orders_over_more_tasks_for_more_lines(spark, monkeypatch):
    monkeypatch.setattr("slotwise.functions.skew.ROWS_A_TASK", 50)
    written = {}

    def stored(df, name):
        written[name] = df.rdd.getNumPartitions()
        return df

    monkeypatch.setattr(im, "stored", stored)
    lines = spark.sql("SELECT concat('O', id % 97) order_id, concat('S', id % 7) sku_id FROM range(600)")
    zones = spark.sql("SELECT 'P' plan_id, concat('S', id) sku_id, double(id) distance_to_dispatch FROM range(5)")
    im.travel_by_plan(lines, zones, zones, zones.select("plan_id").distinct(), "stay")
    assert written["order-distances"] == 12


def test_more_order_headers_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr("slotwise.functions.skew.ROWS_A_TASK", 50)
    orders = spark.sql("SELECT concat('O', id) order_id, current_date() order_date, 'online' channel, now() received_at FROM range(600)")
    travel = spark.createDataFrame([("O1", 2.0)], "order_id string, time_saved_s double")
    assert im.travel_with_headers(F.broadcast(travel), orders).rdd.getNumPartitions() == 12
