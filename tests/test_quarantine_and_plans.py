"""Quarantine, product affinity and the space that layout plans need, on small made-up warehouses worked out by hand."""

from __future__ import annotations

import datetime
import os

import pytest

from slotwise.operators.affinity import ordered_together
from slotwise.operators.quality import warehouse_violations
from slotwise.operators.quarantine import quarantine_warehouse
from slotwise.operators.stock import plan_space_check
from slotwise.session import scratch_path
from slotwise.sources.tables import CONTRACT, read_raw_entities

ZONES = [("Z1", "picking", 1, 5.0, 100.0, 100.0), ("Z2", "bulk", 2, 50.0, 100.0, 100.0)]


def _table(spark, entity: str, rows: list[tuple]):
    return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in CONTRACT[entity]))


@pytest.mark.parametrize("few", [500_000, 0])
def test_rows_that_break_a_rule_go_with_their_children(spark, monkeypatch, few):
    monkeypatch.setattr("slotwise.operators.quarantine.ROWS_A_TASK", few)
    tables = {
        "zones": _table(spark, "zones", [*ZONES, ZONES[0], ("Z3", "bulk", 0, 1.0, 1.0, 1.0)]),
        "skus": _table(spark, "skus", [
            ("S1", "a", None, 1.0, 1.0, "A", 1.0),
            ("S2", "a", None, 1.0, 1.0, "A", 1.0),
            ("S2", "a", None, 2.0, 1.0, "A", 1.0),  # the same key with another volume: neither stays
            ("S3", "a", None, 1.0, 1.0, "a", 1.0),
            (None, "a", None, -1.0, 1.0, "B", 1.0),
        ]),
        "locations": _table(spark, "locations", [("L1", "Z1", "a", None, None, 9.0, 9.0), ("L2", "Z3", "a", None, None, 9.0, 9.0)]),
        "inventory": _table(spark, "inventory", [("S1", "L1", 1, 1.0, 1.0), ("S1", "L2", 1, 1.0, 1.0), ("S2", "L1", 1, 1.0, None)]),
        "orders": _table(spark, "orders", [("O1", None, None), ("O2", datetime.date(2026, 1, 2), None)]),
        "order_lines": _table(spark, "order_lines", [("O1", "S1", 1), ("O2", "S1", 2), ("O2", "S1", 2), ("O2", "S3", 0)]),
    }
    out = scratch_path(spark, "quarantine")
    counts = {r[0]: tuple(r)[1:] for r in quarantine_warehouse(spark, tables, out).collect()}
    assert counts == {
        "zones": (4, 1, 1, 2), "skus": (5, 0, 4, 1), "locations": (2, 0, 1, 1),
        "inventory": (3, 0, 2, 1), "orders": (2, 0, 1, 1), "order_lines": (4, 1, 2, 1),
    }
    broken = {(r.sku_id, r.unit_volume): r.broken_rules for r in spark.read.parquet(f"{out}/quarantine/skus.parquet").collect()}
    assert broken["S2", 1.0] == broken["S2", 2.0] == ["unique: sku_id"]
    assert broken["S3", 1.0] == ["rotation_domain: rotation_class"]
    assert broken[None, -1.0] == ["not_null: sku_id", "gt_zero: unit_volume"]
    lines = {(r.order_id, r.sku_id): r.broken_rules for r in spark.read.parquet(f"{out}/quarantine/order_lines.parquet").collect()}
    assert lines["O1", "S1"] == ["foreign_key: order_id"]
    assert lines["O2", "S3"] == ["gt_zero: quantity", "foreign_key: sku_id"]


def test_a_cleaned_warehouse_passes_and_stays_as_it_is(spark, odd):
    out = scratch_path(spark, "quarantine")
    first = {r.entity: r for r in quarantine_warehouse(spark, read_raw_entities(spark, odd), out).collect()}
    assert all(r.rows_read == r.copies_removed + r.rows_quarantined + r.rows_kept for r in first.values())
    assert first["order_lines"].rows_kept > 0 and first["skus"].rows_quarantined > 0
    clean = read_raw_entities(spark, os.path.join(out, "clean"))
    assert warehouse_violations(spark, clean).filter("violations > 0").count() == 0
    again = quarantine_warehouse(spark, clean, scratch_path(spark, "quarantine")).collect()
    assert {r.entity: r.rows_kept for r in again} == {e: r.rows_kept for e, r in first.items()}
    assert all(r.copies_removed == r.rows_quarantined == 0 for r in again)


def test_checked_rows_take_little_more_space_than_the_table(spark, monkeypatch):
    """Rows on their way into the clean tables are kept by column and compressed."""
    def refuse(*_, **__):
        raise AssertionError("a checkpoint takes many times the table's space")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    tables = {entity: _table(spark, entity, ZONES if entity == "zones" else []) for entity in CONTRACT}
    counts = quarantine_warehouse(spark, tables, scratch_path(spark, "quarantine")).collect()
    assert [r.rows_kept for r in counts] == [2, 0, 0, 0, 0, 0]


def test_products_ordered_together(spark):
    orders = _table(spark, "orders", [(o, None, None) for o in ("O1", "O1", "O2", "O3", "O4", None)])
    lines = [("O1", "A", 1), ("O1", "A", 5), ("O1", "B", 1), ("O2", "A", -1), ("O2", "B", None), ("O2", "C", 1), ("O3", "A", 1), ("O4", "C", 1)]
    lines += [("O9", "A", 1), ("O9", "C", 1), ("O3", None, 1)]  # an unknown order and a line without a SKU
    zones = spark.createDataFrame([("A", "Z1"), ("B", "Z2")], "sku_id string, zone_id string")
    got = [tuple(r) for r in ordered_together(_table(spark, "order_lines", lines), orders, zones).collect()]
    assert got == [("A", "B", 2, 3, 2, pytest.approx(2 * 4 / 6), "Z1", "Z2", True)]
    assert ordered_together(_table(spark, "order_lines", lines), orders, zones, min_orders=1).count() == 3


def test_a_plan_that_overfills_a_zone_is_caught(spark):
    locations = _table(spark, "locations", [("L1", "Z1", "a", None, None, 10.0, 50.0), ("L1", "Z1", "a", None, None, 10.0, 50.0), ("L2", "Z2", "a", None, None, 30.0, 50.0)])
    stock = _table(spark, "inventory", [("S1", "L1", 1, 6.0, 1.0), ("S2", "L2", 1, 4.0, 2.0), ("S2", "L9", 1, 1.0, None), ("S3", "L2", 1, 5.0, 3.0)])
    moves = [("fits", 1, "S2", "Z1", "", 0.0), ("fits", 2, "S2", "Z2", "", 0.0), ("full", 1, "S2", "Z1", "", 0.0), ("full", 2, "S3", "Z1", "", 0.0), ("none", 1, "S1", None, "", 0.0)]
    proposals = spark.createDataFrame(moves, "plan_id string, assignment_rank long, sku_id string, target_zone_id string, target_zone_slot string, assignment_cost double")
    proposals = proposals.filter("NOT (plan_id = 'fits' AND assignment_rank = 1)")
    found = {(r.plan_id, r.zone_id): r for r in plan_space_check(proposals, stock, locations, _table(spark, "zones", [*ZONES, ("Z3", "bulk", 3, 9.0, 1.0, 1.0)])).collect()}
    assert len(found) == 9
    full = found["full", "Z1"]
    assert (full.incoming_volume, full.outgoing_volume, full.volume_after, full.volume_capacity, full.fits) == (10.0, 0.0, 16.0, 10.0, False)
    assert (found["full", "Z2"].outgoing_volume, found["full", "Z2"].volume_after, found["full", "Z2"].weight_after) == (9.0, 0.0, 0.0)
    # Stock already in the target zone stays; what lay in an unknown place comes in.
    assert (found["fits", "Z2"].incoming_volume, found["fits", "Z2"].volume_after, found["fits", "Z2"].fits) == (1.0, 10.0, True)
    assert found["none", "Z1"].volume_after == 6.0 and found["full", "Z3"].fits
