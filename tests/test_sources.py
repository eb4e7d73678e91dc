"""Readers and writers: typed reads, CSV coercion and lossless round trips."""

from __future__ import annotations

import csv
import os
import shutil
import tempfile

import pytest

from slotwise.sources.delivery import import_delivery, read_csv_entity
from slotwise.sources.tables import (
    CONTRACT,
    FILE_NAMES,
    conform,
    read_entity,
    read_raw,
    read_tables,
    read_warehouse,
    write_tables,
)
from tests.conftest import assert_same_rows


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="slotwise-io-test-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def test_typed_reader_keeps_contract_columns(spark, sf001):
    skus = read_entity(spark, sf001, "skus")
    assert skus.columns == [c for c, _ in CONTRACT["skus"]]  # the free-text description is not read
    wh = read_warehouse(spark, sf001)
    assert wh.orders.columns[:3] == ["order_id", "order_date", "channel"]
    assert wh.layout_proposals is not None


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip_is_lossless(spark, odd, scratch, fmt):
    tables = {e: read_entity(spark, odd, e) for e in ("skus", "inventory", "order_lines")}
    write_tables(tables, scratch, fmt)
    back = read_tables(spark, scratch, list(tables), fmt)
    for name, df in tables.items():
        got = back[name] if fmt == "parquet" else conform(back[name], name)
        assert_same_rows(got.select(*df.columns), df.toPandas())


def test_read_tables_lists_all_missing(spark, scratch):
    with pytest.raises(FileNotFoundError) as err:
        read_tables(spark, scratch, ["a", "b"])
    assert "a" in str(err.value) and "b" in str(err.value)


def test_csv_values_that_do_not_fit_become_null(spark, scratch):
    # Made-up CSV with one unreadable number.
    path = os.path.join(scratch, "inventory.csv")
    with open(path, "w") as fh:
        fh.write("sku_id,location_id,units_on_hand,occupied_volume,occupied_weight,extra\n")
        fh.write("S1,L1,5,1.5,2.0,x\n")
        fh.write("S2,L2,approx 40,1.0,n/a,y\n")
    rows = {r["sku_id"]: r for r in read_csv_entity(spark, path, "inventory").collect()}
    assert rows["S1"]["units_on_hand"] == 5 and rows["S1"]["occupied_weight"] == 2.0
    assert rows["S2"]["units_on_hand"] is None and rows["S2"]["occupied_weight"] is None
    assert "extra" not in read_csv_entity(spark, path, "inventory").columns


def test_raw_reader_reads_as_stored(spark, sf001):
    raw = read_raw(spark, sf001, FILE_NAMES["orders"])
    assert "received_at" in raw.columns


def _write_delivery(folder: str, **changed: list[list]) -> None:
    """A made-up delivery of six CSV files, with the given ones in place of the small default ones."""
    files = {
        "skus": [["sku_id", "category", "subcategory", "unit_volume", "unit_weight", "rotation_class", "avg_daily_demand"], ["S1", "a", "", 1, 1, "A", 1]],
        "zones": [["zone_id", "zone_type", "priority_level", "distance_to_dispatch", "max_volume_capacity", "max_weight_capacity"]],
        "locations": [["location_id", "zone_id", "aisle", "rack", "level", "max_volume_capacity", "max_weight_capacity"]],
        "inventory": [["sku_id", "location_id", "units_on_hand", "occupied_volume", "occupied_weight"]],
        "orders": [["order_id", "order_date", "channel"]],
        "order_lines": [["order_id", "sku_id", "quantity"]],
    }
    for name, rows in {**files, **changed}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", newline="", encoding="utf-8") as out:
            csv.writer(out).writerows(rows)


def test_import_of_a_hand_made_delivery(spark, scratch):
    texts = [' D', 'a, "b"\r\nc\n', "\\", '"', "\r", "é  ", "#x", "NULL"]
    _write_delivery(
        scratch,
        # Columns in another order and with others between them; all values are made up.
        skus=[["notes", "unit_volume", "sku_id", "category", "subcategory", "unit_weight", "rotation_class", "avg_daily_demand"]]
        + [["x\ny", v, f"S{i}", t, None, "2", "A", 0.5] for i, (t, v) in enumerate(zip(texts, [" 1.5 ", "1e2", "NaN", "12,5", "n/a", "", "Infinity", "-3"]))],
        order_lines=[["order_id", "sku_id", "quantity"]] + [["O1", "S1", q] for q in ["12.0", "7.5", "3", "3", " 1e1 ", "9007199254740993", "1e30", "", "4d"]],
        orders=[["order_id", "order_date", "channel"], ["O1", "2026-02-03", "web"], ["O2", "soon", ""]],
    )
    target = os.path.join(scratch, "typed")
    totals = {(r.entity, r.column_name): tuple(r)[2:] for r in import_delivery(spark, scratch, target).collect()}
    assert len(totals) == sum(map(len, CONTRACT.values()))
    assert totals["skus", "unit_volume"] == (8, 1, 4, 98.5)
    assert totals["skus", "category"] == (8, 0, 0, float(sum(map(len, texts))))
    assert totals["skus", "subcategory"] == (8, 8, 0, 0.0)
    assert totals["order_lines", "quantity"] == (9, 1, 3, float(12 + 3 + 3 + 10 + 9007199254740993))
    assert totals["orders", "order_date"] == (2, 0, 1, None)
    assert totals["zones", "zone_id"] == (0, 0, 0, 0.0)
    loaded = read_warehouse(spark, target)
    assert [r.category for r in loaded.skus.orderBy("sku_id").collect()] == texts
    assert sorted(r.quantity or 0 for r in loaded.order_lines.collect()) == [0, 0, 0, 0, 3, 3, 10, 12, 9007199254740993]


def test_a_delivery_with_a_missing_file_fails(spark, scratch):
    _write_delivery(scratch)
    os.rename(os.path.join(scratch, "orders.csv"), os.path.join(scratch, "orders.csv.part"))
    with pytest.raises(FileNotFoundError, match="orders.csv"):
        import_delivery(spark, scratch, os.path.join(scratch, "typed"))
    assert not os.path.exists(os.path.join(scratch, "typed"))
