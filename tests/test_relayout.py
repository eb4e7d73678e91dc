"""Relayout plans against a plain loop over SKUs, and the queries beside them against their DuckDB statements."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from slotwise.functions.ranking import sum_before
from slotwise.operators import impact as im
from slotwise.operators import scoring as sc
from slotwise.operators import stock as st
from slotwise.plans import queries as q
from slotwise.sources.tables import CONTRACT
from tests.conftest import assert_same_rows, duck

CASES = [
    (q.plan_move_savings, im.PLAN_MOVE_SAVINGS_SQL),
    (q.zone_resizing, st.ZONE_RESIZING_SQL),
    (q.order_fill_rate, st.ORDER_FILL_RATE_SQL),
    (q.review_queue_changes, sc.QUEUE_CHANGES_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, request, folder_fixture, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    assert_same_rows(query(spark, folder), duck(folder).execute(sql).df(), abs_tol=1e-6)


def test_nothing_changes_in_the_queue_without_new_lines(spark, sf001):
    since = datetime.datetime(2100, 1, 1, tzinfo=datetime.timezone.utc)
    changes = q.review_queue_changes(spark, sf001, since)
    assert [r.change for r in changes.select("change").distinct().collect()] == ["same"]


def test_sums_go_on_across_partitions(spark):
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        rows = [("busy" if i % 3 else f"k{i % 5}", i, i % 7) for i in range(3000)]
        df = spark.createDataFrame(rows, "k string, i long, n long").repartition(6)
        got = {r.i: r.s for r in sum_before(df, "k", [F.col("i")], "n", "s").collect()}
    finally:
        spark.conf.set(coalesce, "true")
    sums: dict = {}
    for k, i, n in rows:
        assert got[i] == sums.get(k, 0)
        sums[k] = sums.get(k, 0) + n


def _plan_by_loop(stock: dict, lines: dict, room: dict) -> dict:
    """SKU -> zone; `stock` has (volume, weight) by SKU, `room` (distance, volume, weight) by zone, all in whole numbers."""
    site = [sum(z[i] for z in room.values()) for i in (1, 2)]

    def worth(sku):
        size = max(stock[sku][0] / site[0], stock[sku][1] / site[1])
        return (-(lines.get(sku, 0) / size) if size else float("-inf"), sku)

    left, plan = {z: list(r[1:]) for z, r in room.items()}, {}
    for sku in sorted(stock, key=worth):
        fits = [z for z in sorted(room, key=lambda z: (room[z][0], z)) if all(a <= b for a, b in zip(stock[sku], left[z]))]
        plan[sku] = fits[0] if fits else None
        if fits:
            left[fits[0]] = [b - a for a, b in zip(stock[sku], left[fits[0]])]
    return plan


ROOM = {"Z1": (5.0, 60, 90), "Z2": (20.0, 80, 50), "Z3": (20.0, 70, 70)}


@pytest.fixture(scope="module")
def site(spark):
    """A made-up site whose stock doesn't fit in full, with orders over three months."""
    rng = random.Random(5)

    def table(entity, rows):
        return spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in CONTRACT[entity]))

    stock = {f"S{i:02}": (rng.randint(0, 20), rng.randint(0, 20)) for i in range(30)}
    home = {sku: rng.choice(["L1", "L2", "L3", "L9"]) for sku in stock}  # L9 is unknown
    orders = [(f"O{i}", datetime.date(2026, 1 + i % 3, 1 + i % 28), None) for i in range(90)]
    lines = [(rng.choice(orders + [("O999",)])[0], f"S{min(rng.randint(0, 35), rng.randint(0, 35)):02}", 1) for _ in range(600)]
    tables = {
        "zones": table("zones", [(z, "a", 1, r[0], 1.0, 1.0) for z, r in ROOM.items()]),
        "locations": table("locations", [(f"L{z[1]}", z, "a", None, None, float(r[1]), float(r[2])) for z, r in ROOM.items()]),
        "inventory": table("inventory", [(s, home[s], 5, float(v), float(w)) for s, (v, w) in stock.items()]),
        "orders": table("orders", orders),
        "order_lines": table("order_lines", lines),
    }
    primary = im.sku_primary_zone(tables["inventory"], tables["locations"], tables["zones"])
    return tables, primary, stock, home, orders, lines
