"""Layout impact queries against their DuckDB statements (first plan by id)."""

from __future__ import annotations

import pytest

from slotwise.operators import impact as im
from slotwise.plans import queries as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (q.sku_primary_zone, im.SKU_PRIMARY_ZONE_SQL),
    (q.sku_target_zone, im.SKU_TARGET_ZONE_SQL),
    (q.order_travel, im.ORDER_TRAVEL_SQL),
    (q.order_travel_keep_unplanned, im.ORDER_TRAVEL_KEEP_UNPLANNED_SQL),
    (q.travel_summary, im.TRAVEL_SUMMARY_SQL),
    (q.travel_current_only, im.TRAVEL_CURRENT_ONLY_SQL),
    (q.unplaced_order_lines, im.UNPLACED_ORDER_LINES_SQL),
    (q.zone_workload, im.ZONE_WORKLOAD_SQL),
    (q.workload_gini, im.WORKLOAD_GINI_SQL),
    (q.workload_balance, im.WORKLOAD_BALANCE_SQL),
    (q.throughput_by_channel, im.THROUGHPUT_BY_CHANNEL_SQL),
    (q.throughput_by_month, im.THROUGHPUT_BY_MONTH_SQL),
    (q.top_improved_orders, im.TOP_IMPROVED_ORDERS_SQL),
    (q.impact_report, im.IMPACT_REPORT_SQL),
    (q.travel_by_plan, im.TRAVEL_BY_PLAN_SQL),
    (q.travel_by_plan_keep_unplanned, im.TRAVEL_BY_PLAN_KEEP_UNPLANNED_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, request, folder_fixture, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    expected = duck(folder).execute(sql).df()
    assert_same_rows(query(spark, folder), expected)
