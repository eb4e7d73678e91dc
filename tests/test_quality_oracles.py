"""Contract checks and headline figures against their DuckDB statements."""

from __future__ import annotations

import pytest

from slotwise.operators import kpis as kp
from slotwise.operators import quality as qa
from slotwise.plans import queries as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (q.required_columns_check, qa.REQUIRED_COLUMNS_CHECK_SQL),
    (q.not_null_check, qa.NOT_NULL_CHECK_SQL),
    (q.unique_key_check, qa.UNIQUE_KEY_CHECK_SQL),
    (q.range_check, qa.RANGE_CHECK_SQL),
    (q.rotation_domain_check, qa.ROTATION_DOMAIN_CHECK_SQL),
    (q.foreign_key_check, qa.FOREIGN_KEY_CHECK_SQL),
    (q.type_coercion_check, qa.TYPE_COERCION_CHECK_SQL),
    (q.warehouse_violations, qa.WAREHOUSE_VIOLATIONS_SQL),
    (q.validation_summary, qa.VALIDATION_SUMMARY_SQL),
    (q.stock_upload_audit, qa.STOCK_UPLOAD_AUDIT_SQL),
    (q.warehouse_kpis, kp.WAREHOUSE_KPIS_SQL),
    (q.top_utilized_locations, kp.TOP_UTILIZED_LOCATIONS_SQL),
    (q.zone_capacity_alerts, kp.ZONE_CAPACITY_ALERTS_SQL),
    (q.finding_counts, kp.FINDING_COUNTS_SQL),
    (q.queue_kpis, kp.QUEUE_KPIS_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, request, folder_fixture, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    expected = duck(folder).execute(sql).df()
    assert_same_rows(query(spark, folder), expected)


def test_foreign_keys_are_counted_without_a_join(spark):
    lines = spark.createDataFrame(
        [("O1", "S1"), ("O1", "S9"), ("O2", "S9"), (None, "S1"), ("O9", None), ("O9", "S8")], "order_id string, sku_id string"
    )
    orders = spark.createDataFrame([("O1",), ("O1",), ("O2",), (None,)], "order_id string")
    skus = spark.createDataFrame([("S1",), ("S2",), (None,)], "sku_id string")
    found = qa.foreign_keys(spark, {"order_lines": lines, "orders": orders, "skus": skus})
    assert {r.column_name: (r.orphan_rows, r.distinct_orphans) for r in found.collect()} == {"order_id": (3, 1), "sku_id": (4, 2)}
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
