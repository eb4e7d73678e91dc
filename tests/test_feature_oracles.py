"""Feature and diagnostic queries against their DuckDB statements on two samples."""

from __future__ import annotations

import pytest

from slotwise.operators import affinity as af
from slotwise.operators import diagnostics as dg
from slotwise.operators import features as fe
from slotwise.operators import stock as st
from slotwise.plans import queries as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (q.sku_demand, fe.SKU_DEMAND_SQL),
    (q.sku_footprint, fe.SKU_FOOTPRINT_SQL),
    (q.location_utilization, fe.LOCATION_UTILIZATION_SQL),
    (q.zone_utilization, fe.ZONE_UTILIZATION_SQL),
    (q.placement, fe.PLACEMENT_SQL),
    (q.alignment_score, fe.ALIGNMENT_SCORE_SQL),
    (q.sku_features, fe.SKU_FEATURES_SQL),
    (q.sku_placement_summary, dg.SKU_PLACEMENT_SUMMARY_SQL),
    (q.diagnostic_thresholds, dg.DIAGNOSTIC_THRESHOLDS_SQL),
    (q.sku_diagnostics, dg.SKU_DIAGNOSTICS_SQL),
    (q.high_demand_poor_placement, dg.HIGH_DEMAND_POOR_PLACEMENT_SQL),
    (q.location_diagnostics, dg.LOCATION_DIAGNOSTICS_SQL),
    (q.zone_diagnostics, dg.ZONE_DIAGNOSTICS_SQL),
    (q.category_diagnostics, dg.CATEGORY_DIAGNOSTICS_SQL),
    (q.diagnostic_summary, dg.DIAGNOSTIC_SUMMARY_SQL),
    (q.stock_cover, st.STOCK_COVER_SQL),
    (q.zone_capacity_headroom, st.ZONE_CAPACITY_HEADROOM_SQL),
    (q.rotation_class_review, st.ROTATION_CLASS_REVIEW_SQL),
    (q.ordered_together_stored_apart, af.ORDERED_TOGETHER_SQL),
    (q.layout_plan_space_check, st.PLAN_SPACE_CHECK_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, request, folder_fixture, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    expected = duck(folder).execute(sql).df()
    assert_same_rows(query(spark, folder), expected)
