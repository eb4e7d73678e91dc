"""Score, queue and scenario queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from slotwise.operators import scenarios as sn
from slotwise.operators import scoring as sc
from slotwise.plans import queries as q
from tests.conftest import assert_same_rows, duck

SCORE_COLUMNS = ["entity_type", "entity_id", "candidate_action", "opportunity_score", "priority", "reason"]

CASES = [
    (q.far_fast_mover_scores, sc.FAR_FAST_MOVER_SCORES_SQL, SCORE_COLUMNS),
    (q.slow_mover_scores, sc.SLOW_MOVER_SCORES_SQL, SCORE_COLUMNS),
    (q.zone_pressure_scores, sc.ZONE_PRESSURE_SCORES_SQL, SCORE_COLUMNS),
    (q.opportunity_scores, sc.OPPORTUNITY_SCORES_SQL, ["rank", *SCORE_COLUMNS]),
    (q.priority_queue, sc.PRIORITY_QUEUE_SQL, ["queue_position", *SCORE_COLUMNS]),
    (q.scoring_summary, sc.SCORING_SUMMARY_SQL, None),
    (q.scenario_comparison, sn.SCENARIO_COMPARISON_SQL, None),
    (q.scenario_action_mix, sn.SCENARIO_ACTION_MIX_SQL, None),
    (q.scenario_summary, sn.SCENARIO_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, request, folder_fixture, query, sql, columns):
    folder = request.getfixturevalue(folder_fixture)
    expected = duck(folder).execute(sql).df()
    got = query(spark, folder)
    if columns:
        got = got.select(*columns)
        expected = expected[columns]
    assert_same_rows(got, expected)
