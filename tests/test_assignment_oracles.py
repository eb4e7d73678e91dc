"""Assignment queries against their DuckDB statements; the greedy SQL is the sequential rule."""

from __future__ import annotations

import pytest

from slotwise.operators import assignment as asg
from slotwise.plans import queries as q
from tests.conftest import assert_same_rows, duck

CASES = [
    (q.candidate_skus, asg.CANDIDATE_SKUS_SQL),
    (q.best_scenario_score, asg.BEST_SCENARIO_SCORE_SQL),
    (q.candidate_context, asg.CANDIDATE_CONTEXT_SQL),
    (q.zone_slots, asg.ZONE_SLOTS_SQL),
    (q.assignment_cost_matrix, asg.ASSIGNMENT_COST_MATRIX_SQL),
    (q.assign_greedy, asg.ASSIGN_GREEDY_SQL),
    (q.assignment_summary, asg.ASSIGNMENT_SUMMARY_SQL),
    (q.assignments_per_zone, asg.ASSIGNMENTS_PER_ZONE_SQL),
]


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, request, folder_fixture, query, sql):
    folder = request.getfixturevalue(folder_fixture)
    expected = duck(folder).execute(sql).df()
    assert_same_rows(query(spark, folder), expected)
