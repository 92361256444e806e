"""Tests for queries that have an equivalent plain SQL statement."""

from importlib.resources import files
from inspect import getmembers, isfunction

import pytest

from runledger.queries import (
    collector,
    discovery,
    evidence,
    health,
    models,
    sql,
    trends,
)
from runledger.schemas import ATTEMPT_KEY
from tests.comparing import collect_dicts

SQL_BACKED_QUERIES = {
    name: query
    for module in (models, discovery, evidence, health, trends, collector)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__
    and files(sql).joinpath(f"{name}.sql").is_file()
}
# Sort keys of the queries that guarantee row order; a leading minus sign means descending.
EXPECTED_SORT_ORDERS = {
    "captures_needing_action": ["-captured_at"],
    "problem_nodes": ["-ingested_at", "unique_id"],
    "compare_runs": ["review_id", "phase_order"],
    "compare_nodes": ["review_id", "phase_order", "resource_type", "node_name"],
    "status_histogram": ["-attempts"],
    "latest_invocations": ["-generated_at"],
    "cleanup_worklist": ATTEMPT_KEY,
}


@pytest.mark.parametrize("name", EXPECTED_SORT_ORDERS)
def test_rows_are_in_expected_sort_order(spark, data_dir, name):
    rows = collect_dicts(SQL_BACKED_QUERIES[name](spark, data_dir))
    sorted_rows = list(rows)
    for key in reversed(EXPECTED_SORT_ORDERS[name]):
        column = key.lstrip("-")
        sorted_rows.sort(
            key=lambda row: (row[column] is not None, row[column]),
            reverse=column != key,
        )
    assert len(rows) > 2 and rows == sorted_rows
