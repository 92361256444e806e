"""Tests that sections and buckets are distributed evenly across tasks."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark import TaskContext

from runledger.llm import sections


@pytest.mark.parametrize(
    ("most_tasks", "loads"), [(100, [1] * 24), (12, [2] * 12), (1, [3] * 8)]
)
def test_sections_are_balanced_across_tasks_without_splitting(
    spark, monkeypatch, most_tasks, loads
):
    def summarise_group(group):
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "rows": [len(group)]}
        )

    monkeypatch.setattr(sections, "_MOST_TASKS", most_tasks)
    grouped = sections.group_one_key_per_task(
        spark.range(240).selectExpr("int(id % 24) AS section"), "section", 24
    )
    group_stats = grouped.applyInArrow(
        summarise_group, "task long, rows long"
    ).collect()
    assert {row.rows for row in group_stats} == {10}
    assert list(Counter(row.task for row in group_stats).values()) == loads
