"""Tests that multi-capture jobs cache node counts and recount only modified partitions."""

from datetime import timedelta

from runledger.operators import audits, reconcile
from runledger.plans import recovery
from runledger.schemas import ATTEMPT_KEY, INVOCATION_KEY
from runledger.sources.layout import Layout
from runledger.sources.ledger import Ledger
from runledger.streaming.collector import StreamCollector
from tests.builders import (
    NOW,
    attempt,
    corrupt_parquet_files,
    make_df,
    make_job,
    make_registry_row,
    run,
    make_staged_attempt,
    task,
)
from tests.comparing import assert_same_rows, collect_tuples
from tests.test_sweep import STATE_COLUMNS, collector

LAST_YEAR = NOW - timedelta(days=365)


def node(task_id, name="a", **overrides):
    identity_fields = {"invocation_id": "first", "unique_id": name, "node_name": name}
    result_fields = {
        "resource_type": "model",
        "status": "success",
        "execution_seconds": 1.0,
    }
    return (
        attempt(task_id)
        | identity_fields
        | result_fields
        | {"ingested_at": LAST_YEAR}
        | overrides
    )


def make_ledger_with_counts(spark, path):
    ledger = Ledger(spark, str(path), layout=Layout(buckets=2))
    ledger.keep_node_counts()
    return ledger


def store_old_node(sweeper, path):
    """Append a node row to an earlier period and return its partition directory."""
    sweeper.ledger.nodes.append(
        make_df(sweeper.ledger.spark, "node_results", [node(99)])
    )
    (partition_dir,) = (path / "node_results").glob("*/stored_period=*")
    return partition_dir


def test_cached_counts_reflect_changes_from_any_writer(spark, tmp_path):
    nodes_table = make_ledger_with_counts(spark, tmp_path).nodes

    def assert_counts_match(table):
        expected_df = table.stored().groupBy(*INVOCATION_KEY, "stored_period").count()
        assert_same_rows(
            table.folded(), expected_df.withColumnRenamed("count", "row_count")
        )

    assert_counts_match(nodes_table)
    edge_case_rows = [
        node(1),
        node(1),
        node(None),
        node(1, invocation_id=None),
        node(2, ingested_at=None),
    ]
    nodes_table.append(make_df(spark, "node_results", edge_case_rows))
    assert_counts_match(nodes_table)
    other_writer = Ledger(spark, str(tmp_path)).nodes
    other_writer.merge(
        make_df(
            spark, "node_results", [node(1), node(1, "b"), node(3, ingested_at=NOW)]
        )
    )
    assert_counts_match(nodes_table)
    spark.sql(f"ALTER TABLE {nodes_table.name} DROP PARTITION (stored_period = 'none')")
    assert_counts_match(nodes_table)
    other_writer.append(make_df(spark, "node_results", [node(1, "c")]))
    assert_counts_match(make_ledger_with_counts(spark, tmp_path).nodes)


def test_cached_and_uncached_reads_agree_on_duplicate_and_null_keys(spark, tmp_path):
    ledger = make_ledger_with_counts(spark, tmp_path)
    total_nodes_by_task = {1: 2, 2: 1, 3: 0, 4: 1, 5: 1, None: 1}
    archive_fields = {"archive_sha256": "0" * 64, "invocation_id": "first"}
    registry = [
        make_registry_row(attempt(task_id), "COMPLETE", **archive_fields)
        for task_id in total_nodes_by_task
    ]
    invocations = [
        attempt(task_id) | archive_fields | {"total_nodes": total}
        for task_id, total in total_nodes_by_task.items()
    ]
    nodes = [node(1), node(1, "b", ingested_at=NOW), node(2), node(2), node(None)]
    nodes += [node(4, invocation_id=None), node(5), node(5, invocation_id="")]
    ledger.registry.append(make_df(spark, "capture_registry", registry))
    ledger.invocations.append(make_df(spark, "invocations", invocations))
    ledger.nodes.append(make_df(spark, "node_results", nodes))

    for reader in (ledger, Ledger(spark, str(tmp_path))):
        state_df = reconcile.with_terminal_flag(*reader.records(folded=True))
        assert collect_tuples(state_df.filter("is_terminal"), "task_run_id") == [
            (1,),
            (3,),
            (5,),
        ]
        counts_df = audits.with_node_row_count(
            state_df, reader.nodes.folded(), ATTEMPT_KEY
        )
        node_rows = dict(collect_tuples(counts_df, "task_run_id", "node_rows"))
        assert node_rows == {1: 2, 2: 2, 3: 0, 4: 1, 5: 2, None: 0}
        source_dfs = (
            make_df(spark, "node_results", [node(task_id)]) for task_id in (1, 4, 6)
        )
        assert [
            len(reader.nodes.touched_by(source_df)) for source_df in source_dfs
        ] == [2, 1, 0]


def test_later_recovery_steps_skip_unchanged_node_partitions(spark, tmp_path):
    sweeper = collector(
        spark,
        tmp_path,
        make_staged_attempt(attempt(1)) + make_staged_attempt(attempt(2, run=20)),
    )
    old_partition_dir = store_old_node(sweeper, tmp_path)
    runs_df = make_df(
        spark, "job_runs", [run(task(1)), run(task(2), run_id=20, days_ago=100)]
    )
    recovery_steps = recovery.plan_outage_recovery(
        sweeper, make_df(spark, "monitored_jobs", [make_job()]), runs_df
    )
    recovery_steps["drain"]()
    corrupt_parquet_files(old_partition_dir)
    recovery_steps["backfill"]()
    assert collect_tuples(sweeper.ledger.registry.read(), *STATE_COLUMNS) == [
        (1, "COMPLETE", None, "DELETED"),
        (2, "COMPLETE", None, "PENDING"),
    ]


def test_later_batches_skip_unchanged_partitions_and_idle_sweeps_read_no_nodes(
    spark, tmp_path
):
    sweeper = collector(
        spark,
        tmp_path,
        make_staged_attempt(attempt(1)) + make_staged_attempt(attempt(2, run=20)),
    )
    # As with filesystem staging, no cleanup runs after a capture to trigger a node recount.
    sweeper.staging.removable = False
    old_partition_dir = store_old_node(sweeper, tmp_path)
    jobs_df = make_df(spark, "monitored_jobs", [make_job()])
    stream = StreamCollector(sweeper, jobs_df, None, str(tmp_path), lambda: NOW)
    stream.sweep(make_df(spark, "job_runs", [run(task(1))]))
    corrupt_parquet_files(old_partition_dir)
    stream.sweep(make_df(spark, "job_runs", [run(task(1)), run(task(2), run_id=20)]))
    corrupt_parquet_files(tmp_path / "node_results")
    stream.sweep()
    assert (
        collect_tuples(sweeper.ledger.registry.read(), "capture_status")
        == [("COMPLETE",)] * 2
    )
    summaries = collect_tuples(
        sweeper.ledger.summaries.read(), "captured", "terminal_skipped"
    )
    assert summaries == [(0, 0), (1, 0), (1, 1)]
