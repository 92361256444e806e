"""Tests that streaming results match batch results after restarts and micro-batch replays."""

import re
from datetime import timedelta

from pyspark.sql.functions import monotonically_increasing_id

from runledger.operators import timelines
from runledger.queries.collector import create_collector
from runledger.queries.discovery import discover_from_snapshot
from runledger.schemas import JOB_FINDINGS_SCHEMA, RETRYABLE_STATUSES
from runledger.sources.snapshot import Snapshot
from runledger.streaming import live_tables
from runledger.streaming.collector import StreamCollector
from runledger.streaming.feeds import read_feed_stream
from tests.builders import (
    NOW,
    SETTINGS,
    attempt,
    corrupt_parquet_files,
    make_entry,
    folder,
    make_df,
    make_job,
    make_registry_row,
    run,
    make_staged_attempt,
    task,
)
from tests.comparing import assert_same_rows, query_relation, collect_tuples
from tests.test_sweep import collector


def split_out_of_order(df):
    """Split rows round-robin into two parts, ignoring event time and separating duplicates."""
    part_id = monotonically_increasing_id() % 2
    return [
        df.withColumn("part", part_id).filter(f"part = {part}").drop("part")
        for part in (0, 1)
    ]


def write_and_read_feed(spark, tmp_path, name, df):
    df.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
    return read_feed_stream(spark, name, str(tmp_path / name), files_per_batch=1)


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash just after a micro-batch's writes."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_job_run_health(spark, data_dir, tmp_path):
    tables = Snapshot(spark, data_dir)
    for part in split_out_of_order(tables["job_timeline"]):
        slices = write_and_read_feed(spark, tmp_path, "job_timeline", part)
        live_table = live_tables.live_job_run_health(
            slices, tables["monitored_jobs"], SETTINGS, str(tmp_path)
        )
        assert not live_table.catch_up().isEmpty()
        delete_last_commit(tmp_path / "checkpoint")
    assert_same_rows(live_table.read(), query_relation(data_dir, "job_run_health"))


def test_node_status(spark, data_dir, tmp_path):
    for part in split_out_of_order(Snapshot(spark, data_dir)["node_results"]):
        nodes = write_and_read_feed(spark, tmp_path, "node_results", part)
        counts = live_tables.live_node_status(nodes, str(tmp_path)).catch_up()
        delete_last_commit(tmp_path / "checkpoint")
    assert_same_rows(counts, query_relation(data_dir, "node_status_windows"))


def test_late_evidence_verdict_is_updated_then_retracted(spark, tmp_path):
    end_time = NOW - timedelta(days=2)
    task_slice = ("1", "1", "10", "5", "build", end_time, end_time, "SUCCEEDED")
    slices = write_and_read_feed(
        spark, tmp_path, "task_timeline", make_df(spark, "task_timeline", [task_slice])
    )
    jobs = make_df(spark, "monitored_jobs", [make_job()])
    for delays, expected in [([], [("MISSING",)]), ([31], [("LATE",)]), ([30], [])]:
        capture_times = [end_time + timedelta(minutes=delay) for delay in delays]
        rows = [
            make_registry_row(attempt(5), "RETRYABLE_ERROR", captured_at=time)
            for time in capture_times
        ]
        registry = write_and_read_feed(
            spark,
            tmp_path,
            "capture_registry",
            make_df(spark, "capture_registry", rows),
        )
        live_table = live_tables.live_evidence_times(
            slices, registry, jobs, SETTINGS, str(tmp_path)
        )
        assert (
            collect_tuples(
                timelines.find_late_evidence(live_table.catch_up(), SETTINGS), "verdict"
            )
            == expected
        )


def test_state_uses_rocksdb_with_digest_keys_and_job_join_is_salted(
    spark, small_dir, tmp_path
):
    tables = Snapshot(spark, small_dir)
    nodes = write_and_read_feed(spark, tmp_path, "node_results", tables["node_results"])
    query = live_tables.live_node_status(nodes, str(tmp_path)).start(partitions=2)
    query.awaitTermination()
    assert all(
        "rocksdbPutCount" in state.customMetrics
        for state in query.lastProgress.stateOperators
    )
    state = spark.read.format("statestore").load(
        str(tmp_path / "checkpoint"), operatorId=1
    )
    assert state.schema["key"].dataType.names == ["row_digest"]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )

    slices = write_and_read_feed(
        spark, tmp_path, "job_timeline", tables["job_timeline"]
    )
    monitored = timelines.get_job_slices(slices, tables["monitored_jobs"], SETTINGS)
    assert re.search(
        "Join LeftSemi.*salt", monitored._jdf.queryExecution().analyzed().toString()
    )


def test_earlier_error_keeps_job_blocked_and_retry_succeeds_without_new_records(
    spark, tmp_path
):
    files = make_staged_attempt(attempt(1)) + make_staged_attempt(
        attempt(3, job=2, run=21)
    )
    incomplete_files = [files[0] | {"length": 1}, *files[1:]]
    jobs = make_df(spark, "monitored_jobs", [make_job(1), make_job(2)])

    def make_stream(listing, *records):
        feed = write_and_read_feed(
            spark, tmp_path, "job_runs", make_df(spark, "job_runs", list(records))
        )
        sweeper = collector(spark, tmp_path / "ledger", listing)
        return StreamCollector(sweeper, jobs, feed, str(tmp_path), lambda: NOW)

    stream = make_stream(
        incomplete_files, run(task(1)), run(task(2, number=-1), run_id=20, job_id=2)
    )
    ledger = stream.collector.ledger
    query = stream.start("1 second")

    def get_states_after_sweeps(num_sweeps):
        target_count = ledger.summaries.read().count() + num_sweeps
        while ledger.summaries.read().count() < target_count:
            assert not query.awaitTermination(1)
        return collect_tuples(
            ledger.registry.read(), "job_id", "capture_status", "staging_cleanup_status"
        )

    try:
        assert get_states_after_sweeps(1) == [(1, "RETRYABLE_ERROR", "PENDING")]
        stream.collector.staging._original = make_df(spark, "staged_files", files)
        assert get_states_after_sweeps(2) == [(1, "COMPLETE", "DELETED")]
    finally:
        query.stop()
    make_stream(files, run(task(3), run_id=21, job_id=2)).catch_up()
    assert collect_tuples(ledger.registry.read(), "job_id") == [(1,)]


def test_idle_sweep_reads_no_facts_and_unblocked_job_catches_up(spark, tmp_path):
    listing = make_staged_attempt(attempt(1)) + make_staged_attempt(
        attempt(3, job=2, run=21)
    )
    listing.append(make_entry(f"{folder(attempt(1))}/latest", entry_type="symlink"))
    jobs = make_df(spark, "monitored_jobs", [make_job(1), make_job(2)])
    sweeper = collector(spark, tmp_path, listing)
    stream = StreamCollector(sweeper, jobs, None, str(tmp_path), lambda: NOW)
    invalid_run = run(task(2, number=-1), run_id=20, job_id=2)
    blocked_run = run(task(3), run_id=21, job_id=2)
    stream.sweep(make_df(spark, "job_runs", [run(task(1)), invalid_run, blocked_run]))

    # Neither the blocked job nor the repeatedly failing cleanup should trigger a fact table read.
    fact_tables = [tmp_path / "invocations", tmp_path / "node_results"]
    backups = {
        file: file.read_bytes()
        for table in fact_tables
        for file in table.rglob("*.parquet")
    }
    for table in fact_tables:
        corrupt_parquet_files(table)
    superseded = stream.open_runs.superseded(), stream.findings.superseded()
    stream.sweep()
    assert (stream.open_runs.superseded(), stream.findings.superseded()) == superseded
    assert collect_tuples(stream.open_runs.read(), "run_id") == [(20,), (21,)]
    assert collect_tuples(stream.findings.read()) == [(1, 2, "RUN_IDENTIFIER_INVALID")]
    for file, content in backups.items():
        file.write_bytes(content)

    stream.sweep(make_df(spark, "job_runs", [run(task(2), run_id=20, job_id=2)]))
    stream.sweep()
    assert stream.open_runs.read().isEmpty() and stream.findings.read().isEmpty()
    assert collect_tuples(
        sweeper.ledger.registry.read(), "task_run_id", "capture_status"
    ) == [
        (1, "COMPLETE"),
        (2, "NOT_PRODUCED"),
        (3, "COMPLETE"),
    ]


def test_sweep_plan_materializes_eligible_jobs(spark, tmp_path, plan_of):
    valid_job = make_job(2)
    invalid_job = make_job(3, lookback_days=0)
    null_key_jobs = [make_job(4, workspace_id=None), make_job(None)]
    jobs = make_df(
        spark,
        "monitored_jobs",
        [make_job(1), make_job(1), valid_job, invalid_job, *null_key_jobs],
    )
    prior_findings = [
        (1, 2, "A"),
        (1, 2, "A"),
        (1, 3, "A"),
        (1, 3, None),
        (None, 4, "A"),
        (1, None, "A"),
    ]
    blocked = make_df(spark, JOB_FINDINGS_SCHEMA, [*prior_findings, (1, 9, "A")])
    plan = collector(spark, tmp_path, []).plan(
        jobs, make_df(spark, "job_runs", []), blocked
    )
    assert collect_tuples(plan.jobs, "job_id") == [(None,), (1,), (1,), (4,)]
    assert collect_tuples(plan.findings) == [(1, 3, "RUNTIME_PARAMETER_INVALID")]
    assert "Join" not in plan_of(plan.jobs)
