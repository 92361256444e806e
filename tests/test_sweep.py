"""End-to-end collector tests: idempotency, crash recovery, hash collisions and repairs."""

from dataclasses import replace

import pytest

from runledger.errors import LedgerError
from runledger.operators import audits, fact_audit
from runledger.operators.health import node_health
from runledger.plans import recovery
from runledger.plans.sweep import Collector, raise_unless_succeeded
from runledger.queries import evidence
from runledger.sources.layout import Layout
from runledger.sources.ledger import Ledger
from runledger.sources.tables import KeyedTable
from tests.builders import (
    FAKE_SECRET,
    SETTINGS,
    attempt,
    make_entry,
    folder,
    make_df,
    make_job,
    make_metadata,
    make_registry_row,
    result,
    make_results_file,
    run,
    make_staged_attempt,
    task,
)
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples

STATE_COLUMNS = (
    "task_run_id",
    "capture_status",
    "capture_error_code",
    "staging_cleanup_status",
)


def collector(spark, path, listing):
    ledger = Ledger(spark, str(path), layout=Layout(buckets=2))
    return Collector(
        ledger, ledger.own_staging(make_df(spark, "staged_files", listing)), SETTINGS
    )


def make_jobs_and_runs(spark, *task_ids, days_ago=1, **settings):
    record = run(*map(task, task_ids), days_ago=days_ago)
    return make_df(spark, "monitored_jobs", [make_job(**settings)]), make_df(
        spark, "job_runs", [record]
    )


def view(ledger, name):
    return ledger.spark.newSession().table(f"{ledger.namespace.name}.{name}")


def collect_ledger_tables(ledger):
    return [
        collect_dicts(table) for table in (*ledger.records(), ledger.archives.read())
    ]


def test_sweep_routes_every_attempt_and_is_idempotent(spark, tmp_path, caplog):
    listing = [
        *make_staged_attempt(attempt(1)),
        *make_staged_attempt(attempt(2), results=b"{"),
        make_entry(f"{folder(attempt(2))}/latest", entry_type="symlink"),
        make_entry(f"{folder(attempt(3))}/target/manifest.json", length=9),
    ]
    sweeper, (jobs, runs) = collector(spark, tmp_path, listing), make_jobs_and_runs(
        spark, 1, 2, 3, 4
    )
    summary = sweeper.sweep(jobs, runs)
    assert collect_tuples(sweeper.ledger.registry.read(), *STATE_COLUMNS) == [
        (1, "COMPLETE", None, "DELETED"),
        (2, "QUARANTINED", "ARTIFACT_JSON_INVALID", "PENDING"),
        (3, "RETRYABLE_ERROR", "STAGED_ARTIFACT_READ_ERROR", "PENDING"),
        (4, "NOT_PRODUCED", "STAGED_ARTIFACT_NOT_PRODUCED", "DELETED"),
    ]
    assert_same_rows(sweeper.staging.listing(), listing[2:])
    assert collect_tuples(summary, "attempted", "captured", "cleaned", "failed") == [
        (4, 1, 2, 4)
    ]
    assert collect_tuples(sweeper.ledger.summaries.read(), "failed", "swept_at") == [
        (4, SETTINGS.now)
    ]
    assert "SWEEP_INCOMPLETE: ARTIFACT_JSON_INVALID," in caplog.text
    assert collect_tuples(view(sweeper.ledger, "node_health"), "node_name") == [("a",)]
    with pytest.raises(
        LedgerError, match="ARTIFACT_JSON_INVALID.*STAGING_CLEANUP_TYPE_INVALID"
    ):
        raise_unless_succeeded(summary, jobs)

    tables_before = collect_ledger_tables(sweeper.ledger)
    assert FAKE_SECRET not in str(tables_before[:3])
    collector(spark, tmp_path, listing).sweep(jobs, runs)
    for actual, expected in zip(collect_ledger_tables(sweeper.ledger), tables_before):
        assert_same_rows(actual, expected)


def test_sweep_filters_out_other_runs_at_scan_but_matches_zero_padded_ids(
    spark, tmp_path
):
    attempt_dir = folder(attempt(1))
    padded_dir = attempt_dir.replace("job_run_id=", "job_run_id=00")
    other_dirs = [
        attempt_dir.replace("job_run_id=", f"job_run_id={i}") for i in range(1, 50)
    ]
    listing = [
        make_entry(path, entry_type="directory")
        for path in (attempt_dir, padded_dir, *other_dirs)
    ]
    jobs, runs = make_jobs_and_runs(spark, 1)
    int_id_jobs = jobs.withColumn("workspace_id", jobs.workspace_id.cast("int"))
    plan = collector(spark, tmp_path, listing).plan(int_id_jobs, runs)
    assert {row.staging_path for row in plan.discovery.folders.collect()} == {
        attempt_dir,
        padded_dir,
    }
    assert collect_tuples(plan.findings, "error_code") == [
        ("DUPLICATE_ATTEMPT_STAGING",)
    ]


def test_terminal_attempts_are_skipped_when_job_key_has_narrower_type(spark, tmp_path):
    sweeper, (jobs, runs) = collector(spark, tmp_path, []), make_jobs_and_runs(spark, 1)
    terminal_row = make_registry_row(attempt(1), "NOT_PRODUCED")
    sweeper.ledger.registry.append(make_df(spark, "capture_registry", [terminal_row]))
    int_id_jobs = jobs.withColumn("workspace_id", jobs.workspace_id.cast("int"))
    assert sweeper.plan(int_id_jobs, runs).items.isEmpty()


def test_crash_before_registry_merge_hides_facts_and_restart_recovers(
    spark, tmp_path, monkeypatch
):
    listing = make_staged_attempt(attempt(1))
    inputs = make_jobs_and_runs(spark, 1)
    crashing = collector(spark, tmp_path, listing)

    def crash(*_):
        raise OSError("the process was lost")

    monkeypatch.setattr(crashing.ledger.registry, KeyedTable.merge.__name__, crash)
    with pytest.raises(OSError):
        crashing.sweep(*inputs)
    assert [len(rows) for rows in collect_ledger_tables(crashing.ledger)] == [
        0,
        1,
        1,
        1,
    ]
    assert node_health(*crashing.ledger.records()).isEmpty()
    assert crashing.staging.listing().count() == 2

    restarted = collector(spark, tmp_path, listing)
    raise_unless_succeeded(restarted.sweep(*inputs), inputs[0])
    assert [len(rows) for rows in collect_ledger_tables(restarted.ledger)] == [
        1,
        1,
        1,
        1,
    ]


def test_hash_collisions_write_no_facts(spark, tmp_path):
    listing = make_staged_attempt(attempt(1)) + make_staged_attempt(attempt(2))
    inputs = make_jobs_and_runs(spark, 1, 2)
    trial = collector(spark, tmp_path / "trial", listing)
    plan = trial.plan(*inputs)
    trial.store_evidence(trial.examine(plan.items))
    archive_path = collect_tuples(trial.ledger.archives.read(), "path")[1][0]

    sweeper = collector(spark, tmp_path / "ledger", listing)
    sweeper.ledger.archives.append(
        make_df(spark, "evidence_archives", [make_entry(archive_path, b"foreign")])
    )
    mismatched_row = make_registry_row(
        attempt(1), "COMPLETE", archive_sha256="0" * 64, invocation_id="first"
    )
    sweeper.ledger.registry.replace(
        make_df(spark, "capture_registry", [mismatched_row])
    )
    summary = sweeper.sweep(*inputs)
    assert collect_tuples(
        sweeper.ledger.registry.read(), *STATE_COLUMNS, "archive_sha256"
    ) == [
        (1, "COMPLETE", None, "PENDING", "0" * 64),
        (2, "UPLOAD_FAILED", "ARCHIVE_HASH_COLLISION", "PENDING", None),
    ]
    assert [len(rows) for rows in collect_ledger_tables(sweeper.ledger)] == [2, 0, 0, 1]
    assert collect_tuples(summary, "failed", "error_codes") == [
        (2, "ARCHIVE_HASH_COLLISION")
    ]


def test_drain_commits_each_sweep_and_terminates_despite_persistent_error(
    spark, tmp_path
):
    listing = [
        make_entry(f"{folder(attempt(1))}/target/manifest.json", length=9),
        *make_staged_attempt(attempt(2)),
    ]
    sweeper = collector(spark, tmp_path, listing)
    schedule = sweeper.drain(
        *make_jobs_and_runs(spark, 1, 2, max_task_runs_per_sweep=1), sweeps_per_commit=1
    )
    assert collect_tuples(schedule, "task_run_id", "sweep_number") == [(1, 1), (2, 2)]
    statuses = collect_tuples(
        sweeper.ledger.registry.read(), "task_run_id", "capture_status"
    )
    assert statuses == [(1, "RETRYABLE_ERROR"), (2, "COMPLETE")]


def test_interrupted_drain_resumes_with_remaining_attempts(
    spark, tmp_path, monkeypatch
):
    listing = make_staged_attempt(attempt(1)) + make_staged_attempt(attempt(2))
    inputs = make_jobs_and_runs(spark, 1, 2, max_task_runs_per_sweep=1)
    interrupted = collector(spark, tmp_path, listing)
    original_merge = interrupted.ledger.registry.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise OSError("the process was lost")

    monkeypatch.setattr(interrupted.ledger.registry, "merge", merge_then_crash)
    with pytest.raises(OSError):
        interrupted.drain(*inputs, sweeps_per_commit=1)
    resumed = collector(spark, tmp_path, listing)
    assert collect_tuples(resumed.drain(*inputs), "task_run_id", "sweep_number") == [
        (2, 1)
    ]
    assert collect_tuples(resumed.ledger.registry.read(), *STATE_COLUMNS) == [
        (task_run_id, "COMPLETE", None, "DELETED") for task_run_id in (1, 2)
    ]
    assert [len(rows) for rows in collect_ledger_tables(resumed.ledger)] == [2, 2, 2, 2]


def test_hash_collisions_query_detects_mismatched_hash(spark, tmp_path):
    mismatched_row = make_registry_row(
        attempt(1), "COMPLETE", archive_sha256="0" * 64, invocation_id="first"
    )
    snapshot = {
        "monitored_jobs": [make_job()],
        "job_runs": [run(task(1), task(2))],
        "staged_files": make_staged_attempt(attempt(1))
        + make_staged_attempt(attempt(2)),
        "capture_registry": [
            mismatched_row,
            make_registry_row(attempt(2), "RETRYABLE_ERROR"),
        ],
        "invocations": [],
        "node_results": [],
    }
    for name, rows in snapshot.items():
        make_df(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    collisions = evidence.hash_collisions(spark, str(tmp_path))
    assert collect_tuples(collisions, "task_run_id", "stored_sha256", "error_code") == [
        (1, "0" * 64, "ARCHIVE_HASH_COLLISION")
    ]


def test_recovery_operations_are_idempotent(spark, tmp_path):
    newer_results = make_results_file(
        metadata=make_metadata("next"), results=[result("a"), result("b")]
    )
    sweeper = collector(
        spark,
        tmp_path,
        make_staged_attempt(attempt(1))
        + make_staged_attempt(attempt(2), results=newer_results),
    )
    ledger = sweeper.ledger
    inputs = make_jobs_and_runs(spark, 1, 2, days_ago=100)
    sweeper.publish()
    assert [recovery.backfill_staging(sweeper, *inputs).count() for _ in range(2)] == [
        2,
        0,
    ]

    archives = collect_dicts(ledger.archives.read())
    migrated_settings = replace(SETTINGS, results_schemas=("next",))
    outcomes = [
        recovery.reprocess_quarantine(ledger, migrated_settings) for _ in range(2)
    ]
    assert [collect_tuples(df, "capture_status", "total_nodes") for df in outcomes] == [
        [("COMPLETE", 2)],
        [],
    ]
    assert view(ledger, "node_health").count() == 3
    (quarantined,) = (row for row in archives if "/quarantine/" in row["path"])
    promoted = quarantined | {
        "path": quarantined["path"].replace("/quarantine/", "/raw/")
    }
    assert_same_rows(ledger.archives.read(), [*archives, promoted])
    audit = audits.verify_archive_integrity(
        ledger.archives.read(), ledger.registry.read(), SETTINGS
    )
    assert collect_tuples(audit, "verdict") == [
        ("INTACT",),
        ("INTACT",),
        ("UNREGISTERED",),
    ]

    nodes = collect_dicts(ledger.nodes.read())
    ledger.nodes.replace(ledger.nodes.read().filter("task_run_id = 2"))
    assert view(ledger, "node_health").count() == 2
    assert [
        recovery.restore_node_facts(ledger, SETTINGS).count() for _ in range(2)
    ] == [1, 0]
    assert_same_rows(view(ledger, "node_health"), nodes)


def test_conflicting_archive_at_raw_path_keeps_attempt_quarantined(spark, tmp_path):
    newer_results = make_results_file(metadata=make_metadata("next"))
    sweeper = collector(
        spark, tmp_path, make_staged_attempt(attempt(1), results=newer_results)
    )
    ledger = sweeper.ledger
    recovery.backfill_staging(sweeper, *make_jobs_and_runs(spark, 1, days_ago=100))
    ((archive_path,),) = collect_tuples(ledger.archives.read(), "path")
    conflicting_archive = make_entry(
        archive_path.replace("/quarantine/", "/raw/"), b"foreign"
    )
    ledger.archives.append(make_df(spark, "evidence_archives", [conflicting_archive]))
    tables_before = collect_ledger_tables(ledger)
    outcomes = recovery.reprocess_quarantine(
        ledger, replace(SETTINGS, results_schemas=("next",))
    )
    assert collect_tuples(outcomes, "capture_status", "error_code", "archive_path") == [
        ("QUARANTINED", "ARCHIVE_HASH_COLLISION", archive_path)
    ]
    for actual, expected in zip(collect_ledger_tables(ledger), tables_before):
        assert_same_rows(actual, expected)


def test_fact_audit_detects_changed_missing_extra_and_duplicate_facts(spark, tmp_path):
    results = make_results_file(results=[result("a"), result("b")])
    listing = [
        file
        for n in range(1, 5)
        for file in make_staged_attempt(attempt(n), results=results)
    ]
    listing += make_staged_attempt(attempt(5), results=make_results_file(results=[]))
    sweeper = collector(spark, tmp_path, listing)
    recovery.backfill_staging(
        sweeper, *make_jobs_and_runs(spark, *range(1, 6), days_ago=100)
    )
    _, invocations, nodes, _ = collect_ledger_tables(sweeper.ledger)
    build_by_id = {row["task_run_id"]: row for row in invocations}
    node_by_key = {(row["task_run_id"], row["unique_id"]): row for row in nodes}
    invocations = [
        build_by_id[1] | {"parser_version": "0.9"},
        build_by_id[3],
        build_by_id[3],
        build_by_id[5],
    ]
    invocations += [build_by_id[2], build_by_id[2] | {"command": "run"}]
    nodes = [
        node_by_key[1, "a"] | {"execution_seconds": 1.5000004},
        node_by_key[1, "b"],
    ]
    nodes += [
        node_by_key[2, "a"] | {"execution_seconds": 1.500001},
        node_by_key[2, "b"] | {"compile_seconds": 0},
    ]
    nodes += [
        node_by_key[3, "a"],
        node_by_key[3, "a"],
        *[node_by_key[3, "b"] | {"unique_id": "B"}] * 2,
    ]
    audit = fact_audit.audit_fact_integrity(
        fact_audit.parse_archived_builds(sweeper.ledger.archives.read(), SETTINGS),
        make_df(spark, "invocations", invocations),
        make_df(spark, "node_results", nodes),
    )
    assert collect_tuples(audit, "task_run_id", *audit.columns[-7:]) == [
        (1, "EQUAL", 2, 0, 0, 0, 0, True),
        (2, "CHANGED", 2, 0, 0, 2, 0, False),
        (3, "REPEATED", 2, 1, 1, 0, 2, False),
        (4, "MISSING", 2, 2, 0, 0, 0, False),
        (5, "EQUAL", 0, 0, 0, 0, 0, True),
    ]
