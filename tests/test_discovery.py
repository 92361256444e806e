"""Edge-case tests for run history, staging, backlog scheduling and cleanup rules."""

import os
from dataclasses import replace
from datetime import timedelta

import pytest

from runledger import Limits
from runledger.errors import LedgerError
from runledger.operators import backlog, cleanup, history
from runledger.operators.staged import (
    extract_attempt_entries,
    staged_attempts,
    read_staged_pairs,
)
from runledger.plans.discovery import discover, list_runs
from runledger.sources.snapshot import read_table
from runledger.sources.staging import FolderStaging, Survey, stage_files
from tests.builders import (
    NOW,
    SETTINGS,
    attempt,
    make_entry,
    folder,
    make_df,
    make_job,
    make_registry_row,
    run,
    make_staged_attempt,
    task,
)
from tests.comparing import assert_same_rows, collect_tuples


def run_discovery(spark, runs, listing=(), registry=(), jobs=(make_job(),)):
    ledger_dfs = [make_df(spark, "capture_registry", registry)]
    ledger_dfs += [make_df(spark, name, []) for name in ("invocations", "node_results")]
    inputs = zip(("monitored_jobs", "job_runs", "staged_files"), (jobs, runs, listing))
    jobs_df, runs_df, entries_df = (make_df(spark, name, rows) for name, rows in inputs)
    listed_runs = list_runs(jobs_df, runs_df, SETTINGS)
    return discover(jobs_df, listed_runs, Survey(entries_df), ledger_dfs, SETTINGS)


def test_result_state_is_normalised(spark):
    def make_termination_fields(code):
        return {"state": None, "status": {"termination_details": {"code": code}}}

    cases = [
        ({"state": {"result_state": "\u2003 Failed\t\n"}}, "failed"),
        ({"state": {"result_state": "TIMED_OUT"}}, "timed_out"),
        (
            make_termination_fields("SUCCESS") | {"state": {"result_state": ""}},
            "unknown",
        ),
        ({"state": {"result_state": "a\x01b"}}, "unknown"),
        ({"state": {"result_state": "x" * 129}}, "unknown"),
        (make_termination_fields("RUN_EXECUTION_ERROR"), "failed"),
        (make_termination_fields(" Cancelled"), "canceled"),
        (make_termination_fields("CLUSTER_ERROR"), "cluster_error"),
        ({"state": None}, "unknown"),
    ]
    job_run = run(
        *(
            task(task_run_id, **overrides)
            for task_run_id, (overrides, _) in enumerate(cases)
        )
    )
    states = collect_tuples(
        run_discovery(spark, [job_run]).tasks, "task_run_id", "upstream_result_state"
    )
    assert states == [
        (task_run_id, state) for task_run_id, (_, state) in enumerate(cases)
    ]


def test_lists_only_finished_runs_within_lookback_window(spark):
    runs = [
        run(task(1), run_id=1, days_ago=59),
        run(task(2), run_id=2, days_ago=59.0001),
        run(task(3), run_id=3, start_time=None),
        run(task(4), run_id=4, state={"life_cycle_state": "RUNNING"}),
        run(task(5), run_id=5, job_id=2),
        run(None, task(None), task(6, task_key="Build"), run_id=6),
        run(run_id=7, tasks=None),
    ]
    assert collect_tuples(run_discovery(spark, runs * 2).tasks, "task_run_id") == [(1,)]


def test_asof_join_assigns_repair_count_to_each_attempt(spark):
    tasks = [task(7, 5), task(9, 2), task(7, None), task(8, 1), task(6, -1)]
    repairs = [
        {"task_run_ids": [7]},
        None,
        {"task_run_ids": [9, None, 50]},
        {"task_run_ids": [6]},
    ]
    attempt_keys_df = history.join_repairs_asof(
        run_discovery(spark, [run(*tasks, repair_history=repairs)]).tasks
    )
    expected = [(7, 0, 1), (8, 0, 2), (9, 2, 3)]
    assert (
        collect_tuples(
            attempt_keys_df, "task_run_id", "repair_count", "execution_count"
        )
        == expected
    )


def test_reads_run_history_from_json_lines(spark, tmp_path):
    runs_df = make_df(
        spark, "job_runs", [run(task(2**60 + 1), None, repair_history=[None])]
    )
    runs_df.write.json(str(tmp_path / "runs"))
    loaded_df = read_table(spark, "job_runs", str(tmp_path / "runs"), "json")
    assert loaded_df.collect() == runs_df.collect()


def test_gap_suppression_rules(spark):
    listing = [
        make_entry(folder(attempt(1, execution=9)), entry_type="directory"),
        make_entry(folder(attempt(2)).rpartition("/")[0], entry_type="directory"),
    ]
    registry = [
        make_registry_row(attempt(3, repair=4), "NOT_PRODUCED"),
        make_registry_row(
            attempt(4), "COMPLETE", archive_sha256="a", invocation_id="lost"
        ),
    ]
    split_command = {"commands": task(5)["dbt_task"]["commands"][0].split()}
    job_run = run(
        *map(task, range(1, 5)), task(5, dbt_task=split_command), task(6, dbt_task=None)
    )
    assert collect_tuples(
        run_discovery(spark, [job_run], listing, registry).gaps(), "task_run_id"
    ) == [(2,), (4,)]


def test_sweep_batch_prioritises_gaps_then_new_attempts_then_oldest_retries(spark):
    listing = [
        row
        for task_run_id in (11, 12, 13)
        for row in make_staged_attempt(attempt(task_run_id))
    ]
    registry = [
        make_registry_row(attempt(11), "RETRYABLE_ERROR", captured_at=NOW),
        make_registry_row(
            attempt(12), "UPLOAD_FAILED", captured_at=NOW - timedelta(hours=1)
        ),
    ]
    jobs = [make_job(max_task_runs_per_sweep=3)]
    discovery = run_discovery(
        spark, [run(*map(task, range(11, 15)))], listing, registry, jobs
    ).materialized()
    batch_df = backlog.select_sweep_batch(discovery.items(), discovery.jobs)
    assert collect_tuples(batch_df, "queue_position", "task_run_id") == [
        (1, 14),
        (2, 13),
        (3, 12),
    ]
    schedule_df = backlog.schedule_sweeps(discovery.items(), discovery.jobs)
    assert collect_tuples(schedule_df, "task_run_id", "sweep_number") == [
        (11, 2),
        (12, 1),
        (13, 1),
        (14, 1),
    ]


def test_errors_are_isolated_per_job(spark):
    jobs = [
        make_job(1),
        make_job(2, lookback_days=60),
        make_job(3, task_key="a b"),
        make_job(4),
        make_job(5),
        make_job(6),
    ]
    runs = [run(task(1), task(2, -1))]
    listing = make_staged_attempt(attempt(99)) + [
        make_entry(folder(attempt(1)), entry_type="symlink")
    ]
    registry = [
        make_registry_row(attempt(1, job=job_id), "NOT_PRODUCED")
        for job_id in (4, 4, 7, 7)
    ]
    registry.append(
        make_registry_row(
            attempt(1, job=5), "COMPLETE", staging_cleanup_status="deleted"
        )
    )
    discovery = run_discovery(spark, runs, listing, registry, jobs)
    assert collect_tuples(discovery.findings(), "job_id", "error_code") == [
        (1, "RUN_IDENTIFIER_INVALID"),
        (1, "STAGING_DIRECTORY_TYPE_INVALID"),
        (1, "STAGING_TASK_RUN_UNCORRELATED"),
        (2, "RUNTIME_PARAMETER_INVALID"),
        (3, "STORAGE_IDENTIFIER_INVALID"),
        (4, "DUPLICATE_REGISTRY_KEY"),
        (5, "STAGING_CLEANUP_STATE_INVALID"),
    ]


def test_parses_attempt_keys_from_folder_names(spark):
    path_prefix = folder(attempt(1)).removesuffix("1")
    suffixes = ["1", "0" * 30 + "1", "0", "2147483648", "-1", "\u0661", "1.bak", "2\n"]
    listing_df = make_df(
        spark,
        "staged_files",
        [make_entry(f"{path_prefix}{suffix}/log") for suffix in suffixes],
    )
    assert collect_tuples(
        staged_attempts(listing_df, SETTINGS), "execution_count", "error_code"
    ) == [
        (None, "RUN_IDENTIFIER_INVALID"),
        (0, None),
        (1, "DUPLICATE_ATTEMPT_STAGING"),
        (1, "DUPLICATE_ATTEMPT_STAGING"),
    ]
    assert collect_tuples(
        read_staged_pairs(listing_df, SETTINGS), "execution_count"
    ) == [(0,)]


def test_reports_first_error_for_each_staged_pair(spark):
    def make_pair_entries(task_run_id, manifest_fields, results_fields):
        file_specs = zip(("manifest", "run_results"), (manifest_fields, results_fields))
        return [
            make_entry(f"{folder(attempt(task_run_id))}/target/{name}.json", **fields)
            for name, fields in file_specs
        ]

    six_byte_file = {"content": b"123456"}
    listing = [
        *make_pair_entries(1, {"content": b""}, six_byte_file),
        *make_pair_entries(2, {"length": 3}, {"entry_type": "symlink"}),
        *make_pair_entries(3, six_byte_file, {"entry_type": "directory"}),
        *make_pair_entries(4, six_byte_file, {"length": 11}),
        *make_pair_entries(5, six_byte_file | {"length": 5}, six_byte_file),
        *make_pair_entries(6, six_byte_file, six_byte_file),
        make_entry(f"{folder(attempt(7))}/target", b"x"),
        make_entry(f"{folder(attempt(8))}/manifest.json", b"{}"),
    ]
    low_limit_settings = replace(SETTINGS, limits=Limits(archive_bytes=10))
    pairs_df = read_staged_pairs(
        make_df(spark, "staged_files", listing), low_limit_settings
    )
    error_suffixes = "READ_ERROR TYPE_INVALID SIZE_INVALID CHANGED_DURING_READ SIZE_INVALID TYPE_INVALID"
    assert [
        row[1:]
        for row in collect_tuples(pairs_df, "task_run_id", "manifest", "error_code")
    ] == [
        (b"", None),
        *(
            (None, f"STAGED_ARTIFACT_{suffix}")
            for suffix in [*error_suffixes.split(), "NOT_PRODUCED"]
        ),
    ]


def test_cleanup_flags_folders_that_are_unsafe_to_delete(spark):
    listing = [
        make_entry(f"{folder(attempt(1))}/a/b/file"),
        make_entry(f"{folder(attempt(2))}/a/b/c", entry_type="directory"),
        make_entry(f"{folder(attempt(3))}/a/b/c/link", entry_type="symlink"),
        *(make_entry(f"{folder(attempt(4))}/{name}") for name in "abc"),
        make_entry(folder(attempt(5))),
    ]
    entries_df = extract_attempt_entries(
        make_df(spark, "staged_files", listing), SETTINGS
    )
    validated_df = cleanup.validate_folders(
        entries_df, Limits(cleanup_depth=2, cleanup_entries=2)
    )
    error_suffixes = [
        "DEPTH_EXCEEDED",
        "TYPE_INVALID",
        "ENTRY_LIMIT_EXCEEDED",
        "TYPE_INVALID",
    ]
    expected = [None, *(f"STAGING_CLEANUP_{suffix}" for suffix in error_suffixes)]
    assert [
        error_code
        for _, error_code in collect_tuples(validated_df, "staging_path", "fault")
    ] == expected


def test_filesystem_listing_includes_empty_files_empty_folders_and_symlinks(
    spark, tmp_path
):
    root = str(tmp_path)
    files = {
        "target/manifest.json": "",
        "target/run_results.json": "{}",
        "target/log": "unread",
    }
    first_attempt_dir = stage_files(spark, root, tuple(attempt(1).values()), files)
    os.makedirs(folder(attempt(2), root))
    os.makedirs(f"{folder(attempt(3), root)}/target")
    os.symlink(
        f"{first_attempt_dir}/target/log",
        f"{folder(attempt(3), root)}/target/manifest.json",
    )
    staging = FolderStaging(spark, root)
    settings = replace(SETTINGS, staging_root=root)
    survey = staging.survey(make_df(spark, "capture_registry", [attempt(1)]))
    listing_df = staging.files(staged_attempts(survey.entries, settings), settings)
    assert collect_tuples(listing_df, "content") == [
        (None,),
        (None,),
        (None,),
        (b"",),
        (b"{}",),
    ]
    null_artifacts = {"manifest": None, "results": None}
    assert_same_rows(
        read_staged_pairs(listing_df, settings),
        [
            attempt(1) | {"manifest": b"", "results": b"{}", "error_code": None},
            attempt(2)
            | null_artifacts
            | {"error_code": "STAGED_ARTIFACT_NOT_PRODUCED"},
            attempt(3)
            | null_artifacts
            | {"error_code": "STAGED_ARTIFACT_TYPE_INVALID"},
        ],
    )


def test_rejects_symlinked_parent_directory_and_missing_staging_root(spark, tmp_path):
    os.symlink(tmp_path, tmp_path / "workspace_id=1")
    runs_df = make_df(spark, "capture_registry", [attempt(1), attempt(2, job=2)])
    errors_df = FolderStaging(spark, str(tmp_path)).survey(runs_df).faults
    assert collect_tuples(errors_df) == [
        (1, job_id, "STAGING_DIRECTORY_TYPE_INVALID") for job_id in (1, 2)
    ]
    with pytest.raises(LedgerError, match="STAGING_DIRECTORY_READ_ERROR"):
        FolderStaging(spark, str(tmp_path / "not-mounted")).survey(runs_df)
