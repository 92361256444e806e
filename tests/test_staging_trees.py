"""Tests for sweeps over real directory trees, accessed by mounted path or URI."""

import os
from dataclasses import replace
from itertools import count, islice
from pathlib import Path

import pytest
from pyarrow import fs

from runledger import Limits
from runledger.operators import staged
from runledger.plans.deployment import capture_build
from runledger.plans.sweep import Collector
from runledger.sources.ledger import Ledger
from runledger.sources.staging import FolderStaging, ScratchStagingArea, stage_files
from runledger.sources.storage import FileEntry, FileTree
from tests.builders import (
    SETTINGS,
    attempt,
    make_entry,
    folder,
    make_df,
    make_job,
    make_manifest_file,
    make_registry_row,
    make_results_file,
    run,
    task,
)
from tests.comparing import assert_same_rows, query_relation, collect_tuples
from tests.test_models import run_build

ARTIFACT_FILES = {
    "target/manifest.json": make_manifest_file().decode(),
    "target/run_results.json": make_results_file().decode(),
}
RUNS_SCHEMA = "workspace_id long, job_id long, job_run_id long"


@pytest.fixture
def remote(spark, tmp_path):
    """Return a ViewFS URI for ``tmp_path`` that only Spark can open."""
    mount_table = tmp_path.name.replace("_", "")
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./store", tmp_path.as_uri()
    )
    return f"viewfs://{mount_table}/store"


def test_staging_errors_are_isolated_per_job(spark, tmp_path):
    root = str(tmp_path / "staging")
    stage_files(spark, root, tuple(attempt(1).values()), ARTIFACT_FILES)
    for job_id in (2, 3, 999):
        os.makedirs(f"{root}/workspace_id=1/job_id={job_id}")
    (tmp_path / "staging/workspace_id=1/job_id=999/job_run_id=5").touch()
    (tmp_path / "staging/workspace_id=1/job_id=1/job_run_id=5").touch()
    (tmp_path / "staging/workspace_id=1/job_id=2/job_run_id=20").touch()
    os.symlink(tmp_path, f"{root}/workspace_id=1/job_id=3/job_run_id=030")

    ledger = Ledger(spark, str(tmp_path / "ledger"))
    not_produced_row = make_registry_row(attempt(7, job=3, run=30), "NOT_PRODUCED")
    ledger.registry.replace(make_df(spark, "capture_registry", [not_produced_row]))
    jobs = make_df(spark, "monitored_jobs", [make_job(job_id) for job_id in (1, 2, 3)])
    records = [run(task(n, root=root), run_id=10 * n, job_id=n) for n in (1, 2, 3)]
    sweeper = Collector(
        ledger, FolderStaging(spark, root), replace(SETTINGS, staging_root=root)
    )
    summary = sweeper.sweep(jobs, make_df(spark, "job_runs", records))
    assert collect_tuples(summary, "job_id", "captured") == [(1, 1)]
    sweeper.clean(jobs)
    states = collect_tuples(
        ledger.registry.read(), "job_id", "capture_status", "staging_cleanup_status"
    )
    assert states == [(1, "COMPLETE", "PENDING"), (3, "NOT_PRODUCED", "PENDING")]


def test_executors_list_and_read_only_requested_runs_from_uri(spark, tmp_path, plan_of):
    root = "store://bucket/staging"
    local_root = str(tmp_path)
    driver_pid = os.getpid()
    stage_files(
        spark,
        local_root,
        tuple(attempt(1).values()),
        ARTIFACT_FILES | {"target/manifest.json": ""},
    )
    for key in (
        attempt(2),
        attempt(3, run=11),
        attempt(4, job=2, run=20),
        attempt(5, job=9),
    ):
        os.makedirs(folder(key, local_root))

    def connect(uri):
        class RestrictedFileSystem(fs.SubTreeFileSystem):
            def get_file_info(self, selector):
                assert not selector.base_dir.endswith(("job_run_id=11", "job_id=9"))
                if selector.base_dir.endswith("job_run_id=20"):
                    raise PermissionError(selector.base_dir)
                return super().get_file_info(selector)

        assert uri == root and os.getpid() != driver_pid
        return RestrictedFileSystem(
            os.path.dirname(local_root), fs.LocalFileSystem()
        ), os.path.basename(local_root)

    staging = FolderStaging(spark, root, connect)
    scan_result = staging.survey(
        make_df(spark, RUNS_SCHEMA, [(1, 1, 10), (1, 2, 20), (1, 3, 30)])
    )
    assert collect_tuples(scan_result.faults) == [
        (1, 2, "STAGING_DIRECTORY_READ_ERROR")
    ]
    items = staged.staged_attempts(
        scan_result.entries, replace(SETTINGS, staging_root=root)
    )
    assert collect_tuples(
        staging.files(items, SETTINGS), "path", "entry_type", "content"
    ) == [
        (f"{folder(attempt(1), root)}/target/manifest.json", "file", b""),
        (
            f"{folder(attempt(1), root)}/target/run_results.json",
            "file",
            make_results_file(),
        ),
        (folder(attempt(2), root), "directory", None),
    ]

    batches = (
        spark.range(n).selectExpr("string(id) AS staging_path") for n in (2, 10**9)
    )
    small_plan, large_plan = (
        plan_of(staging.files(batch, SETTINGS)).splitlines() for batch in batches
    )
    assert len(small_plan) == len(large_plan)


def test_remote_tree_scan_and_audit_match_listing_table(
    spark, data_dir, tmp_path, remote
):
    for row in query_relation(data_dir, "staged_files"):
        path = Path(f"{tmp_path}{row['path']}")
        os.makedirs(
            path if row["entry_type"] == "directory" else path.parent, exist_ok=True
        )
        if row["entry_type"] == "symlink":
            path.symlink_to(tmp_path)
        elif row["entry_type"] == "file":
            with path.open("wb") as file:
                file.truncate(row["length"])
    settings = replace(SETTINGS, staging_root=remote + SETTINGS.staging_root)
    listing = FolderStaging(spark, settings.staging_root).listing()

    audit = query_relation(data_dir, "staging_folder_audit")
    expected = [row | {"folder_path": remote + row["folder_path"]} for row in audit]
    assert_same_rows(staged.folder_audit(listing, settings), expected)
    # Ignore entry counts: a listing table may include non-empty folders, which a tree walk omits.
    attempts = query_relation(data_dir, "staged_attempt_scan")
    expected = [
        a | {"staging_path": remote + a["staging_path"], "entries": 0} for a in attempts
    ]
    scanned = staged.staged_attempts(listing, settings).drop("entries")
    assert_same_rows(scanned.selectExpr("*", "0 AS entries"), expected)


def test_folder_audit_counts_direct_children_and_flags_errors(spark):
    run_prefix = f"{SETTINGS.staging_root}/workspace_id=1/job_id=1/job_run_id="
    listing = [
        make_entry(f"{run_prefix}1", b"no folder"),
        make_entry(f"{run_prefix}01", entry_type="directory"),
        make_entry(f"{run_prefix}1x/repair_count=0", b"no run"),
        make_entry(f"{run_prefix}2/repair_count=0", entry_type="symlink"),
        make_entry(
            f"{run_prefix}3/repair_count=0/task_run_id=4/execution_count=1/a/b/c/d",
            b"123",
        ),
        make_entry(f"{run_prefix}3/repair_count=0/task_run_id=4/notes", b"45"),
        *(
            make_entry(f"{run_prefix}3/{name}")
            for name in ("task_run_id=4", "logs/a", "logs/b")
        ),
        make_entry(f"{run_prefix}4", entry_type="unreadable"),
    ]
    settings = replace(SETTINGS, limits=Limits(folder_entries=2))
    audit = collect_tuples(
        staged.folder_audit(make_df(spark, "staged_files", listing), settings)
    )
    invalid_type = "STAGING_DIRECTORY_TYPE_INVALID"
    assert [(path.removeprefix(run_prefix), *rest) for path, *rest in audit] == [
        ("01", "RUN", 0, 0, 0, None),
        ("1", "RUN", 0, 0, 0, invalid_type),
        ("2", "RUN", 1, 0, 0, invalid_type),
        ("2/repair_count=0", "REPAIR", 0, 0, 0, invalid_type),
        ("3", "RUN", 3, 2, 5, "STAGING_DIRECTORY_LIMIT_EXCEEDED"),
        ("3/repair_count=0", "REPAIR", 1, 0, 5, None),
        ("3/repair_count=0/task_run_id=4", "TASK", 2, 1, 5, None),
        ("4", "RUN", 0, 0, 0, "STAGING_DIRECTORY_READ_ERROR"),
    ]


def test_folder_entries_are_listed_lazily():
    class InfiniteFileTree(FileTree):
        def children(self, folder):
            return (FileEntry(f"{folder}/{i}", "file", 0, 0) for i in count())

    leaves = InfiniteFileTree("/top", "/top").leaves(
        FileEntry("/top", "directory", 0, None), levels=None
    )
    assert [leaf.path for leaf in islice(leaves, 2)] == ["/top/0", "/top/1"]


def test_build_is_staged_captured_and_cleaned_on_remote_scratch(
    spark, tmp_path, remote
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    spark.conf.set("spark.checkpoint.dir", remote)
    result, *_ = run_build(spark, tmp_path, selection=["trips_model"])
    staging = ScratchStagingArea(spark)
    ledger = Ledger(spark, f"{remote}/ledger")
    assert staging.root.startswith(remote)
    unrelated_dir = stage_files(
        spark, staging.root, tuple(attempt(9, run=99).values()), ARTIFACT_FILES
    )
    jobs = make_df(spark, "monitored_jobs", [make_job()])
    runs = make_df(spark, "job_runs", [run(task(5, root=staging.root))])
    captured = capture_build(
        result, tuple(attempt(5).values()), staging, ledger, jobs, runs, SETTINGS
    )
    assert (
        collect_tuples(captured, "capture_status", "staging_cleanup_status")
        == [("COMPLETE", "DELETED")] * 4
    )
    remaining_dirs = [str(path.parents[1]) for path in tmp_path.rglob("manifest.json")]
    assert remaining_dirs == [unrelated_dir.replace(remote, str(tmp_path))]
