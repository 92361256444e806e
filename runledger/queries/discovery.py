"""Pre-capture discovery queries over run history, staging, collector state and the backlog."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from runledger.operators import (
    backlog,
    cleanup,
    health,
    history,
    reconcile,
    staged,
    triage,
)
from runledger.plans.discovery import Discovery, discover, list_runs
from runledger.schemas import ATTEMPT_KEY, JOB_KEY, TASK_KEY
from runledger.sources.snapshot import Snapshot
from runledger.sources.staging import Survey

APPROVED_WINDOW = datetime(2026, 1, 1, tzinfo=UTC), datetime(2026, 2, 1, tzinfo=UTC)


def run_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List finished build tasks and their state within each monitored job's lookback window."""
    tasks = _load_task_runs(Snapshot(spark, data_dir)).filter("in_tasks")
    return tasks.select(
        *TASK_KEY, "start_time", "attempt_number", "upstream_result_state", "error_code"
    )


def instrumented_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the finished build tasks that were configured to stage their artifacts."""
    tasks = _load_task_runs(Snapshot(spark, data_dir)).filter("in_tasks")
    return tasks.select(*TASK_KEY, "is_instrumented")


def repair_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each finished build task's attempt key from run history alone."""
    return history.join_repairs_asof(_load_task_runs(Snapshot(spark, data_dir))).select(
        *ATTEMPT_KEY
    )


def known_task_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the task runs that may stage files for each finished run."""
    return _load_task_runs(Snapshot(spark, data_dir)).select(
        *TASK_KEY, "in_tasks", "in_repair_history"
    )


def runs_in_window(
    spark: SparkSession,
    data_dir: str,
    window: tuple[datetime, datetime] = APPROVED_WINDOW,
) -> DataFrame:
    """Find each job's successful one-time runs in a time window. Exactly one is expected."""
    return history.rank_runs_in_window(Snapshot(spark, data_dir)["job_runs"], *window)


def staged_attempt_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attempt directories in staging and flag invalid or duplicate keys."""
    tables = Snapshot(spark, data_dir)
    return staged.staged_attempts(tables["staged_files"], tables.settings)


def staging_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged run, repair and task directory sizes, flagging invalid or oversized ones."""
    tables = Snapshot(spark, data_dir)
    return staged.folder_audit(tables["staged_files"], tables.settings)


def correlate_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match every staged attempt to a finished run and a known task run."""
    return discover_from_snapshot(Snapshot(spark, data_dir)).folders.drop(
        "task_key", "start_time"
    )


def terminal_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each registry row of a monitored job as terminal or retryable."""
    return _load_monitored_state(Snapshot(spark, data_dir)).select(
        *ATTEMPT_KEY,
        "task_key",
        "upstream_result_state",
        "capture_status",
        "captured_at",
        "staging_cleanup_status",
        "is_terminal",
    )


def sweep_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find errors in the settings, registry, run history or staging that block a job's sweep."""
    return discover_from_snapshot(Snapshot(spark, data_dir)).findings()


def evidence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished, instrumented build tasks with missing evidence."""
    return discover_from_snapshot(Snapshot(spark, data_dir)).gaps()


def pending_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged attempts awaiting capture, either new or due for a retry."""
    pending = discover_from_snapshot(Snapshot(spark, data_dir)).pending()
    return pending.select(
        *ATTEMPT_KEY,
        "work_kind",
        "start_time",
        "last_attempted_at",
        "upstream_result_state",
    )


def sweep_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one sweep's work items for each job that passed preflight, up to its batch limit."""
    discovery = discover_from_snapshot(Snapshot(spark, data_dir)).materialized()
    batch = backlog.select_sweep_batch(discovery.items(), discovery.sound_jobs())
    return batch.select(*ATTEMPT_KEY, "work_kind", "queue_position")


def cleanup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List staging directories eligible for deletion and rows with an invalid cleanup state."""
    tables = Snapshot(spark, data_dir)
    return cleanup.build_cleanup_worklist(
        _load_monitored_state(tables), tables.settings
    ).orderBy(*ATTEMPT_KEY)


def collector_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's backlog size and the number of sweeps needed to clear it."""
    tables = Snapshot(spark, data_dir)
    discovery = discover_from_snapshot(tables).materialized()
    worklist = cleanup.build_cleanup_worklist(
        _load_monitored_state(tables), tables.settings
    )
    return backlog.summarize_backlog(
        discovery.jobs, discovery.items(), worklist, discovery.findings()
    )


def source_failure_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report evidence, failed nodes and recovery for each failed build task, regardless of age."""
    tables = Snapshot(spark, data_dir)
    discovery = discover_from_snapshot(tables)
    runs = history.filter_finished_runs(
        tables["job_runs"], discovery.jobs, tables.settings
    )
    return triage.triage_failures(
        history.extract_task_runs(runs, tables.settings),
        discovery.listed,
        discovery.findings(),
        tables["capture_registry"],
        health.node_health(*tables.records()),
    )


def discover_from_snapshot(tables: Snapshot) -> Discovery:
    """Run discovery against a snapshot's tables."""
    jobs = tables["monitored_jobs"]
    settings = tables.settings
    listed_runs = list_runs(jobs, tables["job_runs"], settings)
    return discover(
        jobs, listed_runs, Survey(tables["staged_files"]), tables.records(), settings
    )


def _load_task_runs(tables: Snapshot) -> DataFrame:
    runs = history.filter_runs_in_lookback(
        tables["job_runs"], tables["monitored_jobs"], tables.settings
    )
    return history.extract_task_runs(runs, tables.settings)


def _load_monitored_state(tables: Snapshot) -> DataFrame:
    registry, invocations, nodes = tables.records()
    monitored_registry = registry.join(tables["monitored_jobs"], JOB_KEY, "left_semi")
    return reconcile.with_terminal_flag(monitored_registry, invocations, nodes)
