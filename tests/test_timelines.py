"""Tests for aggregating edge-case timeline slices and the views built on them."""

from datetime import timedelta

from runledger.operators import health, timelines
from runledger.plans.views import TIMELINE_VIEWS, Timelines, publish_health_views
from runledger.schemas import RECORD_TABLES
from runledger.sources.snapshot import Snapshot
from runledger.sources.tables import Namespace, parquet_table_ref
from tests.builders import NOW, SETTINGS, attempt, make_df, make_job, make_registry_row
from tests.comparing import collect_tuples


def timestamp_at(seconds):
    return (
        None
        if seconds is None
        else NOW - timedelta(days=1) + timedelta(seconds=seconds)
    )


def job_runs(spark, *slices):
    """Compute job run health from ``(run_id, start, end, result_state, termination_code)`` tuples."""
    rows = [
        ("1", " +1", run_id, timestamp_at(start), timestamp_at(end), *rest)
        for run_id, start, end, *rest in slices
    ]
    jobs_df = make_df(spark, "monitored_jobs", [make_job()])
    return timelines.job_run_health(
        make_df(spark, "job_timeline", rows), jobs_df, SETTINGS
    )


def test_non_integer_ids_are_filtered_out(spark):
    run_ids = [
        "7",
        "\t007 ",
        "+7",
        "7.0",
        "7e0",
        "run-7",
        "",
        None,
        "9" * 19,
        "\u0667",
        "7\x00",
    ]
    runs_df = job_runs(spark, *((run_id, 0, 1) for run_id in run_ids))
    assert collect_tuples(runs_df, "run_id", "active_seconds") == [(7, 3)]


def test_aggregates_end_time_duration_and_final_state(spark):
    runs_df = job_runs(
        spark,
        ("1", -400 * 86_400, 0, "FAILED"),
        ("1", 0.9, 10.1),
        ("1", 5, 15),
        ("2", 0, 10, "FAILED", "Z"),
        ("2", 0, 10, "SUCCEEDED", None),
        ("2", 0, 10, "SUCCEEDED", "A"),
        ("2", 20, None, "TIMED_OUT"),
        ("3", 0, None, None, "IGNORED"),
    )
    assert collect_tuples(
        runs_df,
        "run_id",
        "ended_at",
        "active_seconds",
        "result_state",
        "termination_code",
    ) == [
        (1, timestamp_at(15), 20, None, None),
        (2, timestamp_at(10), 30, "SUCCEEDED", "A"),
        (3, None, None, None, None),
    ]


def test_finds_duration_and_failure_alerts(spark):
    states = [(901, None), (901, "SKIPPED"), (900, "SUCCEEDED"), (901, "CANCELLED")]
    runs_df = job_runs(
        spark, *((str(run_id), 0, *state) for run_id, state in enumerate(states))
    )
    alerts_df = timelines.find_run_alerts(
        runs_df, make_df(spark, "monitored_jobs", [make_job()])
    )
    assert collect_tuples(alerts_df, "run_id", "alert") == [
        (0, "DURATION"),
        (3, "DURATION"),
        (3, "FAILURE"),
    ]


def test_evidence_joins_through_the_task_timeline(spark):
    runs_df = job_runs(
        spark, ("10", 0, 1, "FAILED"), ("11", 0, 1, "SUCCEEDED"), ("12", 0, 1)
    )
    task_timeline_df = make_df(
        spark,
        "task_timeline",
        [
            ("1", "1", "10", task_run_id, "build", timestamp_at(0))
            for task_run_id in "12"
        ],
    )
    tasks_df = timelines.task_run_health(
        task_timeline_df, make_df(spark, "monitored_jobs", [make_job()]), SETTINGS
    )
    registry_rows = [
        make_registry_row(attempt(1, run=run_id), "QUARANTINED") for run_id in (10, 11)
    ]
    evidence_df = health.run_health(
        make_df(spark, "capture_registry", registry_rows),
        make_df(spark, "invocations", []),
    )
    job_health_df = health.job_health(runs_df, tasks_df, evidence_df)
    assert collect_tuples(
        job_health_df, "job_run_id", "native_task_run_id", "evidence_status"
    ) == [
        (10, 1, "QUARANTINED"),
        (10, 2, "MISSING"),
        (11, None, "MISSING"),
        (12, None, "PENDING"),
    ]


def test_timeline_views_are_dropped_when_source_is_unreadable(
    spark, small_dir, tmp_path
):
    tables = Snapshot(spark, small_dir)
    namespace = Namespace(spark, str(tmp_path), "trial")
    table_refs = [parquet_table_ref(spark, tables.path(name)) for name in RECORD_TABLES]
    for source, is_readable in (
        (tables, True),
        (Snapshot(spark, str(tmp_path)), False),
    ):
        publish_health_views(namespace, table_refs, Timelines(source, SETTINGS))
        assert {
            spark.catalog.tableExists(f"trial.{name}") for name in TIMELINE_VIEWS
        } == {is_readable}
        assert "archive_path" not in spark.table("trial.run_health").columns
