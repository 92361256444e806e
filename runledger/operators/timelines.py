"""Aggregate the scheduler's timeline slices into one row per run.

The time span and final state come from a single aggregation that supports partial aggregation, so
runs with many slices are reduced before the shuffle and the same code works for streaming.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    unix_micros,
)

from runledger.functions.rules import first_match
from runledger.functions.statements import select_list, query_dataframes
from runledger.functions.text import parse_numeric_id_sql
from runledger.schemas import JOB_KEY, RUN_KEY, TASK_KEY
from runledger.settings import Settings

JOB_RUN_KEY = [*JOB_KEY, "run_id"]
# Aggregates for a run's start time, end time and total slice duration in seconds.
SPAN_AGGREGATES = {
    "started_at": "min(period_start_time)",
    "ended_at": "max(period_end_time)",
    "active_seconds": "sum(unix_timestamp(period_end_time) - unix_timestamp(period_start_time))",
}
STREAM_SALT_BUCKETS = 64


@dataclass(frozen=True)
class TimelineSpec:
    """A scheduler timeline table and the SQL that aggregates its slices into one row per run.

    ``ids`` maps each numeric ID to its source string column. ``labels`` are additional join keys
    for matching monitored jobs, and ``outcome`` lists the columns describing a run's final state.
    """

    table: str
    ids: dict[str, str]
    labels: list[str]
    outcome: list[str]

    def recent_sql(self, timeline: str, since: datetime) -> str:
        """Return SQL selecting slices that start at or after ``since`` and have numeric IDs."""
        id_exprs = ", ".join(
            f"{parse_numeric_id_sql(source)} AS {name}"
            for name, source in self.ids.items()
        )
        other_columns = ", ".join(
            [*self.labels, "period_start_time", "period_end_time", *self.outcome]
        )
        # The inline() generator ensures each ID is parsed once, not re-evaluated in the filter.
        return f"""
            SELECT * FROM (
                SELECT inline(array(struct({id_exprs}))), {other_columns} FROM {timeline}
                WHERE period_start_time >= TIMESTAMP '{since.isoformat()}')
            WHERE {" AND ".join(f"{name} IS NOT NULL" for name in self.ids)}"""

    def monitored_sql(self, slices: str, jobs: str, *salt_columns: str) -> str:
        """Return SQL that semi-joins slices to the given jobs."""
        join_keys = ", ".join([*JOB_KEY, *self.labels, *salt_columns])
        return f"SELECT * FROM {slices} slice SEMI JOIN {jobs} job USING ({join_keys})"

    def folded_sql(self, slices: str) -> str:
        """Return SQL that aggregates slices into one row per run with its time span and outcome.

        The outcome comes from the latest-ending slice that has a result, with ties broken by the
        greatest outcome values. It is null while the run is in progress.
        """
        key = ", ".join([*self.ids, *self.labels])
        outcome_columns = ", ".join(self.outcome)
        return f"""
            SELECT {key}, {", ".join(SPAN_AGGREGATES)}, {select_list("ending", self.outcome)} FROM (
                SELECT {key}, {", ".join(f"{sql} AS {name}" for name, sql in SPAN_AGGREGATES.items())},
                    max(if(result_state IS NULL, NULL, struct(period_end_time, {outcome_columns}))) AS ending
                FROM {slices} GROUP BY {key})"""


JOB_TIMELINE = TimelineSpec(
    "job_timeline",
    {name: name for name in JOB_RUN_KEY},
    [],
    ["result_state", "termination_code", "trigger_type", "run_type"],
)
TASK_TIMELINE = TimelineSpec(
    "task_timeline",
    {name: name for name in RUN_KEY} | {"task_run_id": "run_id"},
    ["task_key"],
    ["result_state", "termination_code", "termination_type"],
)


def get_job_slices(
    timeline: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return recent slices of monitored jobs, dropping those with non-numeric IDs."""
    return _get_slices(JOB_TIMELINE, timeline, jobs, settings)


def get_task_slices(
    timeline: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return recent slices of monitored jobs' build tasks, dropping those with non-numeric IDs."""
    return _get_slices(TASK_TIMELINE, timeline, jobs, settings)


def _get_slices(
    spec: TimelineSpec, timeline: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Select recent monitored slices. AQE handles batch join skew; streams are salted by run."""
    slices = query_dataframes(
        partial(spec.recent_sql, since=settings.timeline_start), timeline
    )
    if not slices.isStreaming:
        return query_dataframes(spec.monitored_sql, slices, jobs)
    slices = slices.withColumn(
        "salt", pmod(F.hash(*spec.ids), lit(STREAM_SALT_BUCKETS))
    )
    jobs = jobs.withColumn(
        "salt", explode(sequence(lit(0), lit(STREAM_SALT_BUCKETS - 1)))
    )
    return query_dataframes(
        lambda *names: spec.monitored_sql(*names, "salt"), slices, jobs
    ).drop("salt")


def job_run_health(
    timeline: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per recent run of a monitored job."""
    return query_dataframes(
        JOB_TIMELINE.folded_sql, get_job_slices(timeline, jobs, settings)
    )


def task_run_health(
    timeline: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per recent run of a monitored job's build task."""
    return query_dataframes(
        TASK_TIMELINE.folded_sql, get_task_slices(timeline, jobs, settings)
    )


def find_run_alerts(job_runs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return one row per run and alert: FAILURE if it failed, DURATION if it ran too long."""
    alerts = expr("""array(
            if(result_state NOT IN ('SUCCEEDED', 'SKIPPED'), 'FAILURE', NULL),
            if(active_seconds > duration_warning_seconds
                AND result_state IS DISTINCT FROM 'SKIPPED', 'DURATION', NULL))""")
    run_alerts = job_runs.join(jobs, JOB_KEY).withColumn("alert", explode(alerts))
    return run_alerts.filter("alert IS NOT NULL").select(
        *JOB_RUN_KEY, "alert", "started_at", "active_seconds", "result_state"
    )


def aggregate_evidence_times(slices: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each build task run's finished flag, end time and first capture time.

    The inputs are unioned and aggregated rather than joined, so either stream may arrive first.
    """
    events = slices.select(*TASK_KEY, "period_end_time", "result_state").unionByName(
        registry.select(*TASK_KEY, "captured_at"), allowMissingColumns=True
    )
    return events.groupBy(*TASK_KEY).agg(
        bool_or(isnotnull("result_state")).alias("finished"),
        F.max("period_end_time").alias("ended_at"),
        F.min("captured_at").alias("first_captured_at"),
    )


def find_late_evidence(
    evidence_times: DataFrame,
    settings: Settings,
    grace_period: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return finished task runs that were captured LATE or are MISSING after the grace period."""
    deadline = unix_micros("ended_at") + grace_period // timedelta(microseconds=1)
    is_overdue = (
        unix_micros(coalesce("first_captured_at", lit(settings.now))) > deadline
    )
    verdict = first_match(("first_captured_at IS NULL", "MISSING"), default="LATE")
    return evidence_times.filter(col("finished") & is_overdue).select(
        *TASK_KEY, "ended_at", "first_captured_at", verdict.alias("verdict")
    )
