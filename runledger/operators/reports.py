"""The questions that operators ask of the health views day to day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    try_divide,
)

from runledger.functions.times import utc_month_start
from runledger.operators.health import CAPTURE_STATE_COLUMNS
from runledger.schemas import (
    ATTEMPT_KEY,
    JOB_KEY,
    NODE_COUNT_COLUMNS,
    RETRYABLE_STATUSES,
    RUN_KEY,
    STATUS_CLASSES,
)

STATUS_COLUMNS = [
    "upstream_result_state",
    "capture_status",
    "staging_cleanup_status",
    "invocation_status",
]
LOOKUP_ID_COLUMNS = ["job_run_id", "task_run_id"]


def get_recent_runs(runs: DataFrame, rows: int = 100) -> DataFrame:
    """The most recently captured rows of run health."""
    columns = [
        *STATUS_COLUMNS,
        "failed_nodes",
        "warning_nodes",
        "elapsed_seconds",
        "captured_at",
    ]
    newest = runs.orderBy(desc("captured_at"), *ATTEMPT_KEY).limit(rows)
    return newest.select(*ATTEMPT_KEY, *columns)


def latest_invocations(runs: DataFrame) -> DataFrame:
    """Each job's newest build. Every task keeps one row per job before the shuffle."""
    newest_first = map(desc, ["generated_at", "captured_at", *ATTEMPT_KEY[2:]])
    rank = row_number().over(Window.partitionBy(*JOB_KEY).orderBy(*newest_first))
    build = ["generated_at", "captured_at", "dbt_version", "adapter_type", "command"]
    return (
        runs.withColumn("rank", rank)
        .filter("rank = 1")
        .select(
            *ATTEMPT_KEY,
            *build,
            *STATUS_COLUMNS,
            "elapsed_seconds",
            *NODE_COUNT_COLUMNS,
        )
        .orderBy(desc("generated_at"), *JOB_KEY)
    )


def get_recent_jobs(jobs: DataFrame, rows: int = 100) -> DataFrame:
    """The most recently ended rows of job health."""
    ties = ["native_task_run_id", "repair_count", "execution_count", "invocation_id"]
    return jobs.orderBy(desc("ended_at"), *RUN_KEY, *ties, "capture_status").limit(rows)


def captures_needing_action(runs: DataFrame) -> DataFrame:
    """The attempts that are not both captured and cleaned, newest first."""
    return (
        runs.filter(
            "capture_status <> 'COMPLETE' OR staging_cleanup_status <> 'DELETED'"
        )
        .select(
            *ATTEMPT_KEY, "upstream_result_state", *CAPTURE_STATE_COLUMNS, "captured_at"
        )
        .orderBy(desc("captured_at"), *ATTEMPT_KEY)
    )


def problem_nodes(nodes: DataFrame) -> DataFrame:
    """The nodes that failed or warned, newest first."""
    columns = ["resource_type", "unique_id", "status", "failures", "execution_seconds"]
    return (
        nodes.filter(
            col("status").isin(STATUS_CLASSES["warning"] + STATUS_CLASSES["failed"])
        )
        .select(*ATTEMPT_KEY, *columns, "ingested_at")
        .orderBy(desc("ingested_at"), "unique_id", *ATTEMPT_KEY)
    )


def look_up_attempts(noted: DataFrame, registry: DataFrame) -> DataFrame:
    """The registry rows of each noted run and task run; only a ``match_count`` of 1 resolves it."""
    requests = noted.select(*LOOKUP_ID_COLUMNS).dropna().distinct()
    matches = registry.join(requests, LOOKUP_ID_COLUMNS, "left_semi")
    counts = requests.join(
        matches.groupBy(*LOOKUP_ID_COLUMNS).count(), LOOKUP_ID_COLUMNS, "left"
    )
    found = matches.withColumn("archive_path_recorded", isnotnull("archive_path"))
    rows = found.join(counts, LOOKUP_ID_COLUMNS).unionByName(
        counts.filter("count IS NULL"), allowMissingColumns=True
    )
    return rows.selectExpr(
        *ATTEMPT_KEY,
        "coalesce(count, 0) AS match_count",
        "upstream_result_state",
        "capture_status",
        "capture_error_code",
        "staging_cleanup_status",
        "archive_path_recorded",
        "archive_sha256",
        "archive_bytes",
        "file_count",
        "invocation_id",
        "parser_version",
    )


def compare_runs(review: DataFrame, runs: DataFrame) -> DataFrame:
    """Each labelled attempt of a review beside its run health, as FOUND or MISSING."""
    columns = [
        "generated_at",
        "captured_at",
        *STATUS_COLUMNS,
        "elapsed_seconds",
        *NODE_COUNT_COLUMNS,
    ]
    return _join_review(review, runs, columns).orderBy(
        "review_id", "phase_order", "captured_at"
    )


def compare_nodes(review: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each labelled attempt of a review beside its node health, as FOUND or MISSING."""
    names = ["resource_type", "node_name"]
    columns = [*names, "status", "execution_seconds", "failures", "rows_affected"]
    return _join_review(review, nodes, columns).orderBy(
        "review_id", "phase_order", *names
    )


def _join_review(review: DataFrame, view: DataFrame, columns: list[str]) -> DataFrame:
    found = view.select(*ATTEMPT_KEY, *columns, lit("FOUND").alias("found"))
    return review.join(found, ATTEMPT_KEY, "left").selectExpr(
        "review_id",
        "phase_order",
        "phase",
        "coalesce(found, 'MISSING') AS match_status",
        *columns,
    )


def status_histogram(registry: DataFrame) -> DataFrame:
    """Attempts per capture status, cleanup status and their error codes, largest first."""
    counts = registry.groupBy(*CAPTURE_STATE_COLUMNS).agg(count("*").alias("attempts"))
    return counts.orderBy(desc("attempts"))


def is_unresolved() -> Column:
    """Whether a registry row awaits a retry or a cleanup."""
    retried = col("capture_status").isin(RETRYABLE_STATUSES)
    return retried | (col("staging_cleanup_status") == "PENDING")


def count_unresolved(registry: DataFrame) -> DataFrame:
    """How many rows await a retry or a cleanup; a teardown is safe only at zero."""
    return registry.filter(is_unresolved()).agg(count("*").alias("unresolved"))


def compute_evidence_coverage(jobs: DataFrame) -> DataFrame:
    """Per job and month of job health: how many finished runs have all, or lack some, evidence."""
    runs = jobs.groupBy(*RUN_KEY, "started_at", "result_state").agg(
        expr("bool_and(evidence_status = 'COMPLETE') AS covered"),
        expr("bool_or(evidence_status IN ('MISSING', 'NOT_PRODUCED')) AS missing"),
    )
    finished = isnotnull("result_state")
    months = runs.groupBy(
        *JOB_KEY, utc_month_start(col("started_at")).alias("run_month")
    ).agg(
        count("*").alias("runs"),
        count_if(finished).alias("finished_runs"),
        count_if(finished & col("covered")).alias("covered_runs"),
        count_if(finished & col("missing")).alias("missing_runs"),
    )
    return months.withColumn("coverage", try_divide("covered_runs", "finished_runs"))
