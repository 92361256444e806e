"""Build the capture backlog, run preflight checks on jobs and prioritize work for each sweep."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from runledger.functions.rules import first_match
from runledger.functions.text import is_valid_label
from runledger.operators.history import join_repairs_asof
from runledger.operators.ranking import with_position
from runledger.schemas import (
    ATTEMPT_KEY,
    CLEANUP_STATUSES,
    JOB_KEY,
    RETRYABLE_STATUSES,
    TASK_KEY,
)
from runledger.settings import MAX_LOOKBACK_DAYS, MAX_SWEEP_BUDGET, STORAGE_NAME_PATTERN

BUDGET_COLUMN = "max_task_runs_per_sweep"

# Priority order: gaps (so that missing evidence is never starved), then new work, then retries,
# least recently attempted first. Only staged attempts use the task run ID as a tiebreaker before
# the attempt key.
QUEUE_RANKS = {
    "kind_rank": "array_position(array('GAP', 'UNSEEN', 'RETRY'), work_kind)",
    "task_rank": "if(work_kind = 'GAP', 0, task_run_id)",
}
QUEUE_ORDER = [
    "kind_rank",
    "last_attempted_at",
    "start_time",
    "task_rank",
    *ATTEMPT_KEY[2:],
]


def aggregate_attempt_records(registry_state: DataFrame) -> DataFrame:
    """Aggregate registry rows to one discovery record per attempt key; requires ``is_terminal``."""
    return registry_state.groupBy(*ATTEMPT_KEY).agg(
        bool_or("is_terminal").alias("is_terminal"),
        F.max("captured_at").alias("last_attempted_at"),
        expr("max(nullif(archive_sha256, '')) AS stored_sha256"),
    )


def find_evidence_gaps(
    tasks: DataFrame, folders: DataFrame, attempt_records: DataFrame
) -> DataFrame:
    """Return the instrumented build tasks that have no staging folder and no terminal record.

    The anti join is on the task run rather than the full attempt key, so an attempt that was
    cleaned up cannot reappear as a gap.
    """
    known_tasks_df = folders.select(*TASK_KEY).union(
        attempt_records.filter("is_terminal").select(*TASK_KEY)
    )
    return (
        join_repairs_asof(tasks)
        .filter("is_instrumented")
        .join(known_tasks_df.distinct(), TASK_KEY, "left_anti")
        .select(*ATTEMPT_KEY, "task_key", "start_time", "upstream_result_state")
    )


def pending_attempts(
    correlated_folders: DataFrame, attempt_records: DataFrame
) -> DataFrame:
    """Return the correlated folders without a terminal record as UNSEEN or RETRY work items."""
    return (
        correlated_folders.filter("verdict = 'CORRELATED'")
        .join(attempt_records, ATTEMPT_KEY, "left")
        .filter("is_terminal IS NOT TRUE")
        .withColumn("work_kind", expr("if(is_terminal IS NULL, 'UNSEEN', 'RETRY')"))
        .drop("verdict", "is_terminal")
    )


def build_work_items(gaps: DataFrame, pending_attempts: DataFrame) -> DataFrame:
    """Union gaps and pending attempts into one backlog; gaps have a null ``staging_path``."""
    return pending_attempts.unionByName(
        gaps.withColumn("work_kind", lit("GAP")), allowMissingColumns=True
    )


def filter_retryable_items(batch: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the batch items whose result could still change on a retry.

    These are the items that ended in a retryable status, and those with a registered archive for
    which this run produced no facts.
    """
    joined_df = batch.join(
        outcomes.select(*ATTEMPT_KEY, "capture_status"), ATTEMPT_KEY, "left"
    )
    is_missing_facts = expr(
        "stored_sha256 IS NOT NULL AND NOT capture_status <=> 'COMPLETE'"
    )
    return joined_df.filter(
        col("capture_status").isin(RETRYABLE_STATUSES) | is_missing_facts
    )


def find_registry_errors(registry: DataFrame) -> DataFrame:
    """Return the job key and ``error_code`` for each duplicate key or unknown cleanup status."""
    has_invalid_status = ~col("staging_cleanup_status").isin(CLEANUP_STATUSES)
    error_codes = array(
        when(count("*") > 1, "DUPLICATE_REGISTRY_KEY"),
        when(bool_or(has_invalid_status), "STAGING_CLEANUP_STATE_INVALID"),
    )
    errors_df = registry.groupBy(*ATTEMPT_KEY).agg(error_codes.alias("faults"))
    return errors_df.select(*JOB_KEY, explode("faults").alias("error_code")).dropna()


def run_preflight_checks(
    jobs: DataFrame, tasks: DataFrame, correlated_folders: DataFrame, errors: DataFrame
) -> DataFrame:
    """Return one row per monitored job and sweep-blocking error, including the given ``errors``."""
    has_valid_parameters = (
        col("lookback_days").between(1, MAX_LOOKBACK_DAYS)
        & col(BUDGET_COLUMN).between(1, MAX_SWEEP_BUDGET)
        & is_valid_label(col("task_key"))
    )
    settings_error = first_match(
        (~has_valid_parameters, "RUNTIME_PARAMETER_INVALID"),
        (
            ~col("task_key").rlike(rf"\A{STORAGE_NAME_PATTERN}\z"),
            "STORAGE_IDENTIFIER_INVALID",
        ),
    )
    findings_df = (
        jobs.select(*JOB_KEY, settings_error.alias("error_code"))
        .union(errors)
        .union(tasks.select(*JOB_KEY, "error_code"))
        .union(correlated_folders.select(*JOB_KEY, "verdict"))
        .filter("error_code NOT IN ('CORRELATED', 'UNLISTED')")
    )
    return findings_df.distinct().join(jobs.select(*JOB_KEY), JOB_KEY)


def select_sweep_batch(work_items: DataFrame, jobs: DataFrame) -> DataFrame:
    """Select each given job's top-priority items up to its budget, adding ``queue_position``.

    No valid job's budget exceeds ``MAX_SWEEP_BUDGET``. Filtering on that constant first lets Spark
    apply a window group limit in each task before the shuffle, however large a job's backlog is.
    """
    position = row_number().over(Window.partitionBy(*JOB_KEY).orderBy(*QUEUE_ORDER))
    ranked_df = _with_queue_ranks(work_items).withColumn("queue_position", position)
    return (
        ranked_df.filter(col("queue_position") <= MAX_SWEEP_BUDGET)
        .join(jobs.select(*JOB_KEY, BUDGET_COLUMN), JOB_KEY)
        .filter(col("queue_position") <= col(BUDGET_COLUMN))
        .select(*work_items.columns, "queue_position")
    )


def schedule_sweeps(work_items: DataFrame, jobs: DataFrame) -> DataFrame:
    """Assign each work item of the given jobs the ``sweep_number`` that will process it."""
    queued_df = _with_queue_ranks(work_items).join(
        jobs.select(*JOB_KEY, BUDGET_COLUMN), JOB_KEY
    )
    sweep_number = expr(f"int((position - 1) DIV {BUDGET_COLUMN} + 1) AS sweep_number")
    return with_position(queued_df, JOB_KEY, QUEUE_ORDER).select(
        *work_items.columns, sweep_number
    )


def summarize_backlog(
    jobs: DataFrame,
    work_items: DataFrame,
    cleanup_worklist: DataFrame,
    findings: DataFrame,
) -> DataFrame:
    """Return each monitored job's backlog counts and the number of sweeps needed to clear it."""
    work_kinds = {
        "gaps": "GAP",
        "unseen": "UNSEEN",
        "retries": "RETRY",
        "cleanups": "CLEANUP",
    }
    backlog_df = (
        work_items.select(*JOB_KEY, "work_kind", "start_time")
        .union(
            cleanup_worklist.filter("error_code IS NULL").selectExpr(
                *JOB_KEY, "'CLEANUP'", "NULL"
            )
        )
        .union(findings.selectExpr(*JOB_KEY, "'FINDING'", "NULL"))
    )
    totals_df = backlog_df.groupBy(*JOB_KEY).agg(
        *(
            count_if(col("work_kind") == kind).alias(name)
            for name, kind in work_kinds.items()
        ),
        F.min("start_time").alias("oldest_start_time"),
        bool_or(col("work_kind") == "FINDING").alias("blocked"),
    )
    sweeps_needed = expr(
        f"if(blocked, NULL, (gaps + unseen + retries + {BUDGET_COLUMN} - 1) DIV {BUDGET_COLUMN})"
    )
    return (
        jobs.join(totals_df, JOB_KEY, "left")
        .fillna(dict.fromkeys(work_kinds, 0) | {"blocked": False})
        .select(*totals_df.columns, sweeps_needed.alias("sweeps_needed"))
    )


def _with_queue_ranks(work_items: DataFrame) -> DataFrame:
    return work_items.withColumns(
        {name: expr(rank) for name, rank in QUEUE_RANKS.items()}
    )
