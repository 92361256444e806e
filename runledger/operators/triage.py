"""Triage failed build tasks by reporting their evidence status, failed nodes and recovery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, struct, when

from runledger.functions.rules import first_match
from runledger.schemas import JOB_KEY, RUN_KEY, STATUS_CLASSES, TASK_KEY

NON_FAILURE_STATES = ["success", "skipped", "unknown"]


def triage_failures(
    tasks: DataFrame,
    listed_runs: DataFrame,
    findings: DataFrame,
    registry: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Return one row per failed build task and failed node, with a null node if none is known.

    ``tasks`` holds task runs of any age, ``listed_runs`` the runs within the sweep lookback window,
    ``findings`` the errors that block jobs and ``nodes`` the node health rows. ``evidence_status``
    is the task's capture status, or the reason it has none. The recovery columns describe the run's
    next successful attempt.
    """
    captures = registry.groupBy(*TASK_KEY).agg(
        expr("if(count(*) = 1, min(capture_status), 'AMBIGUOUS') AS recorded"),
        expr("if(count(*) = 1, min(capture_error_code), NULL) AS capture_error_code"),
    )
    missing_reason = first_match(
        ("is_listed IS NULL", "OUTSIDE_LOOKBACK"),
        ("is_blocked", "DISCOVERY_FAILED"),
        default="NOT_RECORDED",
    )
    tasks_with_status = (
        tasks.filter("in_tasks")
        .join(
            findings.selectExpr(*JOB_KEY, "true AS is_blocked").distinct(),
            JOB_KEY,
            "left",
        )
        .join(captures, TASK_KEY, "left")
        .join(
            listed_runs.selectExpr(*RUN_KEY, "true AS is_listed").distinct(),
            RUN_KEY,
            "left",
        )
        .withColumn("evidence_status", coalesce("recorded", missing_reason))
    )
    run_window = Window.partitionBy(*RUN_KEY).orderBy(
        desc(col("attempt_number").cast("bigint"))
    )
    attempt = struct("attempt_number", "task_run_id", "evidence_status")
    successful_attempt = when(col("upstream_result_state") == "success", attempt)
    recovery = F.min(successful_attempt).over(
        run_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    failed_tasks = tasks_with_status.withColumn("recovery", recovery)
    failed_tasks = failed_tasks.filter(
        ~col("upstream_result_state").isin(NON_FAILURE_STATES)
    )

    failed_nodes = nodes.filter(col("status").isin(STATUS_CLASSES["failed"]))
    failed_nodes = failed_nodes.selectExpr(
        *TASK_KEY, "'COMPLETE' AS evidence_status", "unique_id"
    ).distinct()
    return failed_tasks.join(
        failed_nodes, [*TASK_KEY, "evidence_status"], "left"
    ).selectExpr(
        *TASK_KEY,
        "upstream_result_state",
        "evidence_status",
        "capture_error_code",
        "unique_id",
        "recovery.task_run_id AS recovery_task_run_id",
        "recovery.evidence_status AS recovery_evidence_status",
    )
