"""Health views for operators. They do not expose archive paths, messages or SQL text.

Each view is defined once, as SQL over named relations. The catalog stores that SQL, and the
function with the same name as the view runs it on DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from runledger import schemas
from runledger.functions.statements import (
    select_list,
    query_dataframes,
    invocation_join_condition,
    key_join_condition,
)
from runledger.functions.times import window_start
from runledger.operators.reconcile import complete_attempts_sql
from runledger.operators.timelines import JOB_TIMELINE, SPAN_AGGREGATES, TASK_TIMELINE
from runledger.schemas import (
    ATTEMPT_KEY,
    JOB_KEY,
    NODE_COUNT_COLUMNS,
    RUN_KEY,
    STATUS_CLASSES,
)

CAPTURE_STATE_COLUMNS = [
    "capture_status",
    "capture_error_code",
    "staging_cleanup_status",
    "staging_cleanup_error_code",
]
REGISTRY_HEALTH_COLUMNS = [
    "task_key",
    "upstream_result_state",
    "capture_status",
    "capture_error_code",
    "captured_at",
    "staging_cleanup_status",
    "staging_cleanup_error_code",
    "staging_cleanup_updated_at",
    "staging_deleted_at",
    "archive_sha256",
]
INVOCATION_HEALTH_COLUMNS = [
    "invocation_id",
    "generated_at",
    "dbt_version",
    "adapter_type",
    "command",
    "invocation_status",
    "elapsed_seconds",
    *NODE_COUNT_COLUMNS,
]


def run_health(registry: DataFrame, invocations: DataFrame) -> DataFrame:
    """Left join the registry to its invocation facts, which are null when there is no match."""
    return query_dataframes(run_health_sql, registry, invocations)


def run_health_sql(registry: str, invocations: str) -> str:
    """Build the SQL for ``run_health`` over named relations."""
    return f"""
        SELECT {select_list("registry", ATTEMPT_KEY + REGISTRY_HEALTH_COLUMNS)},
            {select_list("facts", INVOCATION_HEALTH_COLUMNS)}
        FROM {registry} registry
        LEFT JOIN {invocations} facts ON {invocation_join_condition("registry", "facts")}"""


def node_health(
    registry: DataFrame, invocations: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return the node facts of complete attempts, excluding partially written attempts entirely."""
    return query_dataframes(node_health_sql, registry, invocations, nodes)


def node_health_sql(registry: str, invocations: str, nodes: str) -> str:
    """Build the SQL for ``node_health`` over named relations."""
    return f"""
        SELECT {", ".join(schemas.column_names(schemas.NODE_RESULTS_SCHEMA))} FROM {nodes} node
        SEMI JOIN ({complete_attempts_sql(registry, invocations, nodes)}) complete
        ON {invocation_join_condition("node", "complete")}"""


def job_health(job_runs: DataFrame, task_runs: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each job run to its build task runs and to the evidence for each specific task run.

    Without evidence, ``evidence_status`` is MISSING for a finished run and PENDING otherwise.
    """
    return query_dataframes(job_health_sql, job_runs, task_runs, runs)


def job_health_sql(job_runs: str, task_runs: str, runs: str) -> str:
    """Build the SQL for ``job_health`` over named relations."""
    evidence_cols = [
        *ATTEMPT_KEY[len(RUN_KEY) :],
        *CAPTURE_STATE_COLUMNS,
        "invocation_id",
        "invocation_status",
    ]
    return f"""
        SELECT {select_list("run", JOB_KEY)}, run.run_id AS job_run_id,
            {select_list("run", [*SPAN_AGGREGATES, *JOB_TIMELINE.outcome])},
            task.task_run_id AS native_task_run_id,
            {", ".join(f"task.{name} AS task_{name}" for name in TASK_TIMELINE.outcome)},
            {select_list("evidence", evidence_cols)}, evidence.elapsed_seconds AS dbt_elapsed_seconds,
            {select_list("evidence", NODE_COUNT_COLUMNS)},
            nvl(capture_status, nvl2(run.result_state, 'MISSING', 'PENDING')) AS evidence_status
        FROM {job_runs} run
        LEFT JOIN {task_runs} task
            ON {key_join_condition("run", "task", JOB_KEY)} AND run.run_id = task.job_run_id
        LEFT JOIN {runs} evidence
            ON {key_join_condition("run", "evidence", JOB_KEY)} AND run.run_id = evidence.job_run_id
            AND task.task_run_id = evidence.task_run_id"""


def node_status_windows(nodes: DataFrame, window_seconds: int = 900) -> DataFrame:
    """Aggregate node outcomes per job and ingestion-time window, ignoring exact duplicates.

    Rows are deduplicated by digest, so a streaming query only needs to keep digests in state.
    """
    lossless_templates = {"timestamp": "unix_micros({})", "double": "{} + 0D"}
    value_exprs = (
        f"{lossless_templates.get(dtype, '{}').format(name)} AS {name}"
        for name, dtype in nodes.dtypes
    )
    digest = expr(f"unhex(sha2(to_json(struct({', '.join(value_exprs)})), 256))")
    window = window_start(col("ingested_at"), window_seconds).alias("window_start")
    status_counts = (
        count_if(col("status").isin(statuses)).alias(f"{name}_nodes")
        for name, statuses in STATUS_CLASSES.items()
    )
    return (
        nodes.withColumn("row_digest", digest)
        .dropDuplicates(["row_digest"])
        .groupBy(*JOB_KEY, window)
        .agg(
            count("*").alias("node_rows"),
            *status_counts,
            F.sum("execution_seconds").alias("execution_seconds"),
        )
    )
