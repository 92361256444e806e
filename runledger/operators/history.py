"""Flatten the scheduler's nested run records into task runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    exists,
    expr,
    inline,
    lit,
    max_by,
    struct,
    try_add,
    try_element_at,
    when,
)

from runledger.functions.rules import all_of
from runledger.functions.text import normalise_label
from runledger.functions.times import DAY_MILLIS
from runledger.operators.ranking import with_position
from runledger.schemas import ATTEMPT_KEY, JOB_KEY, RUN_KEY, TASK_KEY
from runledger.settings import Settings

FINISHED_STATES = ["TERMINATED", "SKIPPED", "INTERNAL_ERROR"]
# Termination codes that map to a differently named result state.
STATE_BY_TERMINATION_CODE = {
    "run_execution_error": "failed",
    "timed_out": "timedout",
    "cancelled": "canceled",
}


def is_finished() -> Column:
    """Check whether a run is in a terminal life cycle state."""
    return col("state.life_cycle_state").isin(FINISHED_STATES)


def get_latest_records(runs: DataFrame, order_col: str) -> DataFrame:
    """Return the latest record for each run by ``order_col``, breaking ties arbitrarily."""
    latest = max_by(struct(*runs.columns), order_col).alias("record")
    return runs.groupBy("job_id", "run_id").agg(latest).select("record.*")


def filter_finished_runs(
    runs: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return the finished runs of monitored jobs, with ``in_lookback``. Duplicates are kept."""
    cutoff = settings.now_millis - col("lookback_days").cast("bigint") * DAY_MILLIS
    return (
        runs.filter(is_finished())
        .join(jobs, "job_id")
        .select(
            *JOB_KEY,
            col("run_id").alias("job_run_id"),
            "task_key",
            "start_time",
            "tasks",
            "repair_history",
            (col("start_time") >= cutoff).alias("in_lookback"),
        )
    )


def filter_runs_in_lookback(
    runs: DataFrame, jobs: DataFrame, settings: Settings
) -> DataFrame:
    """Return the finished runs within their job's lookback window, for a scheduled sweep.

    The maximum lookback is collected first, because only a literal bound is pushed down to the scan.
    """
    max_lookback_days = jobs.agg(F.max("lookback_days")).first()[0] or 0
    recent_df = runs.filter(
        col("start_time") >= settings.now_millis - max_lookback_days * DAY_MILLIS
    )
    return filter_finished_runs(recent_df, jobs, settings).filter("in_lookback")


def task_result_state(task: Column) -> Column:
    """Return a task's normalised result state, inferring it from the termination code if null."""
    state = task["state"]["result_state"]
    code = normalise_label(task["status"]["termination_details"]["code"])
    state_by_code = create_map(
        *(lit(text) for pair in STATE_BY_TERMINATION_CODE.items() for text in pair)
    )
    inferred_state = coalesce(try_element_at(state_by_code, code), code)
    return when(state.isNull(), inferred_state).otherwise(normalise_label(state))


def is_instrumented(task: Column, staging_root: str) -> Column:
    """Check whether any of a task's commands writes to a per-attempt staging directory."""
    required_substrings = [
        "--target-path",
        f"{staging_root}/",
        *(f"{name}=" for name in ATTEMPT_KEY),
        "/target",
    ]
    commands = task["dbt_task"]["commands"]
    has_match = exists(
        commands, lambda command: all_of(map(command.contains, required_substrings))
    )
    return has_match.eqNullSafe(True)


def extract_task_runs(runs: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per run and task run id, for build tasks and ids in the repair history.

    Both arrays are exploded in one pass. A single aggregation then deduplicates records, keeps the
    last entry of a duplicated task and computes ``last_repair``, the last repair that lists the id.
    """
    task_references = expr("""concat(
            coalesce(transform(tasks, (task, place) -> struct(
                if(task.task_key = task_key, task.run_id, NULL) AS task_run_id,
                task AS task, place AS place, int(NULL) AS repair)), array()),
            coalesce(flatten(transform(repair_history, (entry, repair) ->
                transform(coalesce(entry.task_run_ids, array()), id -> struct(
                    id AS task_run_id, NULL AS task, int(NULL) AS place, repair AS repair)))),
                array()))""")
    task = col("task")
    entry = struct(
        "place",
        coalesce(task["attempt_number"], lit(0)).alias("attempt_number"),
        task_result_state(task).alias("state"),
        is_instrumented(task, settings.staging_root).alias("is_instrumented"),
    )
    return (
        runs.select(*RUN_KEY, "task_key", "start_time", inline(task_references))
        .filter("task_run_id IS NOT NULL")
        .groupBy(*TASK_KEY, "task_key", "start_time")
        .agg(
            F.max(when(task.isNotNull(), entry)).alias("entry"),
            F.max("repair").alias("repair"),
        )
        .selectExpr(
            *TASK_KEY,
            "task_key",
            "start_time",
            "entry IS NOT NULL AS in_tasks",
            "repair IS NOT NULL AS in_repair_history",
            "repair AS last_repair",
            "entry.attempt_number",
            "coalesce(entry.state, 'unknown') AS upstream_result_state",
            "entry.is_instrumented",
            "if(entry.attempt_number < 0, 'RUN_IDENTIFIER_INVALID', NULL) AS error_code",
        )
    )


def join_repairs_asof(tasks: DataFrame) -> DataFrame:
    """Complete each build task's attempt key with the latest repair as of that attempt.

    The as-of join is a running maximum over one run's tasks, which all come from a single record.
    """
    running_window = Window.partitionBy(*RUN_KEY).orderBy("attempt_number")
    return tasks.filter("attempt_number >= 0").withColumns(
        {
            "repair_count": coalesce(F.max("last_repair").over(running_window), lit(0)),
            "execution_count": try_add("attempt_number", lit(1)),
        }
    )


def filter_successful_one_time_runs(runs: DataFrame) -> DataFrame:
    """Return the records of manually triggered runs that succeeded. Duplicates are kept."""
    return runs.filter(
        "trigger = 'ONE_TIME' AND state.life_cycle_state = 'TERMINATED'"
        " AND state.result_state = 'SUCCESS'"
    )


def rank_runs_in_window(
    runs: DataFrame, start: datetime, end: datetime, expected_count: int = 1
) -> DataFrame:
    """Rank each job's successful one-time runs between ``start`` and ``end``, inclusive."""
    bounds_millis = (int(bound.timestamp() * 1000) for bound in (start, end))
    in_window_df = filter_successful_one_time_runs(runs).filter(
        col("start_time").between(*bounds_millis)
    )
    distinct_df = in_window_df.select("job_id", "run_id", "start_time").distinct()
    return with_position(distinct_df, ["job_id"], ["start_time", "run_id"]).select(
        *distinct_df.columns,
        col("position").cast("int").alias("run_order"),
        col("group_size").alias("run_count"),
        (col("group_size") == expected_count).alias("as_expected"),
    )
