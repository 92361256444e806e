"""Summarize a sweep with counters and stable error codes for each job."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    collect_set,
    count,
    expr,
    sort_array,
    when,
)

from runledger.operators.capture import COLLISION
from runledger.schemas import ATTEMPT_KEY, JOB_KEY


def summarize_sweep(
    jobs: DataFrame,
    folders: DataFrame,
    items: DataFrame,
    batch: DataFrame,
    outcomes: DataFrame,
    cleanups: DataFrame,
) -> DataFrame:
    """Return one row per swept job. Batch items with no outcome were rejected as hash collisions.

    All inputs are projected to a common event schema, unioned and counted in a single aggregation.
    """
    attempted = batch.select(*ATTEMPT_KEY, "work_kind").join(
        outcomes, ATTEMPT_KEY, "left"
    )
    capture_code = f"nvl2(capture_status, capture_error_code, '{COLLISION}')"
    events = [
        _to_events(jobs, "swept"),
        _to_events(folders.filter("verdict = 'CORRELATED'"), "discovered"),
        _to_events(items, "open", is_gap="work_kind = 'GAP'"),
        _to_events(
            attempted, "attempted", is_gap="work_kind = 'GAP'", code=capture_code
        ),
        _to_events(cleanups, "cleanup", code="staging_cleanup_error_code"),
    ]

    def count_events(event: str, condition: str = "true") -> Column:
        return expr(f"count_if(event = '{event}' AND {condition})")

    deferred_count = count_events("open") - count_events("attempted")
    error_codes = array_append(
        collect_set("code"), when(deferred_count > 0, "BATCH_DEFERRED")
    )
    return (
        reduce(DataFrame.union, events)
        .groupBy(*JOB_KEY)
        .agg(
            count_events("swept").alias("swept"),
            count_events("discovered").alias("discovered"),
            count_events("open", "is_gap").alias("discovery_gaps"),
            count_events("attempted", "is_gap").alias("gaps_recorded"),
            (count_events("discovered") - count_events("open", "NOT is_gap")).alias(
                "terminal_skipped"
            ),
            count_events("attempted").alias("attempted"),
            count_events("attempted", "code IS NULL").alias("captured"),
            count_events("cleanup", "code IS NULL").alias("cleaned"),
            count("code").alias("failed"),
            deferred_count.alias("deferred"),
            array_join(sort_array(error_codes), ",").alias("error_codes"),
            (count("code") + deferred_count == 0).alias("succeeded"),
        )
        .filter("swept > 0")
        .drop("swept")
    )


def _to_events(
    df: DataFrame, event: str, is_gap: str = "false", code: str = "NULL"
) -> DataFrame:
    return df.selectExpr(
        *JOB_KEY,
        f"'{event}' AS event",
        f"{is_gap} AS is_gap",
        f"string({code}) AS code",
    )
