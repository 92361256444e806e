"""Staging cleanup, tracked separately from capture so that each can be retried independently."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, col, expr, isnotnull, isnull, lit, when

from runledger.functions import paths
from runledger.functions.rules import first_match
from runledger.schemas import ATTEMPT_KEY, CLEANUP_STATUSES, REGISTRY_COLUMNS
from runledger.settings import Limits, Settings

IS_CLEANUP_DUE = "is_terminal AND staging_cleanup_status = 'PENDING'"
CLEANUP_COLUMNS = [name for name in REGISTRY_COLUMNS if name.startswith("staging_")]


def build_cleanup_worklist(registry_state: DataFrame, settings: Settings) -> DataFrame:
    """Return the folders due for deletion; rows with an unknown status get an ``error_code``."""
    has_invalid_status = ~col("staging_cleanup_status").isin(CLEANUP_STATUSES)
    not_deleted_df = registry_state.filter("staging_cleanup_status <> 'DELETED'")
    return not_deleted_df.filter(expr(IS_CLEANUP_DUE) | has_invalid_status).select(
        *ATTEMPT_KEY,
        "capture_status",
        paths.staging_path(settings.staging_root).alias("staging_path"),
        when(has_invalid_status, "STAGING_CLEANUP_STATE_INVALID").alias("error_code"),
    )


def validate_folders(entries: DataFrame, limits: Limits) -> DataFrame:
    """Return one row per attempt folder, with an error code in ``fault`` if it is unsafe to delete."""
    has_invalid_type = (
        "entry_type <> 'directory' AND (entry_type <> 'file' OR relative_path = '')"
    )
    folder_depth = """regexp_count(relative_path, '/')
        + int(entry_type = 'directory' AND relative_path <> '')"""
    error_code = first_match(
        (f"bool_or({has_invalid_type})", "STAGING_CLEANUP_TYPE_INVALID"),
        (
            f"max({folder_depth}) > {limits.cleanup_depth}",
            "STAGING_CLEANUP_DEPTH_EXCEEDED",
        ),
        (
            f"count(*) > {limits.cleanup_entries}",
            "STAGING_CLEANUP_ENTRY_LIMIT_EXCEEDED",
        ),
    )
    return entries.groupBy("staging_path").agg(
        error_code.alias("fault"), lit(True).alias("present")
    )


def inspect_folders(
    pending_df: DataFrame, entries: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``staging_path`` and folder state of each attempt in the given registry rows.

    ``is_present`` is true if the folder exists, ``fault`` is its validation error, and
    ``is_known_fault`` is true if all of the attempt's rows already record that error.
    """
    with_paths_df = pending_df.withColumn(
        "staging_path", paths.staging_path(settings.staging_root)
    )
    inspected_df = with_paths_df.join(
        validate_folders(entries, settings.limits), "staging_path", "left"
    )
    is_present = isnotnull("present").alias("is_present")
    return inspected_df.groupBy(*ATTEMPT_KEY, "staging_path", "fault", is_present).agg(
        expr("bool_and((fault = staging_cleanup_error_code) IS TRUE) AS is_known_fault")
    )


def apply_cleanup_results(
    registry_state: DataFrame, folders: DataFrame, settings: Settings
) -> DataFrame:
    """Return all rows of the attempts due for cleanup, updated to their post-cleanup state.

    The updates are derived from the inspected ``folders``. ``handled`` flags the individual rows
    that were due.
    """
    is_row_due = expr(IS_CLEANUP_DUE)
    is_attempt_due = bool_or(is_row_due).over(Window.partitionBy(*ATTEMPT_KEY))
    due_df = (
        registry_state.withColumn("is_due", is_attempt_due)
        .filter("is_due")
        .join(folders, ATTEMPT_KEY)
    )
    is_deleted = is_row_due & isnull("fault")
    now = lit(settings.now)
    updates = {
        "staging_cleanup_status": when(is_deleted, "DELETED"),
        "staging_cleanup_error_code": when(is_row_due, col("fault")),
        "staging_cleanup_updated_at": when(is_row_due, now),
        "staging_deleted_at": when(is_deleted, now),
    }
    updated_columns = {
        name: update.otherwise(col(name)) for name, update in updates.items()
    }
    return due_df.withColumns(updated_columns | {"handled": is_row_due}).selectExpr(
        *registry_state.columns, "staging_path", "handled"
    )
