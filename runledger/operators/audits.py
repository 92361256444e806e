"""Audit the ledger for exactly-once capture of each attempt and for archive integrity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    length,
    lit,
    sha2,
    struct,
    when,
)

from runledger.functions import paths
from runledger.functions.rules import any_null, first_match
from runledger.operators.checks import find_duplicate_keys
from runledger.operators.history import filter_successful_one_time_runs
from runledger.operators.reconcile import node_count_sql
from runledger.schemas import ATTEMPT_KEY
from runledger.settings import Settings


def count_rows_per_attempt(
    registry: DataFrame, invocations: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return per-table row counts and minimum statuses for each attempt key in any of the tables."""
    registry_counts_df = registry.groupBy(*ATTEMPT_KEY).agg(
        count("*").alias("registry_rows"),
        F.min("capture_status").alias("capture_status"),
        F.min("staging_cleanup_status").alias("staging_cleanup_status"),
    )
    count_columns = [
        "registry_rows",
        "invocation_rows",
        "node_rows",
        "distinct_node_rows",
    ]
    return registry_counts_df.join(
        _count_fact_rows(invocations, nodes), ATTEMPT_KEY, "full"
    ).fillna(0, count_columns)


def _count_fact_rows(invocations: DataFrame, nodes: DataFrame) -> DataFrame:
    facts_df = nodes.selectExpr(*ATTEMPT_KEY, "unique_id", "true AS is_node").union(
        invocations.selectExpr(*ATTEMPT_KEY, "NULL", "false")
    )
    counts_df = facts_df.groupBy(*ATTEMPT_KEY).agg(
        count_if(~col("is_node")).alias("invocation_rows"),
        count_if("is_node").alias("node_rows"),
        count_distinct("unique_id").alias("distinct_node_rows"),
    )
    is_valid = expr(
        "invocation_rows = 1 AND node_rows > 0 AND node_rows = distinct_node_rows"
    )
    return counts_df.withColumn("facts_sound", is_valid)


def idempotency_audit(
    registry: DataFrame, invocations: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Check that each attempt has one registry row, one invocation and one or more unique nodes."""
    return count_rows_per_attempt(registry, invocations, nodes).selectExpr(
        *ATTEMPT_KEY,
        "registry_rows",
        "invocation_rows",
        "node_rows",
        "distinct_node_rows",
        "registry_rows = 1 AND facts_sound IS TRUE AS passed",
    )


def exactly_once_audit(registry: DataFrame) -> DataFrame:
    """Count the registry rows per attempt and flag duplicates with an ``audit_code``."""
    return registry.groupBy(*ATTEMPT_KEY).agg(
        count("*").alias("registry_rows"),
        F.min("capture_status").alias("capture_status"),
        F.min("capture_error_code").alias("capture_error_code"),
        when(count("*") > 1, "DUPLICATE_REGISTRY_KEY").alias("audit_code"),
    )


def find_duplicate_attempts(registry: DataFrame, folders: DataFrame) -> DataFrame:
    """Return attempt keys duplicated in the registry or staged under multiple path variants."""

    def flag_duplicates(df: DataFrame, error_code: str) -> DataFrame:
        return find_duplicate_keys(df, ATTEMPT_KEY).withColumn(
            "error_code", lit(error_code)
        )

    registry_duplicates_df = flag_duplicates(registry, "DUPLICATE_REGISTRY_KEY")
    return registry_duplicates_df.union(
        flag_duplicates(folders, "DUPLICATE_ATTEMPT_STAGING")
    )


def derive_evidence_paths(registry: DataFrame, settings: Settings) -> DataFrame:
    """Derive each archived attempt's expected staging and archive paths from its key and digest.

    This validates the registry's paths without reading the store, so it also covers cold storage.
    """
    zone = expr("if(capture_status = 'QUARANTINED', 'quarantine', 'raw')")
    digest = col("archive_sha256")
    error_code = paths.validate_attempt_key(zone, digest)
    expected_path = when(
        error_code.isNull(),
        paths.build_archive_path(settings.evidence_root, zone, digest),
    )
    return registry.filter("coalesce(archive_path, archive_sha256) IS NOT NULL").select(
        *ATTEMPT_KEY,
        paths.staging_path(settings.staging_root).alias("staging_path"),
        expected_path.alias("archive_address"),
        (expected_path == col("archive_path"))
        .eqNullSafe(True)
        .alias("matches_registry"),
        error_code.alias("error_code"),
    )


def with_node_row_count(
    df: DataFrame, nodes: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add ``node_rows``, the number of stored node rows that match each row's join keys."""
    counts_df = nodes.groupBy(*join_keys).agg(
        expr(node_count_sql(nodes)).alias("node_rows")
    )
    return (
        df.join(counts_df, join_keys, "left")
        .select(*df.columns, "node_rows")
        .fillna(0, "node_rows")
    )


def verify_deployments(
    runs: DataFrame,
    jobs: DataFrame,
    registry: DataFrame,
    invocations: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Return an acceptance ``verdict`` for each successful one-time run of a monitored job."""
    join_keys = ["job_run_id", "task_run_id"]
    candidates_df = (
        filter_successful_one_time_runs(runs)
        .join(jobs, "job_id")
        .withColumn("builds", expr("filter(tasks, task -> task.task_key = task_key)"))
        .selectExpr(
            "job_id",
            "run_id AS job_run_id",
            "if(size(builds) = 1, builds[0].run_id, NULL) AS task_run_id",
        )
        .distinct()
    )
    is_captured = expr(
        "capture_status = 'COMPLETE' AND capture_error_code IS NULL AND file_count <=> 2"
    ) & ~any_null(["archive_path", "archive_sha256", "invocation_id"])
    registry_summary_df = registry.groupBy(*join_keys).agg(
        count("*").alias("registry_rows"),
        bool_and(is_captured).alias("captured"),
        expr("bool_and(staging_cleanup_status = 'DELETED') AS cleaned"),
        *(F.max(name).alias(name) for name in ATTEMPT_KEY if name not in join_keys),
    )
    fact_counts_df = _count_fact_rows(
        *(df.join(candidates_df, join_keys, "left_semi") for df in (invocations, nodes))
    )
    evidence_df = registry_summary_df.join(fact_counts_df, ATTEMPT_KEY, "left").drop(
        "job_id"
    )
    verdict = first_match(
        ("task_run_id IS NULL", "TASK_UNRESOLVED"),
        ("registry_rows IS NULL", "NOT_CAPTURED"),
        ("registry_rows > 1", "REGISTRY_AMBIGUOUS"),
        ("NOT captured", "CAPTURE_INCOMPLETE"),
        ("NOT cleaned", "CLEANUP_PENDING"),
        ("facts_sound IS NOT TRUE", "FACTS_INVALID"),
        default="ACCEPTED",
    )
    return candidates_df.join(evidence_df, join_keys, "left").select(
        "job_id", *join_keys, verdict.alias("verdict")
    )


def verify_archive_integrity(
    objects: DataFrame,
    registry: DataFrame,
    settings: Settings,
    owner: Sequence[str] = (),
) -> DataFrame:
    """Recompute each stored object's checksum and verify it against its path and the registry.

    Content is hashed during the scan and registry rows are aggregated by path, so only digests are
    shuffled. Any ``owner`` columns are added to the join key, so an object is compared only with
    registry rows that have the same owner.
    """
    actual_df = objects.select(
        *owner,
        "path",
        sha2("content", 256).alias("actual_sha256"),
        length("content").cast("bigint").alias("actual_bytes"),
    )
    archive_metadata = struct("archive_sha256", "archive_bytes")
    is_quarantined = col("capture_status") == "QUARANTINED"
    expected_df = registry.groupBy(*owner, col("archive_path").alias("path")).agg(
        when(
            F.min(archive_metadata) == F.max(archive_metadata), F.min(archive_metadata)
        ).alias("agreed"),
        bool_or(is_quarantined).alias("any_quarantined"),
        bool_and(is_quarantined).alias("all_quarantined"),
    )
    matches_registry = "agreed.archive_sha256 <=> actual_sha256 AND agreed.archive_bytes <=> actual_bytes"
    verdict = first_match(
        ("zone = ''", "ADDRESS_INVALID"),
        (f"actual_bytes > {settings.limits.archive_bytes}", "SIZE_INVALID"),
        ("actual_sha256 <> claimed_sha256", "CONTENT_CHANGED"),
        ("any_quarantined IS NULL", "UNREGISTERED"),
        (f"NOT ({matches_registry})", "REGISTRY_MISMATCH"),
        ("if(zone = 'raw', any_quarantined, NOT all_quarantined)", "MISFILED"),
        default="INTACT",
    )
    return (
        actual_df.join(expected_df, [*owner, "path"], "left")
        .withColumns(paths.parse_archive_path(col("path"), settings.evidence_root))
        .select(*actual_df.columns, verdict.alias("verdict"))
    )
