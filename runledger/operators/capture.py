"""Assign each attempt a capture status and build its registry row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from runledger.functions import paths
from runledger.functions.rules import first_match
from runledger.operators import archives
from runledger.operators.artifacts import parse_pairs
from runledger.operators.staged import NOT_PRODUCED, read_staged_pairs
from runledger.schemas import ATTEMPT_KEY
from runledger.settings import Settings

COLLISION = "ARCHIVE_HASH_COLLISION"

# Nullable registry columns, grouped by the capture stage that populates them.
ARCHIVE_COLUMNS = ["archive_path", "archive_sha256", "archive_bytes"]
SCAN_COLUMNS = ["file_count", "total_uncompressed_bytes"]
VALIDATED_COLUMNS = [
    "invocation_id",
    "dbt_version",
    "adapter_type",
    "manifest_schema_version",
    "run_results_schema_version",
]


def compute_capture_outcomes(
    work_items: DataFrame, listing: DataFrame, settings: Settings
) -> DataFrame:
    """Read, pack and validate each work item's files in one pass, and assign a capture status.

    Each item must have the attempt key, ``task_key``, ``upstream_result_state`` and
    ``staging_path`` (null for a gap). The output adds the remaining registry columns, the
    ``archive`` and its ``zone``, and the facts from ``parse_pairs``. That function also
    materializes the result, so the files are read only once.
    """
    packed_df = archives.pack_archives(
        read_staged_pairs(listing, settings, work_items), settings.limits
    )
    parsed_df = parse_pairs(
        packed_df.withColumn(
            "scan_error", archives.packed_archive_error(settings.limits)
        ),
        settings,
    )
    status = first_match(
        (col("error_code") == NOT_PRODUCED, "NOT_PRODUCED"),
        ("error_code IS NOT NULL", "RETRYABLE_ERROR"),
        ("coalesce(scan_error, validation_error) IS NOT NULL", "QUARANTINED"),
        default="COMPLETE",
    )
    is_complete = col("capture_status") == "COMPLETE"
    zone = first_match(
        (is_complete, "raw"), ("capture_status = 'QUARANTINED'", "quarantine")
    )
    digest = col("archive_sha256")
    now = lit(settings.now)
    return parsed_df.withColumn("capture_status", status).withColumns(
        {
            "capture_error_code": coalesce(
                "error_code", "scan_error", "validation_error"
            ),
            "captured_at": now,
            "staging_cleanup_status": lit("PENDING"),
            "staging_cleanup_error_code": lit(None).cast("string"),
            "staging_cleanup_updated_at": now,
            "staging_deleted_at": lit(None).cast("timestamp"),
            "zone": zone,
            "archive_path": paths.build_archive_path(
                settings.evidence_root, zone, digest
            ),
            **_null_unless(
                expr("coalesce(error_code, scan_error) IS NULL"), SCAN_COLUMNS
            ),
            **_null_unless(is_complete, VALIDATED_COLUMNS),
        }
    )


def find_hash_collisions(packed_df: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per packed attempt and registered digest that differs from its new digest."""
    stored_digests_df = registry.filter("archive_sha256 <> ''").selectExpr(
        *ATTEMPT_KEY, "archive_sha256 AS stored_sha256"
    )
    return (
        packed_df.selectExpr(*ATTEMPT_KEY, "archive_sha256 AS new_sha256")
        .join(stored_digests_df.distinct(), ATTEMPT_KEY)
        .filter("stored_sha256 <> new_sha256")
        .select(
            *ATTEMPT_KEY,
            "stored_sha256",
            "new_sha256",
            lit(COLLISION).alias("error_code")
        )
    )


def mark_failed_uploads(
    outcomes: DataFrame, unverified_attempts: DataFrame
) -> DataFrame:
    """Set the status to UPLOAD_FAILED for attempts whose archive could not be verified."""
    joined_df = outcomes.join(
        unverified_attempts.withColumn("unverified", lit(True)), ATTEMPT_KEY, "left"
    )
    has_failed = isnotnull("unverified")
    return joined_df.withColumns(
        {
            "capture_status": when(has_failed, "UPLOAD_FAILED").otherwise(
                col("capture_status")
            ),
            "capture_error_code": when(has_failed, COLLISION).otherwise(
                col("capture_error_code")
            ),
            **_null_unless(
                ~has_failed, ARCHIVE_COLUMNS + SCAN_COLUMNS + VALIDATED_COLUMNS
            ),
        }
    ).select(*outcomes.columns)


def _null_unless(condition: Column, column_names: list[str]) -> dict[str, Column]:
    return {name: when(condition, col(name)) for name in column_names}
