"""Read-only queries over staged artifacts and stored archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from runledger.operators import (
    archives,
    artifacts,
    capture,
    causes,
    fact_audit,
    lineage,
    staged,
)
from runledger.queries.discovery import discover_from_snapshot
from runledger.schemas import ATTEMPT_KEY, REGISTRY_COLUMNS
from runledger.session import materialize
from runledger.sources.snapshot import Snapshot


def staged_artifact_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and SHA-256 of each staged manifest and results file, or a read error."""
    return _load_pairs(Snapshot(spark, data_dir)).selectExpr(
        *ATTEMPT_KEY,
        "bigint(length(manifest)) AS manifest_bytes",
        "sha2(manifest, 256) AS manifest_sha256",
        "bigint(length(results)) AS results_bytes",
        "sha2(results, 256) AS results_sha256",
        "error_code",
    )


def archive_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each readable attempt into a deterministic archive and return its metadata."""
    tables = Snapshot(spark, data_dir)
    packed = archives.pack_archives(_load_pairs(tables), tables.settings.limits).filter(
        "error_code IS NULL"
    )
    size_columns = [
        "file_count",
        "total_uncompressed_bytes",
        "tar_bytes",
        "archive_bytes",
    ]
    return packed.select(*ATTEMPT_KEY, *size_columns, "archive_sha256")


def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspect each stored archive, enforcing the safety limits."""
    tables = Snapshot(spark, data_dir)
    stored_archives = tables["evidence_archives"].select("path", "content")
    hash_columns = {
        f"{artifact}_sha256": sha2(artifact, 256)
        for artifact in ("manifest", "results")
    }
    unpacked = archives.unpack_archives(stored_archives, tables.settings.limits)
    return unpacked.withColumns(hash_columns).drop("manifest", "results")


def validate_artifact_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each staged artifact pair is well-formed, supported and from one invocation."""
    tables = Snapshot(spark, data_dir)
    headers = artifacts.validate_headers(_load_complete_pairs(tables), tables.settings)
    return headers.selectExpr(*ATTEMPT_KEY, "header_error AS error_code")


def validate_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation error, if any, for each staged artifact pair."""
    return _load_parsed_pairs(spark, data_dir).selectExpr(
        *ATTEMPT_KEY, "validation_error AS error_code"
    )


def invocation_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one invocation fact row per valid artifact pair."""
    return artifacts.extract_invocation_facts(_load_parsed_pairs(spark, data_dir))


def node_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid artifact pairs into one sanitised fact row per node."""
    return artifacts.extract_node_facts(_load_parsed_pairs(spark, data_dir))


def phase_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration of each node's compile and execute phases."""
    facts = node_facts(spark, data_dir)
    return facts.select(*ATTEMPT_KEY, "unique_id", "compile_seconds", "execute_seconds")


def capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the capture of each correlated attempt and return the resulting registry row."""
    tables = Snapshot(spark, data_dir)
    attempts = materialize(
        discover_from_snapshot(tables).folders.filter("verdict = 'CORRELATED'"),
        "attempts",
    )
    files = staged.filter_entries_by_items(
        tables["staged_files"], attempts, tables.settings
    )
    return capture.compute_capture_outcomes(attempts, files, tables.settings).select(
        *REGISTRY_COLUMNS
    )


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retried attempts whose files no longer match the hash stored in the registry."""
    tables = Snapshot(spark, data_dir)
    retries = materialize(
        discover_from_snapshot(tables).pending().filter("work_kind = 'RETRY'"),
        "retries",
    )
    files = staged.filter_entries_by_items(
        tables["staged_files"], retries, tables.settings
    )
    pairs = staged.read_staged_pairs(files, tables.settings, retries)
    packed = archives.pack_archives(pairs, tables.settings.limits)
    registry_rows = tables["capture_registry"].join(retries, ATTEMPT_KEY, "left_semi")
    return capture.find_hash_collisions(packed, registry_rows)


def fact_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored facts against their verified raw archives."""
    tables = Snapshot(spark, data_dir)
    builds = fact_audit.parse_archived_builds(
        tables["evidence_archives"], tables.settings
    )
    return fact_audit.audit_fact_integrity(
        builds, tables["invocations"], tables["node_results"]
    )


def node_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transitive upstream dependencies of each node in a job's current DAG."""
    return lineage.find_node_ancestors(
        _load_parsed_pairs(spark, data_dir, parents=True)
    )


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each failed node's downstream impact, including skipped descendants."""
    return lineage.compute_failure_impact(
        _load_parsed_pairs(spark, data_dir, parents=True)
    )


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each build's critical path: its longest-running dependency chain."""
    return lineage.find_critical_path(_load_parsed_pairs(spark, data_dir, parents=True))


def failure_cause_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each failed node to a failure cause group without exposing its error message."""
    return causes.extract_failure_causes(
        _load_parsed_pairs(spark, data_dir, cause=causes.cause_of)
    )


def failure_cause_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's failures by cause to help prioritise fixes."""
    return causes.summarize_causes(failure_cause_groups(spark, data_dir))


def _load_pairs(tables: Snapshot) -> DataFrame:
    return staged.read_staged_pairs(tables["staged_files"], tables.settings)


def _load_complete_pairs(tables: Snapshot) -> DataFrame:
    return _load_pairs(tables).filter("manifest IS NOT NULL AND results IS NOT NULL")


def _load_parsed_pairs(spark: SparkSession, data_dir: str, **extras) -> DataFrame:
    tables = Snapshot(spark, data_dir)
    return artifacts.parse_pairs(
        _load_complete_pairs(tables), tables.settings, **extras
    )
