"""Idempotent recovery operations for problems that a scheduled sweep cannot fix."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from runledger.functions import paths
from runledger.functions.rules import first_match
from runledger.operators import archives, artifacts, capture, history, staged
from runledger.operators.fact_audit import parse_archived_builds
from runledger.operators.merge import build_key_bloom_filter
from runledger.plans.sweep import Collector, prepare_fact_upserts
from runledger.schemas import ATTEMPT_KEY, NODE_KEY_COLUMNS
from runledger.session import materialize, materialize_with_metrics, run_concurrently
from runledger.settings import Settings
from runledger.sources.ledger import Ledger

IS_QUARANTINED_WITH_ARCHIVE = (
    "capture_status = 'QUARANTINED' AND archive_path IS NOT NULL"
)


def plan_outage_recovery(
    collector: Collector,
    jobs: DataFrame,
    runs: DataFrame,
    reprocess_settings: Settings | None = None,
) -> dict[str, Callable[[], DataFrame]]:
    """Return the four recovery steps for a long outage, keyed by name in execution order.

    Facts are restored first, so the drain can skip the attempts they complete. The quarantine is
    reprocessed last, using ``reprocess_settings``, so it includes rows added by earlier steps.
    Failed captures and blocked jobs do not abort a step. If interrupted, rerun from the first step.
    """
    ledger = collector.ledger
    settings = collector.settings
    ledger.keep_node_counts()
    return {
        "restore": partial(restore_node_facts, ledger, settings),
        "drain": partial(collector.drain, jobs, runs),
        "backfill": partial(backfill_staging, collector, jobs, runs),
        "reprocess": partial(
            reprocess_quarantine, ledger, reprocess_settings or settings
        ),
    }


def backfill_staging(
    collector: Collector, jobs: DataFrame, runs: DataFrame
) -> DataFrame:
    """Capture unregistered attempts from runs outside the lookback window and return their keys."""
    settings = collector.settings
    old_runs = history.filter_finished_runs(runs, jobs, settings).filter(
        "in_lookback IS NOT TRUE"
    )
    attempts = staged.staged_attempts(
        collector.staging.survey(old_runs).entries, settings
    )
    folders = staged.correlate_folders(
        attempts, old_runs, history.extract_task_runs(old_runs, settings)
    )
    registered = collector.ledger.registry.read().select(*ATTEMPT_KEY).distinct()
    unregistered = folders.filter("verdict = 'CORRELATED'").join(
        registered, ATTEMPT_KEY, "left_anti"
    )
    items = materialize(
        unregistered.withColumn("stored_sha256", lit(None).cast("string")), "backfill"
    )
    return collector.capture(items).select(*ATTEMPT_KEY)


def reprocess_quarantine(ledger: Ledger, settings: Settings) -> DataFrame:
    """Revalidate quarantined archives, e.g. after accepting a new schema, and release valid ones.

    Each released archive is copied to its raw path, then its facts are merged, and finally its
    registry row is updated to point to that path. Returns one result per quarantined registry row.
    """
    registry = ledger.registry.stored()
    quarantined = materialize(
        registry.filter(IS_QUARANTINED_WITH_ARCHIVE).select(
            *ATTEMPT_KEY, "archive_path"
        ),
        "quarantine",
    )
    archive_objects = ledger.archives.get(
        quarantined.selectExpr("archive_path AS path")
    ).selectExpr(
        "path AS archive_path",
        "content",
        "content AS archive",
        "sha2(content, 256) AS digest",
    )
    parsed = artifacts.parse_pairs(
        archives.unpack_archives(archive_objects, settings.limits), settings
    )
    parse_result = struct(*parsed.drop("nodes", "archive").columns).alias("found")
    error_code = first_match(
        ("found.digest IS NULL", "ARCHIVE_REMOTE_READ_ERROR"),
        ("NOT found.digest <=> archive_sha256", capture.COLLISION),
    ).otherwise(coalesce("found.error_code", "found.validation_error"))
    raw_path = paths.build_archive_path(
        settings.evidence_root, lit("raw"), col("archive_sha256")
    )
    # Keep every row of a quarantined key, because all rows for a key are rewritten together.
    revalidated = (
        registry.join(quarantined, ATTEMPT_KEY, "left_semi")
        .join(parsed.select("archive_path", parse_result), "archive_path", "left")
        .withColumn("error_code", error_code)
        .withColumn(
            "path",
            when(
                expr(f"{IS_QUARANTINED_WITH_ARCHIVE} AND error_code IS NULL"), raw_path
            ),
        )
    )
    revalidated = materialize(revalidated, "judged")

    by_target_path = revalidated.filter("path IS NOT NULL").groupBy(
        *ATTEMPT_KEY, "path"
    )
    valid_archives = parsed.join(
        by_target_path.agg(F.max("archive_path").alias("archive_path")), "archive_path"
    )
    valid_archives = materialize(
        valid_archives.withColumnRenamed("archive", "content"), "releasable"
    )
    rejection_code = coalesce("error_code", lit(capture.COLLISION))
    verdicts = (
        revalidated.join(
            ledger.archives.put(valid_archives, settings.now), "path", "left"
        )
        .withColumn("released", expr("(stored_sha256 = archive_sha256) IS TRUE"))
        .withColumn("error_code", when(~col("released"), rejection_code))
    )
    results, metrics = materialize_with_metrics(
        verdicts, "verdicts", released=count_if("released")
    )
    if metrics["released"]:
        _release_from_quarantine(ledger, results, valid_archives, settings)

    fact_columns = ["invocation_id", "invocation_status", "total_nodes"]
    return results.filter(IS_QUARANTINED_WITH_ARCHIVE).selectExpr(
        *ATTEMPT_KEY,
        "if(released, 'COMPLETE', capture_status) AS capture_status",
        "error_code",
        *(f"if(released, found.{name}, NULL) AS {name}" for name in fact_columns),
        "if(released, path, archive_path) AS archive_path",
    )


def restore_node_facts(ledger: Ledger, settings: Settings) -> DataFrame:
    """Append missing node facts from verified raw archives and return them.

    Existing rows are never modified. Facts found in several archives are deduplicated before the
    write, keeping the one from the first archive in path order.
    """
    builds = parse_archived_builds(ledger.archives.read(), settings)
    facts = artifacts.extract_node_facts(builds, "path")
    existing = build_key_bloom_filter(builds, ATTEMPT_KEY)(ledger.nodes.read())
    missing = facts.join(
        existing.select(*NODE_KEY_COLUMNS).distinct(), NODE_KEY_COLUMNS, "left_anti"
    )
    missing = materialize(missing.select(*facts.columns), "missing-facts")

    values = struct(*missing.drop("path", *NODE_KEY_COLUMNS).columns)
    deduplicated = missing.groupBy(*NODE_KEY_COLUMNS).agg(
        min_by(values, "path").alias("fact")
    )
    ledger.nodes.append(
        deduplicated.select(
            *NODE_KEY_COLUMNS, "fact.*", lit(settings.now).alias("ingested_at")
        )
    )
    return missing


def _release_from_quarantine(
    ledger: Ledger, results: DataFrame, valid_archives: DataFrame, settings: Settings
) -> None:
    """Merge the facts of the ``released`` rows, then mark those rows COMPLETE."""
    by_invocation = results.filter("released").groupBy(
        *ATTEMPT_KEY, "found.invocation_id"
    )
    parsed = valid_archives.join(
        by_invocation.agg(F.max("path").alias("path")), "path", "left_semi"
    )
    merges = (
        partial(table.merge, facts)
        for table, facts in prepare_fact_upserts(ledger, parsed, settings)
    )
    run_concurrently(ledger.spark, *merges)

    new_values = {
        name: f"found.{name}"
        for name in capture.SCAN_COLUMNS + capture.VALIDATED_COLUMNS
    }
    new_values |= {
        "capture_status": "'COMPLETE'",
        "capture_error_code": "NULL",
        "archive_path": "path",
    }
    updates = {
        name: expr(f"if(released, {value}, {name})")
        for name, value in new_values.items()
    }
    affected_rows = results.join(
        results.filter("released").select(*ATTEMPT_KEY), ATTEMPT_KEY, "left_semi"
    )
    partitions = affected_rows.agg(
        collect_set(ledger.registry.partitioning.column)
    ).first()[0]
    ledger.registry.update(affected_rows.withColumns(updates), partitions)
