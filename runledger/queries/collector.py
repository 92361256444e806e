"""Jobs that modify the ledger. Each runs against its own copy of the snapshot's tables."""

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from runledger.operators import audits, capture, staged
from runledger.operators.cleanup import CLEANUP_COLUMNS
from runledger.operators.merge import is_forward_transition
from runledger.plans import recovery
from runledger.plans.export import export_evidence
from runledger.plans.sweep import Collector
from runledger.queries import evidence
from runledger.queries.discovery import discover_from_snapshot
from runledger.schemas import (
    ATTEMPT_KEY,
    CAPTURE_REGISTRY_SCHEMA,
    INVOCATION_KEY,
    JOB_KEY,
    RECORD_TABLES,
)
from runledger.session import materialize, new_scratch_path, run_concurrently
from runledger.settings import Settings
from runledger.sources.archive_store import store_archives
from runledger.sources.ledger import Ledger
from runledger.sources.snapshot import Snapshot

# Additional schema versions accepted after the parser migration.
NEXT_MANIFEST_SCHEMA = "https://schemas.example.com/manifest/v13.json"
NEXT_RESULTS_SCHEMA = "https://schemas.example.com/run-results/v7.json"
# The status column of each health view.
VIEW_STATUS_COLUMNS = {
    "run_health": "capture_status",
    "node_health": "status",
    "job_run_health": "result_state",
    "task_run_health": "result_state",
    "job_health": "evidence_status",
}
TABLE_STATUS_COLUMNS = dict(
    zip(RECORD_TABLES, ["capture_status", "invocation_status", "status"])
)


def create_collector(snapshot: Snapshot, ledger_dir: str | None = None) -> Collector:
    """Create a collector over a new copy of the snapshot, or the existing one in ``ledger_dir``."""
    ledger = (
        Ledger(snapshot.spark, ledger_dir) if ledger_dir else Ledger.copy_of(snapshot)
    )
    return Collector(
        ledger, ledger.own_staging(snapshot["staged_files"]), snapshot.settings
    )


def collector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one budgeted sweep over all monitored jobs and return the updated registry."""
    snapshot = Snapshot(spark, data_dir)
    collector = create_collector(snapshot)
    collector.sweep(snapshot["monitored_jobs"], snapshot["job_runs"])
    return collector.ledger.registry.read()


def sweep_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sweep, publish the five health views, and count their rows from a new session."""
    snapshot = Snapshot(spark, data_dir)
    collector = replace(create_collector(snapshot), timelines=snapshot)
    collector.sweep(snapshot["monitored_jobs"], snapshot["job_runs"])
    return _count_rows_in_new_session(
        collector.ledger, VIEW_STATUS_COLUMNS, "view_name"
    )


def sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one budgeted sweep and return each swept job's counters and error codes."""
    snapshot = Snapshot(spark, data_dir)
    return create_collector(snapshot).sweep(
        snapshot["monitored_jobs"], snapshot["job_runs"]
    )


def sweep_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the registry write, rerun the sweep and count rows per attempt."""
    snapshot = Snapshot(spark, data_dir)
    jobs = snapshot["monitored_jobs"]
    runs = snapshot["job_runs"]
    interrupted = create_collector(snapshot)
    plan = interrupted.plan(jobs, runs)
    interrupted.store_evidence(interrupted.examine(plan.batch(budgeted=False)))

    restarted = create_collector(snapshot, interrupted.ledger.folder)
    restarted.sweep(jobs, runs, budgeted=False)
    count_columns = ["registry_rows", "invocation_rows", "node_rows"]
    return audits.count_rows_per_attempt(*restarted.ledger.records()).select(
        *ATTEMPT_KEY, *count_columns, "capture_status", "staging_cleanup_status"
    )


def backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the entire backlog and return each item's sweep number and final state."""
    snapshot = Snapshot(spark, data_dir)
    collector = create_collector(snapshot)
    schedule = collector.drain(snapshot["monitored_jobs"], snapshot["job_runs"])
    final_state = collector.ledger.registry.read().select(
        *ATTEMPT_KEY, "capture_status", "capture_error_code", "staging_cleanup_status"
    )
    return schedule.select(*ATTEMPT_KEY, "work_kind", "sweep_number").join(
        final_state, ATTEMPT_KEY
    )


def cleanup_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up staging for terminal attempts and return every registry row's cleanup state."""
    snapshot = Snapshot(spark, data_dir)
    collector = create_collector(snapshot)
    collector.clean(snapshot["monitored_jobs"])
    return collector.ledger.registry.read().select(
        *ATTEMPT_KEY, "capture_status", *CLEANUP_COLUMNS
    )


def staging_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the staged attempts that fell outside the lookback window during an outage."""
    snapshot = Snapshot(spark, data_dir)
    collector = create_collector(snapshot)
    keys = recovery.backfill_staging(
        collector, snapshot["monitored_jobs"], snapshot["job_runs"]
    )
    registry, _, nodes = (
        df.join(keys, ATTEMPT_KEY, "left_semi") for df in collector.ledger.records()
    )
    outcome_columns = [
        "upstream_result_state",
        "capture_status",
        "capture_error_code",
        "invocation_id",
    ]
    return audits.with_node_row_count(
        registry.select(*ATTEMPT_KEY, *outcome_columns), nodes, INVOCATION_KEY
    )


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept the next schema versions and release quarantined attempts that now pass validation."""
    snapshot = Snapshot(spark, data_dir)
    reprocess_settings = _with_next_schemas(snapshot.settings)
    return recovery.reprocess_quarantine(Ledger.copy_of(snapshot), reprocess_settings)


def restore_facts_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing node facts from verified raw archives."""
    snapshot = Snapshot(spark, data_dir)
    ledger = Ledger.copy_of(snapshot, ["node_results", "evidence_archives"])
    return recovery.restore_node_facts(ledger, snapshot.settings)


def outage_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four recovery steps, counting table and view rows from a new session after each.

    Stage 0 is the baseline before recovery and the only stage that publishes the views.
    """
    snapshot = Snapshot(spark, data_dir)
    collector = replace(create_collector(snapshot), timelines=snapshot)
    inputs = (
        snapshot["monitored_jobs"],
        snapshot["job_runs"],
        _with_next_schemas(snapshot.settings),
    )
    stages = (
        collector.publish,
        *recovery.plan_outage_recovery(collector, *inputs).values(),
    )
    relations = [*RECORD_TABLES, "run_health", "node_health", "job_health"]
    stage_counts = []
    for stage_number, stage in enumerate(stages):
        stage()
        counts = _count_rows_in_new_session(
            collector.ledger, relations, "relation_name"
        )
        stage_counts.append(
            materialize(counts.select(lit(stage_number).alias("stage"), "*"), "stage")
        )
    return reduce(DataFrame.union, stage_counts)


def evidence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every monitored job's evidence to a scratch directory and return the inventory."""
    snapshot = Snapshot(spark, data_dir)
    output_dir = new_scratch_path(spark, "export")
    return export_evidence(
        snapshot, snapshot["monitored_jobs"], output_dir, snapshot.settings
    )


def archive_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload correlated attempts' archives to the write-once store and return the results."""
    snapshot = Snapshot(spark, data_dir)
    discovery = discover_from_snapshot(snapshot).materialized()
    attempts = discovery.folders.filter("verdict = 'CORRELATED'")
    files = staged.filter_entries_by_items(
        snapshot["staged_files"], attempts, snapshot.settings
    )
    outcomes = capture.compute_capture_outcomes(attempts, files, snapshot.settings)
    packed = outcomes.filter("zone IS NOT NULL")
    retried = snapshot["capture_registry"].join(
        discovery.pending(), ATTEMPT_KEY, "left_semi"
    )
    collisions = materialize(
        capture.find_hash_collisions(packed, retried), "collisions"
    )
    to_upload = packed.join(collisions, ATTEMPT_KEY, "left_anti")
    store = Ledger.copy_of(snapshot, ["evidence_archives"]).archives
    return store_archives(store, to_upload, snapshot.settings)


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all capture outcomes (forward transitions only), tagging each row's ``action``."""
    snapshot = Snapshot(spark, data_dir)
    registry = Ledger.copy_of(snapshot, []).keyed_table(
        "merged_registry",
        ATTEMPT_KEY,
        "captured_at",
        f"{CAPTURE_REGISTRY_SCHEMA}, action string",
    )
    existing = snapshot["capture_registry"].withColumn("action", lit("KEPT"))
    outcomes, _ = run_concurrently(
        spark,
        partial(evidence.capture_outcomes, spark, data_dir),
        partial(registry.append, existing),
    )
    registry.merge(
        outcomes.withColumn("action", lit("INSERTED")), is_forward_transition()
    )
    return registry.read()


def invocation_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly parsed invocation facts and return the updated table."""
    ledger, facts = _prepare_ledger_and_facts(
        spark, data_dir, "invocations", evidence.invocation_facts
    )
    ledger.invocations.merge(facts)
    return ledger.invocations.read()


def node_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly parsed node facts and return the updated table."""
    ledger, facts = _prepare_ledger_and_facts(
        spark, data_dir, "node_results", evidence.node_facts
    )
    ledger.nodes.merge(facts)
    return ledger.nodes.read()


def _prepare_ledger_and_facts(
    spark: SparkSession, data_dir: str, name: str, query: Callable[..., DataFrame]
) -> tuple[Ledger, DataFrame]:
    snapshot = Snapshot(spark, data_dir)
    ledger, facts = run_concurrently(
        spark,
        partial(Ledger.copy_of, snapshot, [name]),
        partial(query, spark, data_dir),
    )
    return ledger, facts.withColumn("ingested_at", lit(snapshot.settings.now))


def _with_next_schemas(settings: Settings) -> Settings:
    return replace(
        settings,
        manifest_schemas=(*settings.manifest_schemas, NEXT_MANIFEST_SCHEMA),
        results_schemas=(*settings.results_schemas, NEXT_RESULTS_SCHEMA),
    )


def _count_rows_in_new_session(
    ledger: Ledger, relations: Iterable[str], name_column: str
) -> DataFrame:
    """Count rows per job and state in each table or view, reading it by name from a new session."""
    new_session = ledger.spark.newSession()
    status_columns = TABLE_STATUS_COLUMNS | VIEW_STATUS_COLUMNS
    state_dfs = (
        new_session.table(f"{ledger.namespace.name}.{name}").selectExpr(
            f"'{name}' AS {name_column}",
            *JOB_KEY,
            f"coalesce({status_columns[name]}, 'UNFINISHED') AS state",
        )
        for name in relations
    )
    combined = reduce(DataFrame.union, state_dfs)
    return combined.groupBy(*combined.columns).agg(count("*").alias("row_count"))
