"""The collector: capture finished builds into the ledger and clean up their staged files.

Crash safety relies on write order: archives first, then facts, then the registry row that commits
them, and only then deletion of the staged files. Every write is idempotent and all state lives in
the ledger, so rerunning the sweep recovers from an interruption at any step.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    split,
    struct,
)

from runledger.errors import LedgerError
from runledger.operators import artifacts, backlog, capture, cleanup, reconcile, staged
from runledger.operators.merge import build_key_bloom_filter, is_forward_transition
from runledger.operators.summary import summarize_sweep
from runledger.plans.discovery import Discovery, discover, list_runs
from runledger.plans.views import Timelines, publish_health_views
from runledger.schemas import ATTEMPT_KEY, JOB_KEY, RECORD_TABLES, REGISTRY_COLUMNS
from runledger.session import materialize, materialize_with_metrics, run_concurrently
from runledger.settings import Settings
from runledger.sources.archive_store import store_archives
from runledger.sources.ledger import Ledger
from runledger.sources.snapshot import Snapshot
from runledger.sources.staging import StagingArea
from runledger.sources.tables import KeyedTable

# Sentinel code that excludes jobs blocked in the previous sweep from this one. Never reported.
_WAS_BLOCKED = "WAS_BLOCKED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SweepPlan:
    """State before any write: preflight ``findings``, eligible ``jobs`` and pending ``items``."""

    discovery: Discovery
    findings: DataFrame
    jobs: DataFrame
    items: DataFrame

    def batch(self, budgeted: bool) -> DataFrame:
        """Return the work items for one sweep, limited to each job's budget if ``budgeted``."""
        if budgeted:
            return materialize(
                backlog.select_sweep_batch(self.items, self.jobs), "batch"
            )
        return materialize(self.items.join(self.jobs, JOB_KEY, "left_semi"), "batch")


@dataclass(frozen=True)
class Collector:
    """Ingests build evidence from a staging area into a ledger.

    A sweep publishes the run and node health views in the ledger's namespace. If ``timelines`` is
    set, it also publishes the three timeline views.
    """

    ledger: Ledger
    staging: StagingArea
    settings: Settings
    timelines: Snapshot | None = None

    def sweep(
        self, jobs: DataFrame, runs: DataFrame, budgeted: bool = True
    ) -> DataFrame:
        """Run one sweep and return a summary row per swept job. Blocked jobs are skipped.

        Failures do not raise; see ``raise_unless_succeeded``.
        """
        plan, _ = run_concurrently(
            self.ledger.spark, partial(self.plan, jobs, runs), self.publish
        )
        batch = plan.batch(budgeted)
        registry_rows = self.capture(batch)
        return self.finish(plan, batch, registry_rows)

    def publish(self) -> None:
        """Create or replace the health views over the ledger's tables."""
        namespace = self.ledger.namespace
        source = Timelines(self.timelines, self.settings) if self.timelines else None
        publish_health_views(
            namespace, [f"{namespace.name}.{t}" for t in RECORD_TABLES], source
        )

    def drain(
        self, jobs: DataFrame, runs: DataFrame, sweeps_per_commit: int = 1000
    ) -> DataFrame:
        """Attempt every backlog item exactly once, in queue order, and return the schedule.

        Items in different sweeps are independent, so up to ``sweeps_per_commit`` budgeted sweeps
        are batched into one set of writes. A smaller value commits progress more often.
        """
        if sweeps_per_commit < 1:
            raise LedgerError(
                "RUNTIME_PARAMETER_INVALID", "sweeps_per_commit must be positive"
            )
        plan = self.plan(jobs, runs)
        schedule, metrics = materialize_with_metrics(
            backlog.schedule_sweeps(plan.items, plan.jobs),
            "schedule",
            sweeps=F.max("sweep_number"),
        )
        for start in range(1, (metrics["sweeps"] or 0) + 1, sweeps_per_commit):
            in_batch = col("sweep_number").between(start, start + sweeps_per_commit - 1)
            self.capture(schedule.filter(in_batch))
        self.clean(plan.jobs)
        return schedule

    def plan(
        self, jobs: DataFrame, runs: DataFrame, blocked_jobs: DataFrame | None = None
    ) -> SweepPlan:
        """Discover pending work and materialize it, so the sweep's own writes cannot change it.

        Previously blocked jobs in ``blocked_jobs`` are rechecked but excluded from this sweep.
        """
        listed_runs = list_runs(jobs, runs, self.settings)
        survey = self.staging.survey(listed_runs)
        ledger_records = self.ledger.records(folded=True)
        survey = survey.of_runs(listed_runs, self.settings)
        discovery = discover(
            jobs, listed_runs, survey, ledger_records, self.settings, blocked_jobs
        ).materialized()
        blocking_errors = discovery.findings()
        if blocked_jobs is not None:
            blocking_errors = blocking_errors.union(
                blocked_jobs.select(*JOB_KEY, lit(_WAS_BLOCKED))
            )
        checked_jobs, items = run_concurrently(
            self.ledger.spark,
            lambda: materialize(jobs.join(blocking_errors, JOB_KEY, "left"), "jobs"),
            lambda: materialize(discovery.items(), "items"),
        )
        eligible_jobs = checked_jobs.filter("error_code IS NULL").drop("error_code")
        invalid_jobs = checked_jobs.filter(col("error_code") != _WAS_BLOCKED)
        return SweepPlan(
            discovery,
            invalid_jobs.select(*JOB_KEY, "error_code").dropna(),
            eligible_jobs,
            items,
        )

    def capture(self, batch: DataFrame) -> DataFrame:
        """Store a batch's evidence, upsert its outcomes and return them as registry rows."""
        registry = self.ledger.registry
        if batch.isEmpty():
            return registry.read().limit(0)
        outcomes = self.examine(batch)
        registry_rows, touched = run_concurrently(
            self.ledger.spark,
            partial(self.store_evidence, outcomes),
            partial(registry.touched_by, outcomes),
        )
        registry.merge(registry_rows, is_forward_transition(), touched)
        return registry_rows

    def examine(self, batch: DataFrame) -> DataFrame:
        """Read, pack and validate a batch's files; see ``compute_capture_outcomes``.

        Attempts whose files no longer match their registered digest are filtered out.
        """
        files = self.staging.files(batch, self.settings)
        outcomes = capture.compute_capture_outcomes(batch, files, self.settings)
        return outcomes.filter("(archive_sha256 <> stored_sha256) IS NOT TRUE")

    def store_evidence(self, outcomes: DataFrame) -> DataFrame:
        """Upload the outcomes' archives, upsert their facts and return registry rows to merge."""

        def upload_archives() -> DataFrame:
            to_upload = outcomes.filter("zone IS NOT NULL")
            upload_results = store_archives(
                self.ledger.archives, to_upload, self.settings
            )
            failed = upload_results.filter("NOT verified").select(*ATTEMPT_KEY)
            failed, metrics = materialize_with_metrics(
                failed, "failed-uploads", rows=count("*")
            )
            return (
                capture.mark_failed_uploads(outcomes, failed)
                if metrics["rows"]
                else outcomes
            )

        def prepare_upserts(df: DataFrame) -> list[tuple[KeyedTable, DataFrame]]:
            return prepare_fact_upserts(
                self.ledger, df.filter("capture_status = 'COMPLETE'"), self.settings
            )

        # Looking up the affected partitions is read-only, so it can run alongside the upload.
        lookups = (
            partial(table.touched_by, facts)
            for table, facts in prepare_upserts(outcomes)
        )
        uploaded, *touched_per_table = run_concurrently(
            self.ledger.spark, upload_archives, *lookups
        )
        merges = zip(prepare_upserts(uploaded), touched_per_table, strict=True)
        run_concurrently(
            self.ledger.spark,
            *(
                partial(table.merge, facts, touched=touched)
                for (table, facts), touched in merges
            ),
        )
        return uploaded.selectExpr(*REGISTRY_COLUMNS)

    def finish(
        self,
        plan: SweepPlan,
        batch: DataFrame,
        registry_rows: DataFrame,
        repeat_failures: bool = True,
    ) -> DataFrame:
        """Clean up after a captured batch, log any error codes, and store and return its summary.

        If ``repeat_failures`` is false, skip cleanups that would fail the same way as before.
        """
        spark = self.ledger.spark
        discovery = plan.discovery
        cleanup_rows, run_cleanup = self._prepare_cleanup(plan.jobs, repeat_failures)

        def build_summary() -> DataFrame:
            summary_df = summarize_sweep(
                plan.jobs,
                discovery.folders,
                plan.items,
                batch,
                registry_rows,
                cleanup_rows,
            )
            return materialize(summary_df, "summary")

        summary, _ = run_concurrently(spark, build_summary, run_cleanup)
        timestamped = summary.withColumn("swept_at", lit(self.settings.now))
        write_summary = partial(self.ledger.summaries.append, timestamped)
        codes, _ = run_concurrently(
            spark, partial(failure_codes, summary, discovery.jobs), write_summary
        )
        if codes:
            log.warning("SWEEP_INCOMPLETE: %s", codes)
        return summary

    def clean(self, jobs: DataFrame) -> DataFrame:
        """Delete the staged files of the jobs' terminal attempts and return the updated rows."""
        cleanup_rows, run_cleanup = self._prepare_cleanup(jobs, repeat_failures=True)
        run_cleanup()
        return cleanup_rows

    def _prepare_cleanup(
        self, jobs: DataFrame, repeat_failures: bool
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the registry rows that a cleanup will update and a callable that runs it.

        Staging is inspected first, so facts are read only for attempts with a result to record.
        """
        registry = self.ledger.registry
        pending = registry.read().filter("staging_cleanup_status = 'PENDING'")
        pending = pending.join(jobs, JOB_KEY, "left_semi")
        survey = self.staging.survey(pending)
        entries = staged.extract_attempt_entries(survey.entries, self.settings)
        folders = cleanup.inspect_folders(survey.sound(pending), entries, self.settings)
        folders = (
            folders if self.staging.removable else folders.filter("NOT is_present")
        )
        folders = folders if repeat_failures else folders.filter("NOT is_known_fault")
        folders, metrics = materialize_with_metrics(
            folders, "cleanup-folders", rows=count("*")
        )
        if not metrics["rows"]:
            return pending.limit(0), lambda: None

        candidates = registry.stored().join(folders, ATTEMPT_KEY, "left_semi")
        # Bloom filter false positives match no candidate; an exact join would sort all stored nodes.
        facts = map(
            build_key_bloom_filter(folders, ATTEMPT_KEY),
            self.ledger.records(folded=True)[1:],
        )
        updated, metrics = materialize_with_metrics(
            cleanup.apply_cleanup_results(
                reconcile.with_terminal_flag(candidates, *facts), folders, self.settings
            ),
            "cleanup",
            partitions=collect_set(registry.partitioning.column),
        )
        handled = updated.filter("handled")

        def run_cleanup() -> None:
            deleted = handled.filter("staging_cleanup_status = 'DELETED'")
            self.staging.remove(entries.join(deleted, "staging_path", "left_semi"))
            registry.update(updated, metrics["partitions"])
            _verify_cleanup(handled, registry.stored(metrics["partitions"]))

        return handled, run_cleanup if metrics["partitions"] else lambda: None


def prepare_fact_upserts(
    ledger: Ledger, parsed: DataFrame, settings: Settings
) -> list[tuple[KeyedTable, DataFrame]]:
    """Pair each fact table with its rows from the parsed artifacts, adding ``ingested_at``."""
    now = lit(settings.now)
    return [
        (
            ledger.invocations,
            artifacts.extract_invocation_facts(parsed).withColumn("ingested_at", now),
        ),
        (
            ledger.nodes,
            artifacts.extract_node_facts(parsed).withColumn("ingested_at", now),
        ),
    ]


def failure_codes(summary: DataFrame, jobs: DataFrame) -> str:
    """Return comma-separated stable codes for blocked, failed or deferred work; empty if none."""
    codes = split(coalesce("error_codes", lit("PREFLIGHT_BLOCKED")), ",")
    incomplete_jobs = jobs.join(summary, JOB_KEY, "left").filter(
        "succeeded IS NOT TRUE"
    )
    distinct_codes = (
        incomplete_jobs.select(explode(codes).alias("code"))
        .agg(collect_set("code"))
        .first()[0]
    )
    return ",".join(sorted(distinct_codes))


def raise_unless_succeeded(summary: DataFrame, jobs: DataFrame) -> None:
    """Raise, with stable error codes only, if any job was blocked, failed or had deferred work."""
    if codes := failure_codes(summary, jobs):
        raise LedgerError("SWEEP_INCOMPLETE", codes)


def _verify_cleanup(handled: DataFrame, written: DataFrame) -> None:
    """Raise unless every handled row's cleanup state can be read back from storage."""
    state = struct(*cleanup.CLEANUP_COLUMNS)
    expected = handled.select(*ATTEMPT_KEY, state.alias("wanted"))
    joined = expected.join(
        written.select(*ATTEMPT_KEY, state.alias("found")), ATTEMPT_KEY, "left"
    )
    checks = joined.groupBy(*ATTEMPT_KEY, "wanted").agg(
        expr("any(wanted <=> found) AS is_kept")
    )
    if not checks.filter("NOT is_kept").isEmpty():
        raise LedgerError("STAGING_CLEANUP_STATE_ERROR")
