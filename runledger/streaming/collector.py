"""A streaming collector, triggered by incoming run records instead of a schedule.

The stream carries run records rather than staged files, because a record appears only after its
run has finished writing. Two state tables in the ledger keep the cost of a sweep proportional to
its batch rather than to the full history:

- ``open_runs`` holds the records of runs with pending work: a capture to retry or a blocked job.
  Each sweep processes these along with the new records. A run is removed once all its attempts are
  terminal or its lookback window has expired, and is added again if its record is redelivered.
- ``job_findings`` holds the findings that block each job. A blocked job's runs stay open, so an
  error from an earlier batch is detected again until it is fixed. The job resumes on the sweep
  after that.

Both are written after the batch's evidence and before the batch is committed, so a restart loses no
runs, and duplicate records and replayed batches have no effect. An idle sweep rewrites them only if
they changed, so an idle collector does not accumulate superseded directories.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runledger import schemas
from runledger.operators import backlog, history
from runledger.plans.sweep import Collector, SweepPlan
from runledger.schemas import JOB_KEY
from runledger.session import discarding_intermediates, materialize, run_concurrently
from runledger.sources.tables import Table
from runledger.streaming.feeds import start_foreach_batch

JOB_RUN_KEY = ["job_id", "run_id"]


def wall_clock() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


class StreamCollector:
    """Sweeps the given ``jobs``, with no budget limit, as run records arrive on ``feed``.

    Other writers may have modified the ledger while the collector was stopped, so the first sweep
    audits the full registry and records every failed cleanup again. It also counts all nodes;
    later sweeps reuse those counts for unchanged partitions.
    """

    def __init__(
        self,
        collector: Collector,
        jobs: DataFrame,
        feed: DataFrame,
        checkpoint: str,
        clock: Callable[[], datetime] = wall_clock,
    ) -> None:
        self.collector = collector
        self.jobs = jobs
        self.feed = feed
        self.checkpoint, self.clock = checkpoint, clock
        self.open_runs = Table(
            collector.ledger.namespace, "open_runs", schemas.JOB_RUNS_SCHEMA
        )
        self.findings = Table(
            collector.ledger.namespace, "job_findings", schemas.JOB_FINDINGS_SCHEMA
        )
        collector.ledger.keep_node_counts()
        self._has_swept = False

    def start(self, interval: str) -> StreamingQuery:
        """Run a sweep at every trigger interval until stopped, even if no records have arrived."""
        # Spark skips micro-batches with no new rows, so a heartbeat source forces one per trigger.
        heartbeat = self.feed.sparkSession.readStream.format("rate-micro-batch")
        heartbeat = (
            heartbeat.options(rowsPerBatch=1, numPartitions=1).load().select("value")
        )
        stream_df = self.feed.unionByName(heartbeat, allowMissingColumns=True).drop(
            "value"
        )
        return start_foreach_batch(
            stream_df, self.sweep, f"{self.checkpoint}/continuous", interval
        )

    def catch_up(self) -> None:
        """Process all available records in micro-batches, then stop.

        Uses a separate checkpoint from ``start``, whose query has an additional source.
        """
        checkpoint = f"{self.checkpoint}/catch-up"
        start_foreach_batch(
            self.feed, self.sweep, checkpoint, interval=None
        ).awaitTermination()

    def sweep(self, new_runs_df: DataFrame | None = None) -> None:
        """Sweep the open runs and any new run records, as of the clock's current time."""
        collector = replace(
            self.collector, settings=replace(self.collector.settings, now=self.clock())
        )
        spark = collector.ledger.spark
        with discarding_intermediates(spark):
            runs_df = self._with_open_runs(new_runs_df)
            prior_findings_df = self.findings.read() if self._has_swept else None
            plan, _ = run_concurrently(
                spark,
                partial(collector.plan, self.jobs, runs_df, prior_findings_df),
                collector.publish,
            )
            batch_df = plan.batch(budgeted=False)
            outcomes_df = collector.capture(batch_df)

            def save_state() -> None:
                is_idle = batch_df.isEmpty()
                pending_runs_df = _filter_pending_runs(
                    runs_df, plan, batch_df, outcomes_df
                )
                for table, state_df in (
                    (self.open_runs, pending_runs_df),
                    (self.findings, plan.findings),
                ):
                    if not (is_idle and _has_same_rows(table, state_df)):
                        table.replace(state_df)

            run_concurrently(
                spark,
                partial(
                    collector.finish, plan, batch_df, outcomes_df, not self._has_swept
                ),
                save_state,
            )
        # Refresh the counts now; deferring it could force a later idle sweep to scan the fact table.
        collector.ledger.nodes.counts.refresh()
        self._has_swept = True

    def _with_open_runs(self, new_runs_df: DataFrame | None) -> DataFrame:
        """Union open and newly finished runs, keeping the new record per run (e.g. after a repair)."""
        open_runs_df = self.open_runs.read()
        if new_runs_df is None:
            return open_runs_df
        combined_df = open_runs_df.selectExpr("*", "false AS is_new").unionByName(
            new_runs_df.filter(history.is_finished()).selectExpr("*", "true AS is_new")
        )
        return materialize(
            history.get_latest_records(combined_df, "is_new").drop("is_new"), "runs"
        )


def _has_same_rows(table: Table, df: DataFrame) -> bool:
    """Return whether the table contains exactly the rows of ``df``, including duplicates."""
    columns = table.schema.names
    combined_df = df.selectExpr(*columns, "1 AS side").union(
        table.read().selectExpr(*columns, "-1")
    )
    return (
        combined_df.groupBy(columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus <> 0")
        .isEmpty()
    )


def _filter_pending_runs(
    runs_df: DataFrame, plan: SweepPlan, batch_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    blocked_df = plan.discovery.listed.join(plan.jobs, JOB_KEY, "left_anti")
    retryable_df = backlog.filter_retryable_items(batch_df, outcomes_df)
    id_cols = ["job_id", "job_run_id"]
    pending_keys_df = (
        blocked_df.select(id_cols)
        .union(retryable_df.select(id_cols))
        .toDF(*JOB_RUN_KEY)
    )
    return runs_df.join(pending_keys_df, JOB_RUN_KEY, "left_semi")
