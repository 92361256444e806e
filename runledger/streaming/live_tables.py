"""Health tables that are updated incrementally from streaming inputs.

Each table applies a batch aggregation to a stream. RocksDB holds the aggregation state off-heap,
and every micro-batch upserts the changed rows into a catalog table, so replays are idempotent.
There is no watermark: late data must still update its run or window, however old that is.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from runledger.operators import health, timelines
from runledger.schemas import JOB_KEY, TASK_KEY
from runledger.session import materialize
from runledger.settings import Settings
from runledger.sources.layout import Layout
from runledger.sources.tables import KeyedTable, Namespace
from runledger.streaming.feeds import start_foreach_batch

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only each micro-batch's changelog instead of a full state snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable:
    """A streaming aggregation whose output ``table`` and checkpoint share one directory.

    A row is partitioned by the value of ``timestamp_expr`` when it is first inserted, and stays in
    that partition.
    """

    def __init__(
        self,
        aggregated_df: DataFrame,
        keys: list[str],
        timestamp_expr: str,
        folder: str,
        layout: Layout,
    ) -> None:
        self._aggregation = aggregated_df
        self._folder = folder
        namespace = Namespace(aggregated_df.sparkSession, folder)
        layout = layout.settled_in(namespace)
        layout_specs = layout.by_period(timestamp_expr), layout.buckets_by(keys)
        self.table = KeyedTable(
            namespace, "live", aggregated_df.schema, keys, *layout_specs
        )

    def start(
        self, interval: str | None = None, partitions: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query, at a trigger interval or until all available data is processed.

        ``partitions`` is the number of state store partitions and defaults to the shuffle partition
        count. It is fixed by the first start, and each partition adds overhead to every micro-batch.
        """
        spark = self._aggregation.sparkSession
        checkpoint = f"{self._folder}/checkpoint"
        conf_overrides = STATE_STORE_CONF | (
            {SHUFFLE_PARTITIONS_CONF: partitions} if partitions else {}
        )
        original_conf = {name: spark.conf.get(name, None) for name in conf_overrides}
        try:
            for name, value in conf_overrides.items():
                spark.conf.set(name, value)
            return start_foreach_batch(
                self._aggregation, self._put, checkpoint, interval
            )
        finally:
            for name, value in original_conf.items():
                spark.conf.unset(name)
                if value is not None:
                    spark.conf.set(name, value)

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data and return the table."""
        self.start(partitions=partitions).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()

    def _put(self, updates_df: DataFrame) -> None:
        self.table.merge(materialize(updates_df, "changes"))


def live_job_run_health(
    timeline_df: DataFrame,
    jobs_df: DataFrame,
    settings: Settings,
    folder: str,
    layout: Layout = Layout(),
) -> LiveTable:
    """Track each job run's time span and final state from an unordered stream of timeline slices."""
    run_health_df = timelines.job_run_health(timeline_df, jobs_df, settings)
    return LiveTable(run_health_df, timelines.JOB_RUN_KEY, "started_at", folder, layout)


def live_node_status(
    nodes_df: DataFrame, folder: str, layout: Layout = Layout()
) -> LiveTable:
    """Aggregate a stream of node facts into node outcomes per job and 15-minute window."""
    windowed_df = health.node_status_windows(nodes_df)
    return LiveTable(
        windowed_df, [*JOB_KEY, "window_start"], "window_start", folder, layout
    )


def live_evidence_times(
    timeline_df: DataFrame,
    registry_df: DataFrame,
    jobs_df: DataFrame,
    settings: Settings,
    folder: str,
    layout: Layout = Layout(),
) -> LiveTable:
    """Track each build task's end time and first capture time from the timeline and registry streams.

    Apply ``timelines.find_late_evidence`` at read time. Lateness depends on the current time, so
    storing the two timestamps instead lets a result appear, change or expire without deleting rows.
    """
    slices_df = timelines.get_task_slices(timeline_df, jobs_df, settings)
    evidence_times_df = timelines.aggregate_evidence_times(slices_df, registry_df)
    return LiveTable(
        evidence_times_df, TASK_KEY, "nvl(ended_at, first_captured_at)", folder, layout
    )
