"""The collector's durable state: the registry, two fact tables and the archive store."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from runledger import schemas
from runledger.schemas import (
    ATTEMPT_KEY,
    INVOCATION_KEY,
    NODE_KEY_COLUMNS,
    RECORD_TABLES,
)
from runledger.session import configure_session, new_scratch_path, run_concurrently
from runledger.sources.archive_store import ArchiveStore
from runledger.sources.layout import Layout
from runledger.sources.snapshot import Snapshot
from runledger.sources.staging import TableStagingArea
from runledger.sources.tables import RowCountTable, KeyedTable, Namespace, Table

EVIDENCE_TABLES = (*RECORD_TABLES, "evidence_archives")


class Ledger:
    """Catalog tables in one namespace and under one directory, created if they do not exist.

    The registry and fact tables share the same bucketing on the attempt key, so they can be counted
    and joined without a shuffle. ``layout`` applies only to a new ledger. In addition to the
    evidence tables, the ledger stores the ``summaries`` of all sweeps.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        namespace: str | None = None,
        layout: Layout = Layout(),
    ) -> None:
        self.spark = configure_session(spark)
        self.folder = base_dir
        self.namespace = Namespace(spark, base_dir, namespace)
        self.layout = layout.settled_in(self.namespace)
        sweep_partitioning = self.layout.by_period("swept_at")
        self.registry, self.invocations, self.nodes, self.archives, self.summaries = (
            run_concurrently(
                spark,
                partial(
                    self.keyed_table, "capture_registry", ATTEMPT_KEY, "captured_at"
                ),
                partial(self.keyed_table, "invocations", INVOCATION_KEY, "ingested_at"),
                partial(
                    self.keyed_table, "node_results", NODE_KEY_COLUMNS, "ingested_at"
                ),
                partial(ArchiveStore, self.namespace, self.layout),
                partial(
                    Table,
                    self.namespace,
                    "sweep_summaries",
                    schemas.SWEEP_SUMMARIES_SCHEMA,
                    sweep_partitioning,
                ),
            )
        )
        evidence_tables = self.registry, self.invocations, self.nodes, self.archives
        self._evidence = dict(zip(EVIDENCE_TABLES, evidence_tables, strict=True))

    @classmethod
    def copy_of(
        cls, snapshot: Snapshot, table_names: Iterable[str] = EVIDENCE_TABLES
    ) -> "Ledger":
        """Create a ledger in scratch space, initialized with the given snapshot tables."""
        layout = Layout.for_size(snapshot.size(*RECORD_TABLES))
        ledger = cls(
            snapshot.spark, new_scratch_path(snapshot.spark, "ledger"), layout=layout
        )
        ledger.load(snapshot, table_names)
        return ledger

    def load(
        self, snapshot: Snapshot, table_names: Iterable[str] = EVIDENCE_TABLES
    ) -> None:
        """Load the tables that are still empty from a snapshot. Each table loads atomically."""

        def load_if_empty(name: str) -> None:
            if not self[name].inputFiles():
                self._evidence[name].replace(snapshot[name])

        run_concurrently(
            self.spark, *(partial(load_if_empty, name) for name in table_names)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._evidence[name].read()

    def records(self, folded: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the registry and both fact tables. Set ``folded`` if only node counts are needed."""
        nodes_df = self.nodes.folded() if folded else self.nodes.read()
        return self.registry.read(), self.invocations.read(), nodes_df

    def keep_node_counts(self) -> None:
        """Maintain a node count table that discovery, merges and cleanup share from now on.

        Each would otherwise scan every node. Storing the counts pays off over several captures.
        """
        if not self.nodes.counts:
            count_table = RowCountTable(
                self.namespace, "node_counts", self.nodes, INVOCATION_KEY
            )
            self.nodes.counts = count_table

    def keyed_table(
        self, name: str, keys: list[str], timestamp_col: str, schema: str | None = None
    ) -> KeyedTable:
        """Return a table of attempt records, partitioned by their insert time, ``timestamp_col``."""
        layout_specs = self.layout.by_period(timestamp_col), self.layout.buckets_by(
            ATTEMPT_KEY
        )
        return KeyedTable(
            self.namespace,
            name,
            schema or schemas.TABLE_SCHEMAS[name],
            keys,
            *layout_specs
        )

    def own_staging(self, listing_df: DataFrame) -> TableStagingArea:
        """Return a staging area over a listing, with removals tracked in this ledger."""
        tombstone_table = Table(
            self.namespace, "removed_staging", schemas.STAGED_ENTRIES_SCHEMA
        )
        return TableStagingArea(listing_df, tombstone_table)
