"""Partitioned, bucketed Parquet tables in the Spark catalog, queryable by name from any session.

New rows are appended. To update existing rows, the affected partitions are rewritten to a new
directory and their catalog locations are switched to it. Unlike an overwrite, this never leaves a
partition temporarily missing and deletes no data. Each table supports one writer at a time.
"""

import hashlib
import re
import time
from collections.abc import Collection
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from runledger.errors import LedgerError
from runledger.functions.statements import quote_literal
from runledger.operators.merge import upsert_rows, source_validation_error
from runledger.session import resolve_hadoop_path, qualify_path


class PartitionSpec(NamedTuple):
    """A string partition ``column`` and the SQL expression that derives its ``value`` for new rows."""

    column: str
    value: str


class BucketSpec(NamedTuple):
    """The number of ``buckets`` per partition and the ``columns`` to bucket by."""

    buckets: int
    columns: list[str]


class Namespace:
    """A catalog namespace rooted at one directory. The default name is derived from its path."""

    def __init__(
        self, spark: SparkSession, folder: str, name: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.name = (
            name or f"runledger_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        if not re.fullmatch(r"[A-Za-z_]\w*", self.name, re.ASCII):
            raise LedgerError(
                "STORAGE_IDENTIFIER_INVALID", "a namespace is a plain name"
            )
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION {quote_literal(self.folder)}"
        )
        catalog_uri = spark.catalog.getDatabase(self.name).locationUri
        if self.folder not in (
            qualify_path(spark, catalog_uri),
            qualify_path(spark, unquote(catalog_uri)),
        ):
            raise LedgerError(
                "STORAGE_IDENTIFIER_INVALID", "the namespace has another folder"
            )


class Table:
    """A table in a namespace, registered in the catalog if it does not already exist."""

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: str | StructType,
        partitioning: PartitionSpec | None = None,
        bucketing: BucketSpec | None = None,
    ) -> None:
        self.spark = namespace.spark
        self.partitioning = partitioning
        self.bucketing = bucketing
        self.name = f"{namespace.name}.{name}"
        self.folder = f"{namespace.folder}/{name}"
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.spark.catalog.tableExists(self.name):
            self._register()

    def read(self) -> DataFrame:
        """Read the declared columns. Materialize the result if later writes must not affect it."""
        return self.stored().drop(*(self.partitioning or ())[:1])

    def stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column."""
        df = self.spark.table(self.name)
        if partitions is None:
            return df
        return df.filter(col(self.partitioning.column).isin(list(partitions)))

    def partitions(self) -> list[str]:
        """List the partition values registered in the catalog."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [unquote(row.partition.partition("=")[2]) for row in partition_rows]

    def append(self, rows: DataFrame) -> None:
        """Append rows, filling missing columns with nulls."""
        self._placed(rows).write.insertInto(self.name)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, rows: DataFrame) -> None:
        """Replace the partitions present in ``rows``, or the whole table if it is unpartitioned."""
        self._swap_in(self._placed(rows))

    def superseded(self) -> list[str]:
        """List the directories the catalog no longer references, for the owner's retention job.

        Call this only when no write is in progress.
        """
        input_dirs = {
            unquote(file.rpartition("/")[0]) for file in self.stored().inputFiles()
        }
        active_dirs = {qualify_path(self.spark, folder) for folder in input_dirs}
        all_dirs = self._glob(
            f"*/{self.partitioning.column}=*" if self.partitioning else "*"
        )
        return [folder for folder in all_dirs if folder not in active_dirs]

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Cast to the table schema, add the partition column and repartition to avoid small files."""
        input_columns = {name: f"`{name}`" for name in rows.columns}
        cast_exprs = [
            f"CAST({input_columns.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in self.schema
        ]
        if not self.partitioning:
            return rows.selectExpr(*cast_exprs)
        partition_col, partition_expr = self.partitioning
        rows = rows.selectExpr(
            *cast_exprs,
            input_columns.get(
                partition_col, f"nvl({partition_expr}, 'none') AS {partition_col}"
            ),
        )
        if self.bucketing:
            return rows.repartition(self.bucketing.buckets, *self.bucketing.columns)
        return rows.hint("rebalance", partition_col)

    def _swap_in(self, prepared_df: DataFrame) -> None:
        """Write to a temporary table, then point this table at its directories in a single step."""
        version = f"{time.time_ns():020d}"
        temp_table = f"{self.name}_{version}"
        folder = f"{self.folder}/rewritten-{version}"
        self._declare(temp_table, folder)
        try:
            prepared_df.write.insertInto(temp_table)
            if self.partitioning:
                self._take_partitions(temp_table)
            else:
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {quote_literal(folder)}"
                )
        finally:
            self.spark.sql(f"DROP TABLE {temp_table}")
            self.spark.catalog.refreshTable(self.name)

    def _take_partitions(self, temp_table: str) -> None:
        """Repoint partitions in bulk via the session catalog; SET LOCATION handles only one at a time."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {temp_table}").collect()
        self._add_partitions(
            [f"{self.folder}/first/{row.partition}" for row in partition_rows]
        )
        session_state = self.spark._jsparkSession.sessionState()
        source, target = map(
            session_state.sqlParser().parseTableIdentifier, (temp_table, self.name)
        )
        new_partitions = session_state.catalog().listPartitions(
            source, self.spark._jvm.scala.Option.empty()
        )
        session_state.catalog().alterPartitions(target, new_partitions)

    def _register(self) -> None:
        """Register the table over its directory, as every application without a metastore must.

        Each partition points to the directory of its latest completed write.
        """
        committed_dirs = [
            marker.rpartition("/")[0] for marker in self._glob("rewritten-*/_SUCCESS")
        ]
        write_dirs = {f"{self.folder}/first", *committed_dirs}
        self._declare(
            self.name, min(write_dirs) if self.partitioning else max(write_dirs)
        )
        if self.partitioning:
            split_paths = (
                path.rpartition("/")
                for path in self._glob(f"*/{self.partitioning.column}=*")
            )
            latest_dirs = {
                name: f"{parent}/{name}"
                for parent, _, name in split_paths
                if parent in write_dirs
            }
            self._add_partitions(latest_dirs.values())

    def _declare(self, name: str, folder: str) -> None:
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        clauses = [f"LOCATION {quote_literal(folder)}"]
        if self.partitioning:
            clauses.append(f"PARTITIONED BY ({self.partitioning.column} string)")
        if self.bucketing:
            num_buckets = self.bucketing.buckets
            keys = ", ".join(self.bucketing.columns)
            clauses.append(
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {num_buckets} BUCKETS"
            )
        fs, path = resolve_hadoop_path(self.spark, folder)
        fs.mkdirs(path)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet {' '.join(clauses)}"
        )

    def _add_partitions(self, folders: Collection[str]) -> None:
        clauses = (
            f"PARTITION ({self.partitioning.column} = {quote_literal(folder.rpartition('=')[2])})"
            f" LOCATION {quote_literal(folder)}"
            for folder in folders
        )
        if folders:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _glob(self, pattern: str) -> list[str]:
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.folder)
        fs, glob_path = resolve_hadoop_path(self.spark, f"{escaped_root}/{pattern}")
        return sorted(
            status.getPath().toString() for status in fs.globStatus(glob_path)
        )


class RowCountTable(Table):
    """A source table's ``row_count`` per partition and ``keys``, with the same bucketing.

    Data files are immutable, so a partition is recounted only when its set of files changes,
    regardless of the writer. Counts persisted by an earlier run are not reused.
    """

    def __init__(
        self, namespace: Namespace, name: str, source_table: Table, keys: list[str]
    ) -> None:
        schema = StructType([source_table.schema[key] for key in keys]).add(
            "row_count", "long"
        )
        super().__init__(
            namespace, name, schema, source_table.partitioning, source_table.bucketing
        )
        self.counted, self.keys = source_table, keys
        self._files: dict[str, set[str]] = {}

    def refresh(self) -> None:
        """Recount the partitions whose files have changed since the last refresh."""
        listings = (
            (p, self.counted.stored([p]).inputFiles())
            for p in self.counted.partitions()
        )
        partition_files = {
            partition: set(paths) for partition, paths in listings if paths
        }
        if changed_partitions := [
            p for p in partition_files if partition_files[p] != self._files.get(p)
        ]:
            grouped = self.counted.stored(changed_partitions).groupBy(
                *self.keys, self.partitioning.column
            )
            self.replace(grouped.agg(count("*").alias("row_count")))
        self._files = partition_files

    def current(self) -> DataFrame:
        """Refresh and return the counts, including the partition column."""
        self.refresh()
        stale_partitions = [
            partition for partition in self.partitions() if partition not in self._files
        ]
        return self.stored().filter(
            ~col(self.partitioning.column).isin(stale_partitions)
        )


class KeyedTable(Table):
    """A table that supports upserts and updates by key, bucketed by a prefix of its ``keys``.

    A row stays in the partition it was first written to, so with time-based partitioning the cost
    of a write depends on the age of the affected rows. Existing rows are never shuffled.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: str | StructType,
        keys: list[str],
        partitioning: PartitionSpec,
        bucketing: BucketSpec,
    ) -> None:
        super().__init__(namespace, name, schema, partitioning, bucketing)
        self.keys = keys
        self.counts: RowCountTable | None = None

    def folded(self) -> DataFrame:
        """Return ``counts`` if maintained, else all rows, for queries that need only a key prefix."""
        return self.counts.current() if self.counts else self.stored()

    def touched_by(self, source_df: DataFrame) -> set[str]:
        """Return the partitions an upsert would rewrite, or an empty set if an append is enough.

        Raises ``LedgerError`` for nulls in NOT NULL columns or, otherwise, duplicate source keys.
        """
        prepared_df = self._placed(source_df)
        partition_col = self.partitioning.column
        required_cols = [field.name for field in self.schema if not field.nullable]
        source_keys_df = prepared_df.groupBy(*self.keys).agg(
            F.min(partition_col).alias(partition_col),
            source_validation_error(self.keys + required_cols).alias("fault"),
        )
        # Deduplicate within each bucket so the join does not sort every existing row of a bucket key.
        target_keys_df = (
            self.folded().select(*self.bucketing.columns, partition_col).distinct()
        )
        matched_df = target_keys_df.join(
            source_keys_df, self.bucketing.columns, "left_semi"
        )
        summary = source_keys_df.selectExpr(
            partition_col, "fault", "false AS is_stored"
        )
        summary = (
            summary.union(matched_df.selectExpr(partition_col, "NULL", "true"))
            .distinct()
            .collect()
        )
        if error_codes := {row.fault for row in summary} - {None}:
            raise LedgerError(max(error_codes))
        return (
            {row[partition_col] for row in summary}
            if any(row.is_stored for row in summary)
            else set()
        )

    def merge(
        self,
        source_df: DataFrame,
        update_condition: Column | None = None,
        touched: set[str] | None = None,
    ) -> None:
        """Upsert rows in a single write; see ``upsert_rows``.

        ``source_df`` is read twice unless ``touched`` is given. It must be the result of
        ``touched_by`` for these rows or a superset of them.
        """
        touched = self.touched_by(source_df) if touched is None else touched
        if not touched:
            self.append(source_df)
            return
        target_df = self.stored(touched)
        prepared_df = self._placed(source_df)
        merged_df = upsert_rows(
            target_df,
            prepared_df,
            self.keys,
            update_condition,
            kept=[self.partitioning.column],
        )
        self._swap_in(merged_df.selectExpr(*target_df.columns))

    def update(self, rows: DataFrame, partitions: Collection[str]) -> None:
        """Write back modified rows read via ``stored``. They must include every row for their keys."""
        unchanged_df = self.stored(partitions).join(rows, self.keys, "left_anti")
        self._swap_in(self._placed(rows).unionByName(unchanged_df))


def parquet_table_ref(spark: SparkSession, location: str) -> str:
    """Return a reference to a Parquet path that any session can use in a SQL FROM clause."""
    return f"parquet.`{qualify_path(spark, location).replace('`', '``')}`"
