"""Staging areas for build output files, backed by a listing table or a directory tree."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing, suppress
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from runledger import schemas
from runledger.errors import LedgerError
from runledger.functions import paths
from runledger.functions.rules import first_match
from runledger.operators.staged import (
    READ_ERROR,
    extract_attempt_entries,
    filter_entries_by_items,
    filter_entries_by_runs,
)
from runledger.schemas import ATTEMPT_KEY, JOB_KEY, RUN_KEY
from runledger.session import (
    resolve_hadoop_path,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    register_pickle_by_value,
)
from runledger.settings import MIB, Settings
from runledger.sources.storage import (
    FileSystemConnector,
    FileEntry,
    FileTree,
    make_tree_opener,
)
from runledger.sources.tables import Table

ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "entry_type": pa.string(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
ENTRY_KEY = ["path", "modified_at"]
FILE_ARROW_SCHEMA = ENTRY_ARROW_SCHEMA.append(pa.field("content", pa.binary()))
BUILD_FILE_SUFFIXES = f"/{paths.MANIFEST_FILE}", f"/{paths.RESULTS_FILE}"
MAX_BATCH_BYTES = 32 * MIB
MAX_BATCH_ENTRIES = 10_000

register_pickle_by_value(__name__)


class Survey(NamedTuple):
    """The result of listing a staging area.

    ``faults`` holds the jobs whose ``entries`` may be incomplete, each with an ``error_code``.
    """

    entries: DataFrame
    faults: DataFrame | None = None

    def of_runs(self, runs_df: DataFrame, settings: Settings) -> "Survey":
        """Filter entries to the given runs, so a small batch does not shuffle a large backlog."""
        return self._replace(
            entries=filter_entries_by_runs(self.entries, runs_df, settings)
        )

    def sound(self, df: DataFrame) -> DataFrame:
        """Exclude the rows of jobs that had a listing error."""
        return df if self.faults is None else df.join(self.faults, JOB_KEY, "left_anti")


class StagingArea(Protocol):
    """The staging area interface used by the collector."""

    removable: bool

    def survey(self, runs_df: DataFrame) -> Survey:
        """List at least these runs' entries: ``path``, ``entry_type``, ``length``, ``modified_at``."""

    def files(self, items_df: DataFrame, settings: Settings) -> DataFrame:
        """Return the entries under each item's ``staging_path``, including file ``content``."""

    def remove(self, entries_df: DataFrame) -> None:
        """Remove the given entries. Each must include the ``staging_path`` of its attempt."""


class TableStagingArea:
    """A private view of a listing table that records removed entries as tombstones."""

    removable = True

    def __init__(self, source_df: DataFrame, tombstone_table: Table) -> None:
        self._original = source_df
        self._removed = tombstone_table

    def listing(self) -> DataFrame:
        """Return the remaining entries. A path that was rewritten after its removal is included."""
        return _exclude_entries(self._original, self._removed.read())

    def survey(self, runs_df: DataFrame) -> Survey:
        """Return the full listing, since it is already a table."""
        return Survey(self.listing())

    def files(self, items_df: DataFrame, settings: Settings) -> DataFrame:
        """Return the items' entries, filtering them before any content is shuffled.

        The items' tombstones are looked up first. There are usually few or none, whereas a join
        with the full tombstone table would shuffle and sort the content.
        """
        entries_df = filter_entries_by_items(self._original, items_df, settings)
        tombstones_df = self._removed.read()
        if not tombstones_df.inputFiles():
            return entries_df
        item_tombstones_df = extract_attempt_entries(tombstones_df, settings).join(
            items_df, "staging_path", "left_semi"
        )
        item_tombstones_df, metrics = materialize_with_metrics(
            item_tombstones_df.select(ENTRY_KEY), "removals", rows=count("*")
        )
        return (
            _exclude_entries(entries_df, item_tombstones_df)
            if metrics["rows"]
            else entries_df
        )

    def remove(self, entries_df: DataFrame) -> None:
        """Soft-delete entries by appending tombstones, so the remaining content is not rewritten."""
        self._removed.append(entries_df)


class FolderStaging:
    """A directory tree at a path mounted on every executor, or at a URI; see ``make_tree_opener``.

    Executors list the tree and read its files, so no entry passes through the driver. The tree is
    treated as read-only: its owner deletes the directories on the cleanup worklist, and the next
    sweep records them as deleted.
    """

    removable = False

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        connector: FileSystemConnector | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self._open = make_tree_opener(spark, root, connector)

    def listing(self) -> DataFrame:
        """List every file, symlink and empty directory in listing table format, without content."""
        entries_df = self._top()
        for _ in ATTEMPT_KEY:
            entries_df = self._spread(self._descend(entries_df, 1))
        return self._to_the_bottom(entries_df)

    def survey(self, runs_df: DataFrame) -> Survey:
        """List only the directories of the given runs, without following symlinks.

        Spark's built-in file source would omit empty files, empty directories and symlinks. Entries
        are repartitioned at every level down to the runs, so one large job does not skew a task.
        Attempts under a path that cannot be traversed would be recorded as never produced, so such
        a path is reported as an error for its job. Only an unlistable root fails the whole listing.
        """
        segment_formats = [f"/{name}=%d" for name in RUN_KEY]
        run_prefixes = [
            format_string("".join(segment_formats[:n]), *RUN_KEY[:n]).alias("way")
            for n in (1, 2, 3)
        ]
        runs_df = materialize(runs_df.select(*RUN_KEY).distinct(), "surveyed-runs")
        relative_path = regexp_replace(
            substr("path", lit(len(self.root) + 1)), "=0+(?=[0-9])", "="
        )

        entries_df = root_df = self._top()
        is_leaf = col("entry_type") != "directory"
        for prefix in run_prefixes:
            # Leaves need no further listing and may be errors, so keep all via an empty join key.
            prefixes_df = (
                runs_df.select(prefix).union(root_df.select(lit(""))).distinct()
            )
            entries_df = self._descend(entries_df, 1)
            level_df = entries_df.withColumn(
                "way", when(is_leaf, "").otherwise(relative_path)
            )
            entries_df = self._spread(
                level_df.join(prefixes_df, "way", "left_semi").drop("way")
            )
        entries_df = self._to_the_bottom(entries_df)

        ancestor_pattern = reduce(
            lambda acc, name: f"(/{name}=[0-9]+{acc})?", ATTEMPT_KEY[-2::-1], ""
        )
        path_errors_df = entries_df.filter(
            is_leaf & relative_path.rlike(rf"\A{ancestor_pattern}\z")
        ).select(
            substring_index(relative_path, "/", len(RUN_KEY) + 1).alias("way"),
            first_match(
                ("entry_type = 'unreadable'", READ_ERROR),
                default="STAGING_DIRECTORY_TYPE_INVALID",
            ).alias("error_code"),
        )
        job_prefixes_df = runs_df.select(
            *JOB_KEY, explode(array(*run_prefixes)).alias("way")
        )
        return Survey(
            entries_df,
            job_prefixes_df.join(path_errors_df, "way").drop("way").distinct(),
        )

    def files(self, items_df: DataFrame, settings: Settings) -> DataFrame:
        """List the items' directories again and read any manifest and results files in them."""
        directories_df = _to_directory_entries(
            items_df.selectExpr("staging_path AS path").dropna()
        )
        read_batches = partial(
            _read_attempts, self._open, settings.limits.archive_bytes
        )
        return self._spread(directories_df).mapInArrow(
            read_batches, schemas.STAGED_FILES_SCHEMA
        )

    def remove(self, entries_df: DataFrame) -> None:
        """Do nothing, since the tree is read-only."""

    def _top(self) -> DataFrame:
        single_row_df = self.spark.range(1, numPartitions=1)
        return _to_directory_entries(single_row_df.select(lit(self.root).alias("path")))

    def _spread(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.repartition(
            self.spark.sparkContext.defaultParallelism, "path"
        )

    def _descend(self, entries_df: DataFrame, levels: int | None) -> DataFrame:
        """Expand each directory into its contents, ``levels`` deep, or fully if that is None."""
        return entries_df.mapInArrow(
            partial(_walk, self._open, levels), schemas.STAGED_ENTRIES_SCHEMA
        )

    def _to_the_bottom(self, entries_df: DataFrame) -> DataFrame:
        is_unreadable_root = (col("path") == self.root) & (
            col("entry_type") != "directory"
        )
        entries_df, metrics = materialize_with_metrics(
            self._descend(entries_df, None),
            "listing",
            closed=count_if(is_unreadable_root),
        )
        if metrics["closed"]:
            raise LedgerError(READ_ERROR)
        return entries_df


class ScratchStagingArea(FolderStaging):
    """A new directory tree for this run's builds. It deletes only directories that it created."""

    removable = True

    def __init__(self, spark: SparkSession) -> None:
        root = new_scratch_path(spark, "staging")
        hadoop_fs, path = resolve_hadoop_path(spark, root)
        hadoop_fs.mkdirs(path)
        super().__init__(spark, root)
        self._made: set[str] = set()

    def stage(self, attempt_key: tuple[int, ...], files: Mapping[str, str]) -> None:
        """Write an attempt's files to a new directory in this tree."""
        self._made.add(stage_files(self.spark, self.root, attempt_key, files))

    def remove(self, entries_df: DataFrame) -> None:
        """Delete the entries' attempt directories, but only those created by ``stage``."""
        owned_paths_df = entries_df.filter(
            col("staging_path").isin(list(self._made))
        ).select("staging_path")
        for attempt_dir in self._made & {
            row.staging_path for row in owned_paths_df.distinct().collect()
        }:
            hadoop_fs, path = resolve_hadoop_path(self.spark, attempt_dir)
            hadoop_fs.delete(path, True)
            self._made.remove(attempt_dir)


def stage_files(
    spark: SparkSession,
    root: str,
    attempt_key: tuple[int, ...],
    files: Mapping[str, str],
) -> str:
    """Write text files to an attempt's staging directory and return its path."""
    attempt_dir = f"{root}/{paths.KEY_FORMAT % attempt_key}"
    for name, text in files.items():
        hadoop_fs, path = resolve_hadoop_path(spark, f"{attempt_dir}/{name}")
        # Use the raw local file system to avoid writing a checksum file next to each file.
        hadoop_fs = (
            hadoop_fs.getRawFileSystem()
            if hadoop_fs.getScheme() == "file"
            else hadoop_fs
        )
        with closing(hadoop_fs.create(path)) as file:
            file.write(text.encode())
    return attempt_dir


def _exclude_entries(entries_df: DataFrame, tombstones_df: DataFrame) -> DataFrame:
    return entries_df.join(tombstones_df, ENTRY_KEY, "left_anti").select(
        *entries_df.columns
    )


def _to_directory_entries(paths_df: DataFrame) -> DataFrame:
    """Build entries for expected directories. A null ``modified_at`` marks them as unverified."""
    return paths_df.selectExpr(
        "path",
        "'directory' AS entry_type",
        "0L AS length",
        "timestamp(NULL) AS modified_at",
    )


def _walk(
    open_tree: Callable[[], FileTree],
    levels: int | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for entries in batched(
        _list_leaf_entries(open_tree(), levels, batches), MAX_BATCH_ENTRIES
    ):
        yield pa.record_batch(list(zip(*entries)), schema=ENTRY_ARROW_SCHEMA)


def _read_attempts(
    open_tree: Callable[[], FileTree], limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield attempt directory entries, with the build files' ``content``, in bounded batches."""
    tree, rows, batch_bytes = open_tree(), [], 0
    for entry in _list_leaf_entries(tree, 2, batches):
        content = None
        is_build_file = entry.entry_type == "file" and entry.path.endswith(
            BUILD_FILE_SUFFIXES
        )
        if is_build_file and entry.length <= limit:
            with suppress(OSError):
                content = tree.read(entry.path, limit)
                batch_bytes += len(content)
        rows.append((*entry, content))
        if batch_bytes > MAX_BATCH_BYTES or len(rows) == MAX_BATCH_ENTRIES:
            yield pa.record_batch(list(zip(*rows)), schema=FILE_ARROW_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=FILE_ARROW_SCHEMA)


def _list_leaf_entries(
    tree: FileTree, levels: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[FileEntry]:
    start_entries = (FileEntry(**row) for batch in batches for row in batch.to_pylist())
    return (
        leaf
        for start_entry in start_entries
        for leaf in tree.leaves(start_entry, levels)
    )
