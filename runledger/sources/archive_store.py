"""The write-once, content-addressed store of evidence archives."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, sha2

from runledger.errors import LedgerError
from runledger.functions import paths
from runledger.functions.rules import first_match
from runledger.operators.merge import build_key_bloom_filter
from runledger.schemas import ATTEMPT_KEY, EVIDENCE_ARCHIVES_SCHEMA
from runledger.session import materialize_with_metrics, run_concurrently
from runledger.settings import Settings
from runledger.sources.layout import Layout
from runledger.sources.tables import Namespace, Table


class ArchiveStore(Table):
    """Immutable objects keyed by ``path`` and partitioned by the digest prefix in that path.

    Each row has a ``write_id``, so Parquet statistics can skip the files from other writes.
    """

    def __init__(self, namespace: Namespace, layout: Layout) -> None:
        schema = f"{EVIDENCE_ARCHIVES_SCHEMA}, write_id string"
        super().__init__(
            namespace, "evidence_archives", schema, layout.by_digest("path")
        )

    def read(self) -> DataFrame:
        """Return the ``path``, ``modified_at`` and ``content`` of every object."""
        return super().read().drop("write_id")

    def get(self, paths_df: DataFrame) -> DataFrame:
        """Return the objects at each ``path`` of a materialized DataFrame, plus any false positives.

        Dynamic partition pruning applies twice: Spark scans paths only in the partitions that could
        contain a requested object, then reads content only from those that do.
        """
        return self._at(self.stored_paths(paths_df))

    def put(
        self,
        objects_df: DataFrame,
        now: datetime,
        existing_paths_df: DataFrame | None = None,
    ) -> DataFrame:
        """Write each row's ``content`` to its ``path``, unless an object already exists there.

        ``objects_df`` must be materialized and unique by ``path``. Returns each path with the
        ``stored_sha256`` of the bytes read back and an ``is_new`` flag. Pass ``existing_paths_df``
        to reuse an already computed ``stored_paths`` result.
        """
        digest = sha2("content", 256).alias("stored_sha256")
        existing_paths_df = (
            self.stored_paths(objects_df)
            if existing_paths_df is None
            else existing_paths_df
        )
        write_id = lit(uuid.uuid4().hex)
        new_df = objects_df.join(existing_paths_df, "path", "left_anti")
        self.append(new_df.withColumns({"modified_at": lit(now), "write_id": write_id}))
        written_df = self._beside(objects_df).filter(col("write_id") == write_id)
        written_df = written_df.select("path", digest, lit(True).alias("is_new"))
        existing_df = (
            self._at(existing_paths_df)
            .select("path", digest)
            .join(existing_paths_df, "path", "left_semi")
        )
        return written_df.union(existing_df.withColumn("is_new", lit(False)))

    def stored_paths(self, paths_df: DataFrame) -> DataFrame:
        """Return the paths in a materialized DataFrame that exist, without reading any content."""
        existing_df = (
            self._beside(paths_df).select("path").join(paths_df, "path", "left_semi")
        )
        existing_df, metrics = materialize_with_metrics(
            existing_df, "stored-addresses", rows=count("*")
        )
        # limit(0) tells Spark the result is empty, so it drops the content scan from the plan.
        return existing_df if metrics["rows"] else existing_df.limit(0)

    def _at(self, paths_df: DataFrame) -> DataFrame:
        candidates_df = self._beside(paths_df).drop(
            "write_id", self.partitioning.column
        )
        return build_key_bloom_filter(paths_df, ["path"])(candidates_df)

    def _beside(self, paths_df: DataFrame) -> DataFrame:
        """Read the partitions that the given paths map to. The partition count is bounded."""
        partition_col, prefix_expr = self.partitioning
        # Dynamic partition pruning requires a filter on the other side of the join.
        prefixes_df = (
            paths_df.groupBy(expr(f"{prefix_expr} AS {partition_col}"))
            .count()
            .filter("count > 0")
        )
        return self.stored().join(broadcast(prefixes_df), partition_col, "left_semi")


def store_archives(
    store: ArchiveStore, archives_df: DataFrame, settings: Settings
) -> DataFrame:
    """Write the archives whose path does not exist yet, and return one result per input row.

    ``archives_df`` has one row per attempt: its key, ``zone``, ``archive_sha256`` and ``archive``.
    It is read more than once, so materialize it first. A result's ``action`` is WRITTEN, UNCHANGED
    or, if different content exists at the path, COLLISION; ``verified`` indicates whether the
    stored bytes match the digest in the path.
    """
    zone = col("zone")
    digest = col("archive_sha256")
    archive_path = paths.build_archive_path(settings.evidence_root, zone, digest).alias(
        "path"
    )
    archives_df = archives_df.select(
        *ATTEMPT_KEY, zone, digest, col("archive").alias("content"), archive_path
    )
    errors_df = archives_df.agg(F.min(paths.validate_attempt_key(zone, digest)))
    (error_code,), existing_paths_df = run_concurrently(
        store.spark, errors_df.first, lambda: store.stored_paths(archives_df)
    )
    if error_code:
        raise LedgerError(error_code)
    verified = digest.eqNullSafe(col("stored_sha256"))
    action = first_match(
        ("is_new", "WRITTEN"), (verified, "UNCHANGED"), default="COLLISION"
    )
    return archives_df.join(
        store.put(archives_df, settings.now, existing_paths_df), "path", "left"
    ).select(
        *ATTEMPT_KEY,
        "zone",
        col("path").alias("archive_path"),
        action.alias("action"),
        verified.alias("verified"),
    )
