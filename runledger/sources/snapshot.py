"""Snapshots: directories that contain one Parquet dataset per input table."""

from collections.abc import Iterator, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from runledger import schemas
from runledger.session import configure_session, resolve_hadoop_path
from runledger.settings import Settings

DEFAULT_SNAPSHOT_TIME = datetime(2026, 3, 1, tzinfo=UTC)
SNAPSHOT_TIME_CONF = "spark.runledger.snapshotTime"


def read_table(
    spark: SparkSession, name: str, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one of the known tables with its declared schema, from Parquet, JSON lines or ORC."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).format(file_format).load(path)


class Snapshot(Mapping[str, DataFrame]):
    """The input tables as of one moment: ``snapshot["job_runs"]`` reads ``job_runs.parquet``.

    Lookbacks count back from that moment. ``spark.runledger.snapshotTime`` names it in ISO 8601.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.spark = configure_session(spark)
        self.folder = base_dir
        snapshot_time = spark.conf.get(
            SNAPSHOT_TIME_CONF, DEFAULT_SNAPSHOT_TIME.isoformat()
        )
        self.settings = Settings(now=datetime.fromisoformat(snapshot_time))

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet dataset."""
        return f"{self.folder}/{name}.parquet"

    def size(self, *table_names: str) -> int:
        """Return the total size of the given tables in bytes."""
        locations = (
            resolve_hadoop_path(self.spark, self.path(name)) for name in table_names
        )
        return sum(
            hadoop_fs.getContentSummary(path).getLength()
            for hadoop_fs, path in locations
        )

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, name, self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(schemas.TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(schemas.TABLE_SCHEMAS)

    def records(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the registry, the invocation facts and the node facts."""
        return self["capture_registry"], self["invocations"], self["node_results"]
