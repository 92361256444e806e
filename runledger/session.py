"""Spark session configuration, shared scratch storage and materialized intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from py4j.java_gateway import JavaObject
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from runledger.errors import LedgerError

REQUIRED_CONF = {
    # Keep the last value of a duplicate JSON key; by default Spark rejects the document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split join partitions skewed by a hot job key, even if that adds an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows contain entire files, and a Python worker holds several copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
PREFERRED_CONF = {
    "spark.ui.enabled": "false",
    # Spark regenerates the plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Recording call sites costs several JVM round trips for every Column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Rows can contain entire files, so the default batch of 4,096 would not fit in task memory.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A sweep has more stages than the default codegen cache holds, forcing recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable the relation cache: a stale file listing would miss files added by other sessions.
    "spark.sql.filesourceTableRelationCacheSize": "0",
}

_intermediate_paths: ContextVar[list[str]] = ContextVar("intermediates")


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("runledger")
    builder = builder.config(map=PREFERRED_CONF | REQUIRED_CONF | (conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the configuration required for correctness, memory usage and skew handling."""
    for name, value in REQUIRED_CONF.items():
        spark.conf.set(name, value)
    return spark


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise LedgerError("RUNTIME_PARAMETER_INVALID", "set spark.checkpoint.dir")
        root = tempfile.mkdtemp(prefix="runledger-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/runledger/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, label: str = "step") -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    The result survives executor loss, is unaffected by later changes to its inputs, and has
    size statistics that Spark uses to decide whether to broadcast it in downstream joins.
    """
    spark = frame.sparkSession
    scratch_path = new_scratch_path(spark, label)
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(scratch_path)
    _intermediate_paths.get([]).append(scratch_path)
    return spark.read.schema(frame.schema).parquet(scratch_path)


def materialize_with_metrics(
    frame: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect aggregate metrics during the write, with no extra job.

    A metric may be None if the DataFrame is empty.
    """
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return (
        materialize(frame.observe(observation, *metric_columns), label),
        dict.fromkeys(metrics) | observation.get,
    )


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that ``materialize`` created inside the block."""
    created_paths: list[str] = []
    token = _intermediate_paths.set(created_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for scratch_path in created_paths:
            file_system, path = resolve_hadoop_path(spark, scratch_path)
            file_system.delete(path, True)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any location that Spark can access."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return a location's fully qualified URI, which resolves the same way in every session."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before raising any failure."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
