"""Spark configuration that makes small test tables behave like large ones."""

import pytest

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.fixture
def scattered(spark):
    """Yield the session with tiny Arrow batches, multiple shuffle partitions and no auto-broadcast."""
    original_conf = {name: spark.conf.get(name) for name in SMALL_BATCH_CONF}
    for name, value in SMALL_BATCH_CONF.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in original_conf.items():
        spark.conf.set(name, value)
