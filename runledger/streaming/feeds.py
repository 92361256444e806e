"""Helpers for reading a table as a file stream and running ``foreachBatch`` queries on it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from runledger import schemas
from runledger.session import configure_session, discarding_intermediates


def read_feed_stream(
    spark: SparkSession,
    table_name: str,
    folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the named table's declared schema."""
    reader = configure_session(spark).readStream.schema(
        schemas.TABLE_SCHEMAS[table_name]
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to an idempotent handler.

    With an ``interval`` such as ``"15 minutes"``, the query runs until stopped. Without one, it
    processes all available data and terminates. Both modes resume from ``checkpoint`` on restart.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with discarding_intermediates(batch_df.sparkSession):
            batch_handler(batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
