"""Skew-tolerant row numbering within groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from runledger.session import materialize


def with_position(df: DataFrame, keys: list[str], order_cols: list[str]) -> DataFrame:
    """Add ``group_size`` and each row's 1-based ``position`` in its group, ascending by ``order_cols``.

    ``row_number`` would sort a whole group in one task. Instead, range partitioning splits a skewed
    group across partitions, each partition is numbered locally, and a window over one row per group
    and partition computes the offsets. The partitions are materialized because their sampled range
    bounds may change when a task is retried. Keys must not be null.
    """
    sorted_df = df.repartitionByRange(*keys, *order_cols).sortWithinPartitions(
        *keys, *order_cols
    )
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    indexed_df = materialize(sorted_df.withColumns(id_cols), "slices")
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        indexed_df.groupBy(*keys, "slice")
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            *keys,
            "slice",
            (
                F.sum("size").over(group_window.orderBy("slice")) - col("last_serial")
            ).alias("shift"),
            F.sum("size").over(group_window).alias("group_size"),
        )
    )
    position = (col("serial") + col("shift")).alias("position")
    return indexed_df.join(offsets_df, [*keys, "slice"]).select(
        *df.columns, position, "group_size"
    )
