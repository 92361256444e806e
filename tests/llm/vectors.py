"""Helpers for building small embedding DataFrames in tests."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame


def make_embeddings_df(spark, rows: list[tuple], num_partitions: int = 3) -> DataFrame:
    ids, vectors = list(zip(*rows)) or ([], [])
    columns = pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))
    return spark.createDataFrame(
        pa.table(columns, ["vec_id", "embedding"])
    ).repartition(num_partitions)


def make_invalid_rows(dim: int) -> list[tuple]:
    """Return invalid embedding rows that every operator on a `dim`-dimensional grid drops."""
    invalid_vectors = [
        [invalid_value] + [0.5] * (dim - 1)
        for invalid_value in (None, math.nan, math.inf, -math.inf, 1e300)
    ]
    return list(enumerate([None, [], [0.5] * (dim + 1), *invalid_vectors], 10_000))
