"""Integer quantisation of embeddings, so that sums are exact and independent of partitioning."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, size, struct, transform

from runledger.llm.batches import Batches, sizes_to_offsets
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

WIDE_DECIMAL = pa.decimal128(38, 0)
# Below this magnitude, the difference between two entries fits in a long.
_ENTRY_LIMIT = 2.0**61
_LIMB_BASE = 1 << 64
_MINI_BATCH_ROWS = 2048


def quantise_embeddings(
    embeddings: DataFrame, steps: int, origin: int = 0, dimensions: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and a ``vector`` of ``floor(steps * entry) + origin`` for each valid row.

    A row is dropped if its ``embedding`` is null, has a length other than ``dimensions``, or has an
    entry that is null, non-finite or at least 2^61 in magnitude after scaling. ``dimensions``
    defaults to the most common non-zero length, the largest on ties. Ids may be null or duplicated.
    """

    def scale(entry: Column) -> Column:
        return steps * entry.cast("double")

    valid_df = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    valid_df = valid_df.filter(
        forall("embedding", lambda entry: F.abs(scale(entry)) < _ENTRY_LIMIT)
    )
    if dimensions is None:
        length_counts_df = (
            valid_df.groupBy(size("embedding").alias("length"))
            .count()
            .filter("length > 0")
        )
        dimensions = (
            length_counts_df.agg(F.max(struct("count", "length"))["length"]).first()[0]
            or 1
        )
    vector = transform("embedding", lambda entry: floor(scale(entry)) + origin)
    return valid_df.filter(size("embedding") == dimensions).select(
        "vec_id", vector.alias("vector")
    )


def iter_mini_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of at most ``_MINI_BATCH_ROWS`` rows."""
    for batch in batches:
        yield from (
            batch[start : start + _MINI_BATCH_ROWS]
            for start in range(0, len(batch), _MINI_BATCH_ROWS)
        )


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = sizes_to_offsets(np.full(len(matrix), matrix.shape[1]))
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def widen_for_products(values: np.ndarray, num_products: int) -> np.ndarray:
    """Upcast to Python ints if a sum of ``num_products`` pairwise products could overflow int64."""
    fits_int64 = num_products * int(np.abs(values).max(initial=0)) ** 2 < 1 << 63
    return values if fits_int64 else values.astype(object)


def sum_exact(
    df: DataFrame, compute_summands: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the integer arrays computed per mini-batch element-wise; empty if there are no rows.

    Each task emits one row per array position, split into two decimal limbs, so totals cannot
    overflow and only the totals are collected to the driver.
    """

    def sum_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = sum(
            compute_summands(batch).astype(object)
            for batch in iter_mini_batches(batches)
        )
        if isinstance(totals, np.ndarray):
            limbs = (
                pa.array(limb.tolist(), WIDE_DECIMAL)
                for limb in (totals // _LIMB_BASE, totals % _LIMB_BASE)
            )
            yield pa.record_batch(
                [np.arange(len(totals)), *limbs], ["place", "high", "low"]
            )

    partial_sums_df = df.mapInArrow(
        sum_partition, "place long, high decimal(38, 0), low decimal(38, 0)"
    )
    totals = sorted(
        partial_sums_df.groupBy("place").agg(F.sum("high"), F.sum("low")).collect()
    )
    return np.array(
        [int(high) * _LIMB_BASE + int(low) for _, high, low in totals], object
    )
