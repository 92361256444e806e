"""Shuffle packed keys between the sections of a corpus without hot-key skew.

A section is a hash partition of the documents, a few megabytes that a task holds in memory. It
emits each of its distinct keys once, to the key's bucket, and there are as many buckets as
sections. Keys are shuffled as packed integers, with one row per section and bucket.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from runledger.llm.batches import to_binary_array, flatten_strings, run_bounds
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

SECTION_BYTES = 8 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTES_PER_KEY = 64
# Spark tracks a shuffle block per pair of tasks, so exceeding this task count is opt-in.
_MOST_TASKS = 1 << 14


def plan_sections(
    docs: DataFrame, section_bytes: int = SECTION_BYTES
) -> tuple[int, int]:
    """Return the total size of ``text`` in bytes and the number of sections to partition it into.

    Above a terabyte the section size grows, so that sections never outnumber the keys in a bucket.
    Even a key emitted by every section then at most doubles the size of its bucket.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_bytes = max(section_bytes, math.isqrt(_BYTES_PER_KEY * total_bytes))
    return total_bytes, max(
        -(-total_bytes // target_bytes),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )


def group_one_key_per_task(rows: DataFrame, key: str, num_keys: int) -> GroupedData:
    """Group rows by ``key``, a section or bucket id below ``num_keys``, with one key per task.

    Hash partitioning so few keys would leave a third of the tasks idle and give others several. If
    ``num_keys`` exceeds both ``_MOST_TASKS`` and the session's shuffle partitions, keys are
    assigned to tasks round-robin.
    """
    max_tasks = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MOST_TASKS
    )
    return rows.repartitionById(min(num_keys, max_tasks), key).groupBy(key)


def short_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a key with its bucket id in the high 32 bits and a hash in the low 32."""
    mixed = hashes.view(np.uint64) * HASH_MULTIPLIER
    return ((mixed >> 32) % buckets << 32 | mixed & 0xFFFFFFFF).view(np.int64)


def pack_by_bucket(
    sections: np.ndarray, buckets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Return one row per run of equal ``section`` and ``bucket``, with values packed as uint32."""
    bounds = run_bounds(sections, buckets)
    key_columns = {"section": sections[bounds[:-1]], "bucket": buckets[bounds[:-1]]}
    value_columns = {
        name: np.ascontiguousarray(values, "<u4") for name, values in columns.items()
    }
    return pa.table(
        {name: values.astype(np.int32) for name, values in key_columns.items()}
        | {
            name: to_binary_array(values, values.strides[0] * bounds)
            for name, values in value_columns.items()
        }
    )


def unpacked(rows: pa.Table) -> list[np.ndarray]:
    """Unpack the output of ``pack_by_bucket`` into flat arrays, in argument order.

    The first packed column must hold one value per entry.
    """
    value_columns = [flatten_strings(column) for column in rows.columns[2:]]
    counts = np.diff(value_columns[0][1]) // 4
    key_columns = [np.repeat(column.to_numpy(), counts) for column in rows.columns[:2]]
    return key_columns + [data.view("<u4") for data, _ in value_columns]
