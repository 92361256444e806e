"""Upserts for plain Parquet: update matched rows, insert unmatched rows and never delete."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    expr,
    first,
    isnotnull,
    isnull,
)
from pyspark.sql.types import IntegralType

from runledger.functions.rules import any_null, first_match
from runledger.schemas import RETRYABLE_STATUSES

# Bloom filter size in 64-bit words. A fully populated filter is a broadcast table of about 100 MB.
FILTER_WORDS = 2_000_000


def source_validation_error(required: list[str]) -> Column:
    """Aggregate one key's source rows to an error code, or to null if they can be merged."""
    return first_match(
        (bool_or(any_null(required)), "REQUIRED_COLUMN_NULL"),
        ("count(*) > 1", "DUPLICATE_SOURCE_KEY"),
    )


def build_key_bloom_filter(
    lookup_df: DataFrame, keys: list[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that prefilters a large table to rows whose key may be in ``lookup_df``.

    The Bloom filter is applied at the table scan. Only its non-zero words are broadcast, so it is
    tiny for a few keys and never exceeds ``FILTER_WORDS`` rows. The false positive rate is about
    10% at 25 million keys, so follow it with an exact join. Integer keys may differ in width
    between the two sides; other key types must match.
    """
    integer_cols = {
        field.name
        for field in lookup_df.schema
        if isinstance(field.dataType, IntegralType)
    }
    widened_keys = (
        f"bigint({name})" if name in integer_cols else name for name in keys
    )
    key_hash = f"xxhash64({', '.join(widened_keys)})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    bloom_filter_df = lookup_df.groupBy(expr(f"{word_index} AS filter_word")).agg(
        expr(f"bit_or({bitmask}) AS filter")
    )
    might_contain = expr(f"{word_index} = filter_word AND ({bitmask}) & ~filter = 0")
    return lambda df: df.join(broadcast(bloom_filter_df), might_contain, "left_semi")


def upsert_rows(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    update_condition: Column | None = None,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``source`` into ``target`` and return all resulting rows, each with a new ``action``.

    A matched target row is REPLACED, except for the ``kept`` columns, if ``update_condition`` holds
    or is omitted; the condition refers to the ``stored`` and ``incoming`` structs. Other target
    rows are KEPT, and duplicates are evaluated independently. Unmatched source rows are INSERTED.

    Both sides go through a single window operation. If they are co-partitioned on a subset of the
    keys, as with bucketed tables, neither is shuffled.
    """
    value_cols = (
        name for name in source.columns if name not in (*keys, *kept, "action")
    )
    value_struct = f"struct({', '.join(value_cols)})"
    combined_df = source.selectExpr(
        *keys, *kept, f"{value_struct} AS incoming"
    ).unionByName(
        target.selectExpr(*keys, *kept, f"{value_struct} AS stored"),
        allowMissingColumns=True,
    )
    key_window = Window.partitionBy(*keys)
    matched_df = combined_df.withColumns(
        {
            "incoming": first("incoming", ignorenulls=True).over(key_window),
            "stored_rows": count("stored").over(key_window),
        }
    )
    should_replace = (
        isnotnull("incoming")
        if update_condition is None
        else isnotnull("incoming") & update_condition
    )
    action = first_match(
        ("stored IS NULL", "INSERTED"), (should_replace, "REPLACED"), default="KEPT"
    )
    return (
        matched_df.filter("stored IS NOT NULL OR stored_rows = 0")
        .withColumn("action", action)
        .selectExpr(
            *keys,
            "inline(array(if(action = 'KEPT', stored, incoming)))",
            *kept,
            "action",
        )
    )


def is_forward_transition() -> Column:
    """Return the registry's update condition: the row gains its first digest or is retryable."""
    gains_digest = isnull("stored.archive_sha256") & isnotnull(
        "incoming.archive_sha256"
    )
    return gains_digest | col("stored.capture_status").isin(RETRYABLE_STATUSES)
