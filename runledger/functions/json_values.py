"""Strict JSON parsing with Spark's variant type. Values of the wrong type are treated as null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    schema_of_variant,
    substring,
    try_parse_json,
    try_validate_utf8,
    try_variant_get,
    when,
)


def parse_framed_json(content: Column, digest: Column) -> Column:
    """Parse UTF-8 bytes as the array ``[document, digest]``; null if they are malformed.

    Spark's parser ignores trailing content after the first value. A document cannot contain its
    own digest, so finding the digest at index 1 proves that the input held exactly one value.
    """
    text = try_validate_utf8(content.cast("string"))
    return try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))


def is_single_value(framed_json: Column, digest: Column) -> Column:
    """Check that the input to ``parse_framed_json`` was exactly one well-formed JSON value."""
    return (
        try_variant_get(framed_json, "$[1]", "string").eqNullSafe(digest)
        & digest.isNotNull()
    )


def is_string(value: Column) -> Column:
    """Check whether a value is a JSON string."""
    return schema_of_variant(value) == "STRING"


def string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(is_string(value), value.try_cast("string"))


def as_bounded_string(value: Column, max_length: int) -> Column:
    """Return the value if it is a JSON string of 1 to ``max_length`` characters, otherwise null."""
    return when(length(value.try_cast("string")).between(1, max_length), string(value))


def string_or_default(value: Column, default: Column, max_length: int) -> Column:
    """Return a non-empty JSON string or the default, truncated to ``max_length`` characters."""
    return substring(coalesce(nullif(string(value), lit("")), default), 1, max_length)


def as_integer(value: Column) -> Column:
    """Return a 64-bit JSON integer; other values, such as ``1.0``, ``"1"`` or ``true``, are null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_duration_seconds(value: Column) -> Column:
    """Return the value if it is a finite, positive JSON number, otherwise zero."""
    number = value.try_cast("double")
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when((number > 0) & (number < float("inf")) & is_number, number).otherwise(
        0.0
    )
