"""Data quality tests. Each returns its violations, so an empty result means the test passed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, struct

from runledger.functions.rules import any_null, any_of
from runledger.operators.models import aggregate_station_metrics

TOLERANCE = 0.01

OBSERVATION_INVARIANTS = [
    "mean_temp_c BETWEEN min_temp_c AND max_temp_c",
    "least(temperature_range_c, precipitation_mm) >= 0",
    f"abs((min_temp_c + max_temp_c) / 2 - mean_temp_c) <= {TOLERANCE}",
    f"abs(max_temp_c - min_temp_c - temperature_range_c) <= {TOLERANCE}",
    "is_wet_day = (precipitation_mm > 0)",
]
SUMMARY_INVARIANTS = [
    "first_observation_date <= last_observation_date",
    "observation_days > 0",
    "wet_days BETWEEN 0 AND observation_days",
    "total_precipitation_mm >= 0",
    "average_mean_temp_c BETWEEN period_min_temp_c AND period_max_temp_c",
]


def not_null(relation: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return relation.filter(isnull(column))


def find_duplicate_keys(relation: DataFrame, keys: list[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain a null."""
    counts_df = (
        relation.dropna(subset=keys).groupBy(*keys).agg(count("*").alias("occurrences"))
    )
    return counts_df.filter("occurrences > 1")


def unique(relation: DataFrame, column: str) -> DataFrame:
    """Return each duplicate value in ``column`` as ``repeated_value``, with its ``occurrences``."""
    return find_duplicate_keys(relation, [column]).withColumnRenamed(
        column, "repeated_value"
    )


def observation_ranges(observations: DataFrame) -> DataFrame:
    """Return the observations with nulls, out-of-range values or inconsistent derived columns."""
    has_nulls = any_null(observations.drop("weather_observation_key").columns)
    return observations.filter(
        has_nulls | any_of(~expr(rule) for rule in OBSERVATION_INVARIANTS)
    )


def summary_reconciles(summary: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the ``station_id`` of each summary row that is invalid, missing or fails to reconcile.

    The expected summary is grouped by ``station_id`` only, so a renamed station is reported once
    per name.
    """
    has_one_name = (F.min("station_name") == F.max("station_name")).alias(
        "has_one_name"
    )
    expected_df = aggregate_station_metrics(observations, ["station_id"], has_one_name)
    expected_df = expected_df.select("station_id", struct("*").alias("expected"))
    match_conditions = [
        (
            f"abs({name} - expected.{name}) <= {TOLERANCE}"
            if dtype == "double"
            else f"{name} = expected.{name}"
        )
        for name, dtype in summary.drop("station_id", "station_name").dtypes
    ]
    rules = [
        "station_name IS NOT NULL",
        "expected.has_one_name",
        *SUMMARY_INVARIANTS,
        *match_conditions,
    ]
    joined_df = summary.join(expected_df, "station_id", "full")
    return joined_df.filter(f"({' AND '.join(rules)}) IS NOT TRUE").select("station_id")
