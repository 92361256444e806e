"""Data models for taxi trips, daily weather and the per-station summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    zeroifnull,
)

from runledger.functions.rounding import ExactSum, rounded_quotient, rounded_row_sum


def trips(seed: DataFrame) -> DataFrame:
    """Return each trip with its duration in minutes, computed from whole seconds."""
    duration_seconds = expr(
        "(unix_micros(tpep_dropoff_datetime) - unix_micros(tpep_pickup_datetime)) DIV 1000000"
    )
    return seed.select(
        col("tpep_pickup_datetime").alias("pickup_at"),
        col("tpep_dropoff_datetime").alias("dropoff_at"),
        "trip_distance",
        "fare_amount",
        "pickup_zip",
        "dropoff_zip",
        (rounded_quotient(duration_seconds * 100, lit(60)) / 100).alias("trip_minutes"),
    )


def long_trips(all_trips: DataFrame, minutes: float = 30) -> DataFrame:
    """Return the trips with a duration of at least ``minutes``."""
    return all_trips.filter(col("trip_minutes") >= minutes)


def trip_stats(all_trips: DataFrame) -> DataFrame:
    """Return a single row with the trip count and mean duration."""
    minutes = ExactSum("trip_minutes")
    grouped_by_scale = all_trips.select("*", minutes.part()).groupBy(minutes.scale())
    return grouped_by_scale.agg(count("*").alias("trips"), minutes.subtotal()).agg(
        zeroifnull(F.sum("trips")).alias("trip_count"),
        minutes.mean().alias("average_trip_minutes"),
    )


def daily_observations(seed: DataFrame) -> DataFrame:
    """Return each weather observation with its key, mean temperature, range and wet-day flag."""
    min_col, max_col = "min_temp_c", "max_temp_c"
    key = concat("station_id", lit("__"), col("observation_date").cast("string"))
    return seed.select(
        key.alias("weather_observation_key"),
        "station_id",
        "station_name",
        "observation_date",
        min_col,
        max_col,
        rounded_row_sum(min_col, max_col, divisor=2).alias("mean_temp_c"),
        rounded_row_sum(max_col, f"-{min_col}").alias("temperature_range_c"),
        "precipitation_mm",
        (col("precipitation_mm") > 0).alias("is_wet_day"),
    )


def aggregate_station_metrics(
    observations: DataFrame, keys: list[str], *name_aggs: Column
) -> DataFrame:
    """Aggregate the daily observations by station id, or by station id and name.

    ``name_aggs`` are additional aggregates over the station names in each group.
    """
    temperature = ExactSum("mean_temp_c")
    precipitation = ExactSum("precipitation_mm")
    subtotals_df = (
        observations.select("*", temperature.part(), precipitation.part())
        .groupBy(
            "station_id", "station_name", temperature.scale(), precipitation.scale()
        )
        .agg(
            F.min("observation_date").alias("first_date"),
            F.max("observation_date").alias("last_date"),
            count("*").alias("days"),
            temperature.subtotal(),
            F.min("min_temp_c").alias("lowest"),
            F.max("max_temp_c").alias("highest"),
            precipitation.subtotal(),
            count_if("is_wet_day").alias("wet"),
        )
    )
    return subtotals_df.groupBy(*keys).agg(
        F.min("first_date").alias("first_observation_date"),
        F.max("last_date").alias("last_observation_date"),
        F.sum("days").alias("observation_days"),
        temperature.mean().alias("average_mean_temp_c"),
        F.min("lowest").alias("period_min_temp_c"),
        F.max("highest").alias("period_max_temp_c"),
        precipitation.total().alias("total_precipitation_mm"),
        F.sum("wet").alias("wet_days"),
        *name_aggs,
    )


def station_summary(observations: DataFrame) -> DataFrame:
    """Return one row per station id and name, so that a renamed station appears once per name."""
    return aggregate_station_metrics(observations, ["station_id", "station_name"])


def preview(model_df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of a model, ordered by all columns with nulls last."""
    return model_df.orderBy(*map(asc_nulls_last, model_df.columns)).limit(num_rows)
