"""Model and data test queries over seeds that are already loaded as tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from runledger.errors import LedgerError
from runledger.operators import checks, models
from runledger.plans.build import Warehouse, publish_models
from runledger.plans.project import (
    ANALYTICS,
    DAILY_SELECTION,
    NOT_NULL_COLUMNS,
    UNIQUE_COLUMNS,
)
from runledger.session import new_scratch_path
from runledger.sources.snapshot import Snapshot


def trips_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips table, with each trip's duration in minutes."""
    return _publish_warehouse(spark, data_dir, "trips_model").relations["trips_model"]


def long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and test the table of trips that last at least 30 minutes."""
    table = _publish_warehouse(spark, data_dir, "long_trips").relations["long_trips"]
    if not checks.not_null(table, "pickup_at").isEmpty():
        raise LedgerError("BUILD_FAILED", "not_null_long_trips_pickup_at")
    return table


def trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trip count and average duration as a sanity check on a build."""
    return models.trip_stats(models.trips(Snapshot(spark, data_dir)["taxi_trips"]))


def model_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest long trips without writing anything."""
    return models.preview(
        models.long_trips(models.trips(Snapshot(spark, data_dir)["taxi_trips"]))
    )


def daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily weather view and return its rows."""
    return _publish_warehouse(spark, data_dir, "daily_observations").relations[
        "daily_observations"
    ]


def station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary table of each station's date range, temperatures and precipitation."""
    return _publish_warehouse(spark, data_dir, "station_summary").relations[
        "station_summary"
    ]


def data_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all daily models regardless of test failures and return the ten data test results."""
    warehouse = _publish_warehouse(spark, data_dir, *DAILY_SELECTION)
    return warehouse.test(ANALYTICS.select(DAILY_SELECTION).tests)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that fail a not-null test, with their identifying columns."""
    id_columns = [
        "pickup_at",
        "dropoff_at",
        "station_id",
        "station_name",
        "observation_date",
    ]
    return _find_violations(
        Snapshot(spark, data_dir), checks.not_null, NOT_NULL_COLUMNS, id_columns
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate values that fail a uniqueness test, with their occurrence counts."""
    output_columns = ["repeated_value", "occurrences"]
    return _find_violations(
        Snapshot(spark, data_dir), checks.unique, UNIQUE_COLUMNS, output_columns
    )


def check_observation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily observations with missing or out-of-range values."""
    observations = models.daily_observations(Snapshot(spark, data_dir)["weather_daily"])
    return checks.observation_ranges(observations)


def check_summary_reconciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations whose summary is invalid or does not reconcile with the observations."""
    relations = _publish_warehouse(spark, data_dir, "station_summary").relations
    return checks.summary_reconciles(
        relations["station_summary"], relations["daily_observations"]
    )


def _publish_warehouse(
    spark: SparkSession, data_dir: str, *selection: str
) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    publish_models(ANALYTICS.select(selection), warehouse, Snapshot(spark, data_dir))
    return warehouse


def _find_violations(
    tables: Snapshot,
    check: Callable[[DataFrame, str], DataFrame],
    targets: list[tuple[str, str]],
    output_columns: list[str],
) -> DataFrame:
    observations = models.daily_observations(tables["weather_daily"])
    relations = {
        "trips_model": models.trips(tables["taxi_trips"]),
        "weather_daily": tables["weather_daily"],
        "daily_observations": observations,
        "station_summary": models.station_summary(observations),
    }
    violation_dfs = (
        check(relations[relation], column).withColumns(
            {"relation_name": lit(relation), "column_name": lit(column)}
        )
        for relation, column in targets
    )
    all_violations = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), violation_dfs
    )
    return all_violations.select("relation_name", "column_name", *output_columns)
