"""Project definitions (seeds, models and data tests) and the taxi and weather analytics project."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from runledger import schemas
from runledger.errors import LedgerError
from runledger.operators import checks, models


@dataclass(frozen=True)
class Seed:
    """A table loaded from CSV files with an explicit schema."""

    name: str
    schema: str
    inputs: tuple[str, ...] = ()
    resource_type = "seed"


@dataclass(frozen=True)
class Model:
    """A relation derived from upstream relations, written as a table or published as a view."""

    name: str
    inputs: tuple[str, ...]
    transform: Callable[..., DataFrame]
    is_view: bool = False
    resource_type = "model"


@dataclass(frozen=True)
class DataTest:
    """A query for violating rows. A failure blocks everything downstream of its first input."""

    name: str
    inputs: tuple[str, ...]
    violations: Callable[..., DataFrame]
    resource_type = "test"


@dataclass(frozen=True)
class Project:
    """Relations in topological order, along with their data tests."""

    name: str
    relations: tuple[Seed | Model, ...]
    tests: tuple[DataTest, ...]

    def select(self, names: Iterable[str]) -> "Project":
        """Select the named relations, their ancestors, and the tests that depend only on those."""
        selected = set(names)
        if not selected or selected - {relation.name for relation in self.relations}:
            raise LedgerError(
                "SELECTION_INVALID", "select at least one known seed or model"
            )
        for relation in reversed(self.relations):
            if relation.name in selected:
                selected.update(relation.inputs)
        return Project(
            self.name,
            tuple(relation for relation in self.relations if relation.name in selected),
            tuple(test for test in self.tests if selected.issuperset(test.inputs)),
        )


def make_column_test(
    check: Callable[..., DataFrame], relation: str, column: str
) -> DataTest:
    """Create a data test that applies a check such as ``checks.not_null`` to one column."""
    name = f"{check.__name__}_{relation}_{column}"
    return DataTest(name, (relation,), partial(check, column=column))


NOT_NULL_COLUMNS = [
    ("trips_model", "pickup_at"),
    ("trips_model", "dropoff_at"),
    ("weather_daily", "station_id"),
    ("weather_daily", "observation_date"),
    ("daily_observations", "weather_observation_key"),
    ("station_summary", "station_id"),
]
UNIQUE_COLUMNS = [
    ("daily_observations", "weather_observation_key"),
    ("station_summary", "station_id"),
]

ANALYTICS = Project(
    "analytics",
    relations=(
        Seed("taxi_trips", schemas.TAXI_TRIPS_SCHEMA),
        Seed("weather_daily", schemas.WEATHER_DAILY_SCHEMA),
        Model("trips_model", ("taxi_trips",), models.trips),
        Model("long_trips", ("trips_model",), models.long_trips),
        Model(
            "daily_observations",
            ("weather_daily",),
            models.daily_observations,
            is_view=True,
        ),
        Model("station_summary", ("daily_observations",), models.station_summary),
    ),
    tests=(
        *(make_column_test(checks.not_null, *target) for target in NOT_NULL_COLUMNS),
        *(make_column_test(checks.unique, *target) for target in UNIQUE_COLUMNS),
        make_column_test(checks.not_null, "long_trips", "pickup_at"),
        DataTest(
            "observation_ranges", ("daily_observations",), checks.observation_ranges
        ),
        DataTest(
            "summary_reconciles",
            ("station_summary", "daily_observations"),
            checks.summary_reconciles,
        ),
    ),
)
DAILY_SELECTION = ("trips_model", "station_summary")
