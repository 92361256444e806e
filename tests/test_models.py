"""Tests for models, data tests, seed I/O and build execution."""

import json
import math
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from runledger import schemas
from runledger.errors import LedgerError
from runledger.operators import checks, models
from runledger.plans.build import Warehouse, build
from runledger.plans.project import ANALYTICS, DAILY_SELECTION
from runledger.sources.seeds import read_seed, write_seed
from runledger.sources.snapshot import Snapshot
from tests.builders import SETTINGS, make_df
from tests.comparing import assert_same_rows, collect_tuples

TAXI_HEADER = ",".join(schemas.column_names(schemas.TAXI_TRIPS_SCHEMA))
WEATHER_HEADER = ",".join(schemas.column_names(schemas.WEATHER_DAILY_SCHEMA))
TRIP_CSV_ROW = "2026-01-01 23:50:00,2026-01-02 00:25:00,3.5,12.0,10001,10002"
WEATHER_CSV_ROW = "A,Alpha,2026-01-01,1.0,5.0,0.0"


def make_observations_df(spark, *readings):
    """Build daily observations from ``(station_id, name, day of January, min, max, rain)`` tuples."""
    rows = [
        (station_id, name, day and date(2026, 1, day), *measurements)
        for station_id, name, day, *measurements in readings
    ]
    return models.daily_observations(make_df(spark, "weather_daily", rows))


def run_build(
    spark,
    tmp_path,
    trips=(TRIP_CSV_ROW,),
    readings=(WEATHER_CSV_ROW,),
    selection=DAILY_SELECTION,
):
    (tmp_path / "taxi_trips.csv").write_text("\n".join([TAXI_HEADER, *trips]))
    (tmp_path / "weather_daily.csv").write_text("\n".join([WEATHER_HEADER, *readings]))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    result = build(ANALYTICS.select(selection), warehouse, str(tmp_path))
    return result, {run.node.name: run.status for run in result.runs}, warehouse


def test_trip_minutes_truncate_fractional_seconds_toward_zero(spark):
    start = datetime(2026, 3, 8, 5, 0, tzinfo=UTC)
    durations = [3, 0, 1799.9, 1800, -1.9, 80_000]
    rows = [(start, start + timedelta(seconds=duration)) for duration in durations] + [
        (None, start)
    ]
    trips_df = models.trips(make_df(spark, "taxi_trips", rows))
    expected_minutes = [None, -0.02, 0.0, 0.05, 29.98, 30.0, 1333.33]
    assert collect_tuples(trips_df, "trip_minutes") == [
        (value,) for value in expected_minutes
    ]
    assert collect_tuples(models.long_trips(trips_df), "trip_minutes") == [
        (30.0,),
        (1333.33,),
    ]
    assert collect_tuples(models.trip_stats(trips_df)) == [(7, 232.22)]
    assert collect_tuples(models.trip_stats(trips_df.limit(0))) == [(0, None)]


def in_hundredths(*values, divisor=1):
    """Return the exact decimal sum over ``divisor``, rounded half away from zero to two places.

    Each double is interpreted as the decimal given by its string representation.
    """
    total = sum(Fraction(str(value)) for value in values) / divisor
    return (
        math.floor(abs(total) * 100 + Fraction(1, 2)) * (1 if total > 0 else -1) / 100
    )


def test_rounding_is_exact_across_magnitudes(spark):
    rng = Random(7)
    groups = [
        [0.14499999999999996, 0.0],
        [0.145, -1e-300],
        [-0.145, -5e-324],
        [1e300, 0.145, -1e300],
        [9e12, 9e12, 0.005, 1e-7, -1e-7],
        [999999.995, 999999999999.999],
    ]
    for _ in range(200):
        groups.append(
            [rng.uniform(-9, 9) * 10.0 ** rng.randint(-25, 14) for _ in range(3)]
        )
    rows = [
        (f"{i:03}", "s", 1, value, value, value)
        for i, group in enumerate(groups)
        for value in group
    ]
    summary_df = models.station_summary(
        make_observations_df(spark, *rows).repartition(5)
    )
    assert collect_tuples(
        summary_df, "station_id", "total_precipitation_mm", "average_mean_temp_c"
    ) == [
        (
            f"{i:03}",
            in_hundredths(*group),
            in_hundredths(*map(in_hundredths, group), divisor=len(group)),
        )
        for i, group in enumerate(groups)
    ]
    daily_df = make_observations_df(
        spark, *((f"{i:03}", "s", 1, -b, a, 0.0) for i, (a, b, *_) in enumerate(groups))
    )
    assert collect_tuples(
        daily_df, "station_id", "temperature_range_c", "mean_temp_c"
    ) == [
        (f"{i:03}", in_hundredths(a, b), in_hundredths(a, -b, divisor=2))
        for i, (a, b, *_) in enumerate(groups)
    ]


def test_seed_preserves_quoted_line_breaks_in_lf_and_crlf_files(spark, tmp_path):
    lines = [
        WEATHER_HEADER,
        'A,"x\r\ny\nz\r",2026-01-01,1.0,5.0,0.5',
        "B, b ,,,,",
        'C,c,,,,"2"',
        "",
    ]
    quoted_header = ",".join(f'"{name}"' for name in WEATHER_HEADER.split(","))
    (tmp_path / "unix.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "from windows.csv").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "quoted.csv").write_bytes(
        "\r\n".join([quoted_header, *lines[1:]]).encode()
    )
    seed_df = read_seed(spark, str(tmp_path), schemas.WEATHER_DAILY_SCHEMA)
    expected = [("A", "x\r\ny\nz\r", 0.5), ("B", " b ", None), ("C", "c", 2.0)]
    assert collect_tuples(
        seed_df, "station_id", "station_name", "precipitation_mm"
    ) == sorted(expected * 3)

    (tmp_path / "bad.csv").write_bytes(f"{WEATHER_HEADER}\r\nA,a,,,,wet\r\n".encode())
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_seed(spark, str(tmp_path), schemas.WEATHER_DAILY_SCHEMA).collect()


def test_derived_values_match_decimal_rounding(spark):
    def round_half_up(value):
        return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))

    rng = Random(5)
    values = [
        round(rng.uniform(-90, 90), rng.choice([1, 2, 3, 6, 12])) for _ in range(4000)
    ]
    pairs = [
        (1.005, 1.005),
        (-0.01, 0.0),
        (4e9 + 0.01, 4e9),
        *zip(values[::2], values[1::2]),
    ]
    observations_df = make_observations_df(
        spark, *(("A", "a", 1, low, high, 0.0) for low, high in pairs)
    )
    decimal_pairs = [(Decimal(str(low)), Decimal(str(high))) for low, high in pairs]
    assert collect_tuples(
        observations_df, "mean_temp_c", "temperature_range_c"
    ) == sorted(
        (round_half_up((low + high) / 2), round_half_up(high - low))
        for low, high in decimal_pairs
    )


def test_summary_rounds_ties_away_from_zero_and_handles_nulls_and_extreme_values(spark):
    observations_df = make_observations_df(
        spark,
        ("cold", "c", 1, -2.0, -2.0, 0.1),
        ("cold", "c", None, -2.25, -2.25, 0.905),
        ("huge", "h", 1, 1e300, 3e300, 1e300),
        (None, None, None, None, None, None),
    )
    columns = "station_id", "average_mean_temp_c", "total_precipitation_mm", "wet_days"
    assert collect_tuples(models.station_summary(observations_df), *columns) == [
        (None, None, None, 0),
        ("cold", -2.13, 1.01, 2),
        ("huge", 2e300, 1e300, 1),
    ]


@pytest.mark.parametrize(
    "column, value",
    [
        ("mean_temp_c", 3.02),
        ("temperature_range_c", 3.9),
        ("is_wet_day", True),
        ("station_id", None),
    ],
)
def test_range_check_detects_invalid_observation(spark, column, value):
    valid_df = make_observations_df(spark, ("A", "a", 1, 1.0, 5.0, 0.0))
    assert checks.observation_ranges(valid_df).isEmpty()
    assert (
        checks.observation_ranges(valid_df.withColumn(column, lit(value))).count() == 1
    )


def test_reconciliation_detects_stale_missing_and_extra_summaries(spark):
    station_ids = ["days", "rain", "lost", "sound"]
    daily_df = make_observations_df(
        spark, *((station_id, "n", 1, 1.0, 5.0, 2.0) for station_id in station_ids)
    )
    corruption_exprs = {
        "observation_days": "if(station_id = 'days', 2, observation_days)",
        "total_precipitation_mm": "total_precipitation_mm + if(station_id = 'rain', 0.02, 0.005)",
        "station_id": "replace(station_id, 'lost', 'surplus')",
    }
    stale_df = models.station_summary(daily_df).withColumns(
        {k: expr(v) for k, v in corruption_exprs.items()}
    )
    mismatches = collect_tuples(checks.summary_reconciles(stale_df, daily_df))
    assert mismatches == [("days",), ("lost",), ("rain",), ("surplus",)]


@pytest.mark.parametrize("name", ["taxi_trips", "weather_daily"])
def test_seed_round_trip(spark, data_dir, tmp_path, name):
    texts = [
        " a, b ",
        'say "hi"',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "#1",
        "Ünï",
        " ",
        "null",
    ]
    timestamps = [
        datetime(2025, 11, 2, 4, 0, 0, micros, UTC) for micros in (0, 1, 500_000)
    ]
    edge_case_rows = {
        "weather_daily": [
            (text, text, date(1999, 12, 31), 1e-300, -0.1) for text in texts
        ],
        "taxi_trips": [
            (timestamp, None, 0.1 + 0.2, 1e22, -1) for timestamp in timestamps
        ],
    }
    source_df = Snapshot(spark, data_dir)[name].union(
        make_df(spark, name, [*edge_case_rows[name], ()])
    )
    write_seed(source_df, str(tmp_path / "seed"))
    assert_same_rows(
        read_seed(spark, str(tmp_path / "seed"), schemas.TABLE_SCHEMAS[name]), source_df
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_seed_with_blank_lines_is_read_in_single_scan(
    spark, tmp_path, plan_of, line_end
):
    lines = ["\ufeffid,Name", "1,a ", "", '2,"b\r\n\r\nc"', "3,", ",name", "", ""]
    (tmp_path / "seed.csv").write_bytes(line_end.join(lines).encode())
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    seed_df = read_seed(spark, str(tmp_path), "id int, name string")
    assert (
        set(tracker.getJobIdsForGroup()) <= job_ids_before
        and plan_of(seed_df).count("FileScan") == 1
    )
    assert collect_tuples(seed_df) == [
        (None, "name"),
        (1, "a "),
        (2, "b\r\n\r\nc"),
        (3, None),
    ]


def test_only_first_row_of_each_file_is_treated_as_header(spark, tmp_path):
    (tmp_path / "first.csv").write_text("a,b\na,b\n")
    assert collect_tuples(read_seed(spark, str(tmp_path), "a string, b string")) == [
        ("a", "b")
    ]
    (tmp_path / "second.csv").write_text("x,y\na,b\n")
    with pytest.raises((PySparkException, Py4JJavaError), match="header of a seed"):
        read_seed(spark, str(tmp_path), "a string, b string").collect()


def test_reads_seed_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "seed.csv").write_bytes(
        f"{WEATHER_HEADER}\r\n{WEATHER_CSV_ROW}\r\n".encode()
    )
    seed_df = read_seed(spark, str(tmp_path / "seed.csv"), schemas.WEATHER_DAILY_SCHEMA)
    assert collect_tuples(seed_df) == [("A", "Alpha", date(2026, 1, 1), 1.0, 5.0, 0.0)]


@pytest.mark.parametrize(
    "text",
    [
        f"{WEATHER_HEADER.replace('station_id', 'id')}\n{WEATHER_CSV_ROW}",
        f"{WEATHER_HEADER}\n{WEATHER_CSV_ROW.replace('5.0', 'warm')}",
        f"{WEATHER_HEADER}\n{WEATHER_CSV_ROW},surplus",
    ],
)
def test_malformed_seed_raises_on_read(spark, tmp_path, text):
    (tmp_path / "seed.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_seed(
            spark, str(tmp_path / "seed.csv"), schemas.WEATHER_DAILY_SCHEMA
        ).collect()


def test_build_succeeds_and_is_idempotent(spark, tmp_path):
    for _ in range(2):
        result, statuses, warehouse = run_build(spark, tmp_path)
        assert sorted(statuses.values()) == ["pass"] * 10 + ["success"] * 5
        assert collect_tuples(warehouse.relations["trips_model"], "trip_minutes") == [
            (35.0,)
        ]
    result.raise_unless_succeeded()
    manifest, results = map(json.loads, result.files(SETTINGS).values())
    assert list(manifest["nodes"]) == [
        entry["unique_id"] for entry in results["results"]
    ]


def test_failed_data_test_skips_only_downstream_nodes(spark, tmp_path):
    result, statuses, _ = run_build(
        spark, tmp_path, readings=[WEATHER_CSV_ROW, WEATHER_CSV_ROW]
    )
    success_statuses = "pass", "success"
    assert {
        name: status
        for name, status in statuses.items()
        if status not in success_statuses
    } == {
        "unique_daily_observations_weather_observation_key": "fail",
        "station_summary": "skipped",
        "not_null_station_summary_station_id": "skipped",
        "unique_station_summary_station_id": "skipped",
        "summary_reconciles": "skipped",
    }
    assert not (tmp_path / "warehouse" / "station_summary").exists()
    with pytest.raises(LedgerError, match="BUILD_FAILED"):
        result.raise_unless_succeeded()


def test_seed_load_failure_does_not_block_independent_models(spark, tmp_path):
    _, statuses, _ = run_build(spark, tmp_path, trips=["not,a,trip,at,all,!"])
    names = "taxi_trips", "trips_model", "station_summary"
    assert [statuses[name] for name in names] == ["error", "skipped", "success"]


def test_selection_includes_ancestors_and_rejects_empty_or_unknown_names():
    names = [relation.name for relation in ANALYTICS.select(["long_trips"]).relations]
    assert names == ["taxi_trips", "trips_model", "long_trips"]
    for selection in ([], ["no_such_model"]):
        with pytest.raises(LedgerError, match="SELECTION_INVALID"):
            ANALYTICS.select(selection)
