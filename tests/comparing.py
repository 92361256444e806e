"""Helpers for order-independent result comparison and for running reference SQL in DuckDB."""

import re
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from runledger import schemas
from runledger.queries.sql import load_reference_sql


@cache
def _get_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir: str, sql: str) -> list[dict]:
    return _get_duckdb_connection(data_dir).sql(sql).to_arrow_table().to_pylist()


def query_relation(data_dir: str, name: str) -> list[dict]:
    """Return the rows of an input table or of a relation defined in the reference SQL."""
    return run_sql(
        data_dir,
        f"FROM {name}" if name in schemas.TABLE_SCHEMAS else load_reference_sql(name),
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = collect_dicts(df.select(*columns) if columns else df)
    values = [tuple(row.values()) for row in rows]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to 12 significant digits."""
    actual_counts = _to_multiset(actual)
    expected_counts = _to_multiset(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:2]}; {len(missing)} missing: {missing[:2]}"


def _to_multiset(rows: DataFrame | list[dict]) -> Counter:
    def normalise(value):
        return float(f"{value:.12g}") if isinstance(value, float) else value

    rows = collect_dicts(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple((name, normalise(row[name])) for name in sorted(row)) for row in rows
    )


def get_operators_above_scans(plan: str, scan_pattern: str) -> list[list[str]]:
    """Return the ancestor operators of each matching file scan in a physical plan, nearest first."""
    ancestors, operators_per_scan = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [ancestor for ancestor in ancestors if ancestor[0] < depth]
        if re.search(f"FileScan.*{scan_pattern}", line):
            operators_per_scan.append([operator for _, operator in reversed(ancestors)])
        ancestors.append((depth, line[depth:]))
    return operators_per_scan
