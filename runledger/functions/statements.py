"""Helpers for SQL that is shared between catalog views and DataFrame transformations."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from runledger.schemas import ATTEMPT_KEY


def query_dataframes(build_query: Callable[..., str], *dfs: DataFrame) -> DataFrame:
    """Run the SQL from ``build_query``, binding DataFrames to its relation name arguments."""
    inputs = {f"input{index}": df for index, df in enumerate(dfs)}
    return dfs[0].sparkSession.sql(
        build_query(*(f"{{{name}}}" for name in inputs)), **inputs
    )


def quote_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_list(relation: str, columns: Iterable[str]) -> str:
    """Build a SELECT list from columns of a relation or fields of a struct."""
    return ", ".join(f"{relation}.{column} AS {column}" for column in columns)


def key_join_condition(left: str, right: str, join_keys: Iterable[str]) -> str:
    """Build an equi-join condition between two relations on the given keys."""
    return " AND ".join(f"{left}.{key} = {right}.{key}" for key in join_keys)


def invocation_join_condition(left: str, right: str) -> str:
    """Build a join condition on the attempt key and invocation id.

    Spark only runs a bucketed join without a shuffle if all equi-join keys are bucket columns (the
    attempt key). An attempt has one or very few invocations, so their ids are compared afterwards
    with a range predicate.
    """
    left_id = f"{left}.invocation_id"
    right_id = f"{right}.invocation_id"
    return f"{key_join_condition(left, right, ATTEMPT_KEY)} AND {left_id} >= {right_id} AND {left_id} <= {right_id}"
