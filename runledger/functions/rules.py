"""Building blocks for ordered validation rules."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, struct


def first_match(
    *rules: tuple[Column | str, Column | str], default: str | None = None
) -> Column:
    """Return the code of the first matching ``(condition, code)`` rule; conditions may be SQL."""
    case_expr = F
    for condition, code in rules:
        case_expr = case_expr.when(
            expr(condition) if isinstance(condition, str) else condition, code
        )
    return case_expr if default is None else case_expr.otherwise(default)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR."""
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND."""
    return reduce(and_, conditions)


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return expr(" OR ".join(f"{column} IS NULL" for column in columns))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that each is evaluated exactly once per row.

    Catalyst inlines a plain projection into the filters and lambdas that reference it, which would
    parse a document once per reference. A generator acts as a barrier to this inlining.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    other_cols = [name for name in df.columns if name not in columns]
    # Prefer "*": each column name costs several JVM calls, and these DataFrames are wide.
    passthrough_cols = ["*"] if other_cols == df.columns else other_cols
    return df.select(*passthrough_cols, inline(array(struct_col)))
