"""Reconcile stored facts with the registry to find complete and terminal attempts.

Facts are written before the registry row that commits them, so a crash can leave an attempt
partially written at any step. Each table is aggregated per key before it is joined, which also
prevents join fan-out on heavily duplicated keys. Tables bucketed by the attempt key are never
shuffled.
"""

from functools import partial

from pyspark.sql import DataFrame

from runledger.functions.statements import query_dataframes, invocation_join_condition
from runledger.schemas import INVOCATION_KEY

_INVOCATION_KEY_SQL = ", ".join(INVOCATION_KEY)


def find_complete_attempts(
    registry: DataFrame, invocations: DataFrame, nodes: DataFrame, **node_measures: str
) -> DataFrame:
    """Return the reconciled invocations that match exactly one archived, COMPLETE registry row.

    ``node_measures`` are extra SQL aggregates over each invocation's nodes, computed in the same pass.
    """
    return query_dataframes(
        partial(complete_attempts_sql, **node_measures), registry, invocations, nodes
    )


def with_terminal_flag(
    registry: DataFrame, invocations: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add ``is_terminal`` to each registry row, which is true if no sweep needs to retry it."""
    build_sql = partial(_terminal_state_sql, node_count=node_count_sql(nodes))
    return query_dataframes(build_sql, registry, invocations, nodes)


def node_count_sql(nodes: DataFrame) -> str:
    """Return the SQL aggregate that counts nodes, using ``row_count`` if they are pre-aggregated."""
    return "sum(row_count)" if "row_count" in nodes.columns else "count(*)"


def complete_attempts_sql(
    registry: str, invocations: str, nodes: str, **node_measures: str
) -> str:
    """Build the SQL for ``find_complete_attempts`` over named relations."""
    return f"""
        SELECT reconciled.* FROM ({_reconciled_sql(invocations, nodes, node_measures)}) reconciled
        JOIN (
            SELECT {_INVOCATION_KEY_SQL} FROM {registry}
            WHERE capture_status = 'COMPLETE' AND archive_sha256 IS NOT NULL
            GROUP BY {_INVOCATION_KEY_SQL} HAVING count(*) = 1) vouched
        ON {invocation_join_condition("reconciled", "vouched")}"""


def _terminal_state_sql(
    registry: str, invocations: str, nodes: str, node_count: str
) -> str:
    reconciled_sql = _reconciled_sql(invocations, nodes, {}, node_count)
    return f"""
        SELECT registry.*, CASE capture_status
            WHEN 'NOT_PRODUCED' THEN true
            WHEN 'QUARANTINED' THEN archive_sha256 IS NOT NULL
            WHEN 'COMPLETE' THEN archive_sha256 IS NOT NULL AND total_nodes IS NOT NULL
            ELSE false END AS is_terminal
        FROM {registry} registry LEFT JOIN ({reconciled_sql}) reconciled
        ON {invocation_join_condition("registry", "reconciled")}"""


def _reconciled_sql(
    invocations: str,
    nodes: str,
    node_measures: dict[str, str],
    node_count: str = "count(*)",
) -> str:
    """Build the SQL for invocations stored exactly once whose node count equals ``total_nodes``."""
    measure_exprs = (f"{sql} AS {name}" for name, sql in node_measures.items())
    return f"""
        SELECT {", ".join(["announced.*", *node_measures])}
        FROM (
            SELECT {_INVOCATION_KEY_SQL}, max(total_nodes) AS total_nodes, max(generated_at) AS generated_at,
                max(elapsed_seconds) AS elapsed_seconds, bool_or(command = 'build') AS is_build
            FROM {invocations} GROUP BY {_INVOCATION_KEY_SQL} HAVING count(*) = 1) announced
        LEFT JOIN (
            SELECT {", ".join([_INVOCATION_KEY_SQL, f"{node_count} AS node_rows", *measure_exprs])}
            FROM {nodes} GROUP BY {_INVOCATION_KEY_SQL}) counted
        ON {invocation_join_condition("announced", "counted")}
        WHERE total_nodes = coalesce(node_rows, 0)"""
