"""Audit the stored facts against their source archives."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    struct,
    zeroifnull,
)

from runledger.functions import paths
from runledger.functions.rules import any_null, any_of, first_match
from runledger.operators import archives, artifacts
from runledger.operators.merge import build_key_bloom_filter
from runledger.schemas import ATTEMPT_KEY, INVOCATION_KEY, NODE_KEY_COLUMNS
from runledger.settings import Settings

SECONDS_TOLERANCE = 5e-7
INVOCATION_VALUE_COLUMNS = [
    name
    for name in artifacts.INVOCATION_FACT_COLUMNS
    if name not in (*INVOCATION_KEY, "parser_version")
]
NODE_VALUE_COLUMNS = [
    name for name in artifacts.NODE_FACT_COLUMNS if name not in NODE_KEY_COLUMNS
]
# Conditions counted over a build's distinct nodes; all but the first indicate a discrepancy.
NODE_COUNT_CONDITIONS = {
    "expected_nodes": "is_expected",
    "missing_nodes": "copies = 0",
    "extra_nodes": "NOT is_expected",
    "changed_nodes": "differs",
    "repeated_nodes": "copies > 1",
}


def parse_archived_builds(objects_df: DataFrame, settings: Settings) -> DataFrame:
    """Return valid artifact pairs, with ``path`` and key, from raw archives matching their path's hash."""
    verified_df = (
        objects_df.filter(col("path").startswith(f"{settings.evidence_root}/raw/"))
        .withColumns(paths.parse_archive_path(col("path"), settings.evidence_root))
        .filter("claimed_sha256 = sha2(content, 256)")
        .withColumns(
            paths.parse_attempt_key(paths.parse_path_segments(col("key_path")))
        )
        .filter(~any_null(ATTEMPT_KEY))
        .select("path", *ATTEMPT_KEY, "content")
    )
    unpacked_df = archives.unpack_archives(verified_df, settings.limits).filter(
        "error_code IS NULL"
    )
    return artifacts.parse_pairs(unpacked_df, settings).filter(
        "validation_error IS NULL"
    )


def audit_fact_integrity(
    builds: DataFrame, invocations: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Check that the stored facts match the archive for each row of ``parse_archived_builds``.

    ``invocation_verdict`` is MISSING, CHANGED, REPEATED or EQUAL, and nodes are counted according
    to ``NODE_COUNT_CONDITIONS``. Ingestion time and parser version are ignored.
    """
    build_keys_df = builds.select("path", *INVOCATION_KEY)
    verdict = first_match(
        ("copies = 0", "MISSING"),
        ("differs", "CHANGED"),
        ("copies > 1", "REPEATED"),
        default="EQUAL",
    )
    invocation_diff_df = _compare_facts(
        build_keys_df, builds, invocations, INVOCATION_VALUE_COLUMNS
    )
    node_counts_df = (
        _compare_facts(
            build_keys_df,
            artifacts.extract_node_facts(builds, "path"),
            nodes,
            NODE_VALUE_COLUMNS,
            "unique_id",
        )
        .groupBy("path")
        .agg(
            *(
                count_if(expr(condition)).alias(name)
                for name, condition in NODE_COUNT_CONDITIONS.items()
            )
        )
    )
    discrepancy_count_sql = " + ".join(list(NODE_COUNT_CONDITIONS)[1:])
    return (
        build_keys_df.join(
            invocation_diff_df.select("path", verdict.alias("invocation_verdict")),
            "path",
        )
        .join(node_counts_df, "path", "left")
        .fillna(0, list(NODE_COUNT_CONDITIONS))
        .withColumn(
            "passed",
            expr(f"invocation_verdict = 'EQUAL' AND {discrepancy_count_sql} = 0"),
        )
    )


def _compare_facts(
    build_keys_df: DataFrame,
    expected_df: DataFrame,
    stored_df: DataFrame,
    value_cols: list[str],
    *keys: str,
) -> DataFrame:
    """Return ``is_expected``, the number of stored ``copies`` and ``differs`` per archive and fact.

    Stored facts are filtered to archived attempts at the scan, and exact duplicates are aggregated
    before the join.
    """
    filtered_df = build_key_bloom_filter(build_keys_df, ATTEMPT_KEY)(stored_df)
    versions_df = filtered_df.groupBy(*INVOCATION_KEY, *keys, *value_cols).count()
    fact_key = ["path", *keys]
    value_struct = struct(*value_cols)
    matched_df = versions_df.join(build_keys_df, INVOCATION_KEY).select(
        *fact_key, value_struct.alias("stored"), "count"
    )
    joined_df = expected_df.select(*fact_key, value_struct.alias("expected")).join(
        matched_df, fact_key, "full"
    )
    differs = ~any_null(["expected", "stored"]) & any_of(map(_differs, value_cols))
    return joined_df.groupBy(*fact_key).agg(
        bool_or(isnotnull("expected")).alias("is_expected"),
        zeroifnull(F.sum("count")).alias("copies"),
        bool_or(differs).alias("differs"),
    )


def _differs(name: str) -> Column:
    expected = col(f"expected.{name}")
    stored = col(f"stored.{name}")
    unequal = ~expected.eqNullSafe(stored)
    if name.endswith("_seconds"):
        return coalesce(F.abs(expected - stored) > SECONDS_TOLERANCE, unequal)
    return unequal
