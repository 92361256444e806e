"""Validate a build's manifest and run results, and extract fact rows from them.

The rules are native Spark expressions over one row per pair: each document is parsed once, there
is no shuffle, and only the fields in the two schemas below are ever extracted from the JSON.
The validation results are materialized; see ``documents.validate_documents``.
"""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    get,
    greatest,
    isnan,
    isnull,
    lit,
    lower,
    map_from_arrays,
    map_values,
    map_zip_with,
    size,
    struct,
    timestamp_micros,
    transform,
    when,
)

from runledger import schemas
from runledger.functions import json_values as js
from runledger.functions.rules import any_null, first_match, with_columns_evaluated_once
from runledger.functions.times import parse_iso_micros
from runledger.operators.documents import validate_documents
from runledger.schemas import INVOCATION_KEY, STATUS_CLASSES
from runledger.settings import PARSER_VERSION, Settings

# Leaf fields are variants so that their JSON type can be checked. A struct, array or map with the
# wrong JSON type is parsed as null.
MANIFEST_SCHEMA_TEMPLATE = """struct<
    metadata: struct<dbt_schema_version: variant, invocation_id: variant, adapter_type: variant>,
    nodes: map<string, struct<name: variant, resource_type: variant {extra}>>>"""
RESULTS_SCHEMA_TEMPLATE = """struct<
    metadata: struct<dbt_schema_version: variant, invocation_id: variant, generated_at: variant,
                     dbt_version: variant>,
    args: struct<which: variant>,
    elapsed_time: variant,
    results: array<struct<
        unique_id: variant, status: variant, execution_time: variant, failures: variant,
        adapter_response: struct<rows_affected: variant>,
        timing: array<struct<name: string, started_at: variant, completed_at: variant>>
        {extra}>>>"""

COMMANDS = ["build", "run", "seed", "test", "snapshot", "source"]
PHASES = ["compile", "execute"]
KNOWN_STATUSES = [status for statuses in STATUS_CLASSES.values() for status in statuses]
INVOCATION_FACT_COLUMNS = schemas.column_names(schemas.INVOCATIONS_SCHEMA)[:-1]
NODE_FACT_COLUMNS = schemas.column_names(schemas.NODE_RESULTS_SCHEMA)[:-1]

JSON_INVALID = "ARTIFACT_JSON_INVALID"
STRUCTURE_INVALID = "ARTIFACT_STRUCTURE_INVALID"
FIELD_INVALID = "ARTIFACT_FIELD_INVALID"
TIMESTAMP_INVALID = "ARTIFACT_TIMESTAMP_INVALID"


def validate_headers(pairs: DataFrame, settings: Settings) -> DataFrame:
    """Replace each pair's ``manifest`` and ``results`` bytes with its first ``header_error``."""

    def validate(loaded: DataFrame, carried: list[str]) -> DataFrame:
        return _with_headers(loaded, settings).select(*carried, "header_error")

    return validate_documents(
        pairs, _build_schemas(parents=False, messages=False), validate
    )


def parse_pairs(
    pairs: DataFrame,
    settings: Settings,
    parents: bool = False,
    cause: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Replace each pair's bytes with its first ``validation_error`` or, if it is valid, its facts.

    The invocation columns are only meaningful for valid pairs. ``nodes`` has one element per node
    in either file, with a null ``status`` for nodes without a result. ``parents`` adds each node's
    dependencies. ``cause`` adds a label derived from each failure message; the message text is
    never included in the output.
    """
    validate = partial(
        _validate_and_extract_facts, settings=settings, parents=parents, cause=cause
    )
    return validate_documents(
        pairs, _build_schemas(parents, messages=cause is not None), validate
    )


def extract_invocation_facts(parsed_df: DataFrame) -> DataFrame:
    """Return one invocation fact row per valid pair."""
    return parsed_df.filter("validation_error IS NULL").selectExpr(
        *INVOCATION_FACT_COLUMNS
    )


def extract_node_facts(parsed_df: DataFrame, *carried: str) -> DataFrame:
    """Return one fact row per node result of a valid pair, with the ``carried`` columns first."""
    nodes_df = parsed_df.selectExpr(*carried, *INVOCATION_KEY, "inline_outer(nodes)")
    return nodes_df.filter("status IS NOT NULL").selectExpr(
        *carried, *NODE_FACT_COLUMNS
    )


def _build_schemas(parents: bool, messages: bool) -> dict[str, str]:
    depends_on_field = ", depends_on: struct<nodes: array<variant>>"
    return {
        "manifest": MANIFEST_SCHEMA_TEMPLATE.format(
            extra=depends_on_field if parents else ""
        ),
        "results": RESULTS_SCHEMA_TEMPLATE.format(
            extra=", message: string" if messages else ""
        ),
    }


def _with_headers(parsed_df: DataFrame, settings: Settings) -> DataFrame:
    def get_metadata(file: str, field: str, max_length: int) -> Column:
        return js.as_bounded_string(col(f"{file}_doc.metadata.{field}"), max_length)

    headers_df = parsed_df.withColumns(
        {
            "manifest_schema_version": get_metadata(
                "manifest", "dbt_schema_version", 200
            ),
            "run_results_schema_version": get_metadata(
                "results", "dbt_schema_version", 200
            ),
            "manifest_invocation_id": get_metadata("manifest", "invocation_id", 128),
            "invocation_id": get_metadata("results", "invocation_id", 128),
            "generated_text": get_metadata("results", "generated_at", 64),
            "dbt_version": get_metadata("results", "dbt_version", 64),
        }
    )
    manifest_supported = col("manifest_schema_version").isin(*settings.manifest_schemas)
    results_supported = col("run_results_schema_version").isin(
        *settings.results_schemas
    )
    header_error = first_match(
        ("NOT manifest_is_json", JSON_INVALID),
        ("manifest_doc IS NULL", STRUCTURE_INVALID),
        ("NOT results_is_json", JSON_INVALID),
        ("results_doc IS NULL", STRUCTURE_INVALID),
        (
            any_null(["manifest_doc.metadata", "results_doc.metadata"]),
            "ARTIFACT_METADATA_MISSING",
        ),
        (
            any_null(["manifest_schema_version", "run_results_schema_version"]),
            FIELD_INVALID,
        ),
        (~(manifest_supported & results_supported), "UNSUPPORTED_ARTIFACT_SCHEMA"),
        (any_null(["manifest_invocation_id", "invocation_id"]), FIELD_INVALID),
        ("manifest_invocation_id <> invocation_id", "INVOCATION_ID_MISMATCH"),
        (any_null(["manifest_doc.nodes", "results_doc.results"]), STRUCTURE_INVALID),
    )
    return headers_df.withColumn("header_error", header_error)


def _validate_and_extract_facts(
    loaded: DataFrame,
    carried: list[str],
    settings: Settings,
    parents: bool,
    cause: Callable[[Column], Column] | None,
) -> DataFrame:
    parsed_df = with_columns_evaluated_once(
        _with_headers(loaded, settings),
        outcomes=_parse_results(cause),
        generated_at=timestamp_micros(parse_iso_micros(col("generated_text"))),
    )
    metadata_error = first_match(
        ("generated_text IS NULL", FIELD_INVALID),
        ("generated_at IS NULL", TIMESTAMP_INVALID),
        ("dbt_version IS NULL", FIELD_INVALID),
    )
    validated_df = with_columns_evaluated_once(
        _with_first_duplicate_index(parsed_df),
        validation_error=coalesce(
            "header_error", _first_result_error(), metadata_error
        ),
    )
    fact_columns = _invocation_columns()
    nodes = when(isnull("validation_error"), _nodes(parents, cause is not None))
    return validated_df.select(
        *carried,
        "validation_error",
        "invocation_id",
        "generated_at",
        "dbt_version",
        "manifest_sha256",
        "manifest_schema_version",
        "run_results_schema_version",
        *(column.alias(name) for name, column in fact_columns.items()),
        nodes.alias("nodes"),
    ).withColumn(
        "invocation_status",
        first_match(
            ("failed_nodes > 0", "failed"),
            ("warning_nodes > 0", "warning"),
            default="success",
        ),
    )


# The larger expressions take thousands of JVM calls to build, so they are cached.
@cache
def _parse_results(cause: Callable[[Column], Column] | None) -> Column:
    entries = when(isnull("header_error"), col("results_doc.results"))
    return transform(entries, lambda entry, index: _parse_result(entry, index, cause))


def _parse_result(
    entry: Column, index: Column, cause: Callable[[Column], Column] | None
) -> Column:
    """Extract the allowlisted fields of one result, with null for invalid JSON values."""
    status = lower(js.as_bounded_string(entry["status"], 64))
    has_failed = status.isin(STATUS_CLASSES["failed"])
    return struct(
        index.alias("place"),
        entry.isNotNull().alias("is_object"),
        js.as_bounded_string(entry["unique_id"], 1024).alias("unique_id"),
        status.alias("status"),
        js.as_duration_seconds(entry["execution_time"]).alias("execution_seconds"),
        *(
            _phase_seconds(entry["timing"], phase).alias(f"{phase}_seconds")
            for phase in PHASES
        ),
        js.as_integer(entry["failures"]).alias("failures"),
        js.as_integer(entry["adapter_response"]["rows_affected"]).alias(
            "rows_affected"
        ),
        *([when(has_failed, cause(entry["message"])).alias("cause")] if cause else []),
    )


def _phase_seconds(timing: Column, phase: str) -> Column:
    """Return the duration of a phase's first timing entry: null if missing, NaN if malformed."""

    def compute_duration(entry: Column) -> Column:
        bounds = [entry["started_at"], entry["completed_at"]]
        start, end = (parse_iso_micros(value.try_cast("string")) for value in bounds)
        seconds = greatest(coalesce((end - start) / 1e6, lit(float("nan"))), lit(0.0))
        return when(js.is_string(bounds[0]) & js.is_string(bounds[1]), seconds)

    first_entry = F.slice(F.filter(timing, lambda entry: entry["name"] == phase), 1, 1)
    return get(transform(first_entry, compute_duration), 0)


def _with_first_duplicate_index(parsed_df: DataFrame) -> DataFrame:
    """Add the index of the first result with a duplicate ID, found by sorting the IDs."""
    sorted_ids = expr(
        "sort_array(transform(outcomes, result -> (result.unique_id, result.place)))"
    )
    duplicate_index = expr(
        """array_min(transform(by_id, (result, index) ->
            if(result.unique_id = get(by_id, index - 1).unique_id, result.place, NULL)))"""
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(parsed_df, by_id=sorted_ids),
        first_repeat=duplicate_index,
    )


@cache
def _first_result_error() -> Column:
    def validate_result(result: Column) -> Column:
        return first_match(
            (~result["is_object"], STRUCTURE_INVALID),
            (result["unique_id"].isNull(), FIELD_INVALID),
            (result["place"] == col("first_repeat"), "DUPLICATE_NODE_RESULT"),
            (result["status"].isNull(), FIELD_INVALID),
            (~result["status"].isin(KNOWN_STATUSES), "UNSUPPORTED_NODE_STATUS"),
            *(
                (isnan(result[f"{phase}_seconds"]), TIMESTAMP_INVALID)
                for phase in PHASES
            ),
        )

    return get(array_compact(transform("outcomes", validate_result)), 0)


@cache
def _invocation_columns() -> dict[str, Column]:
    def count_nodes(statuses: list[str]) -> Column:
        return size(F.filter("outcomes.status", lambda status: status.isin(statuses)))

    unknown = lit("unknown")
    command = lower(js.string(col("results_doc.args.which")))
    return {
        "adapter_type": js.string_or_default(
            col("manifest_doc.metadata.adapter_type"), unknown, 64
        ),
        "command": when(command.isin(COMMANDS), command).otherwise(unknown),
        "elapsed_seconds": js.as_duration_seconds(col("results_doc.elapsed_time")),
        "total_nodes": size("outcomes"),
        **{
            f"{name}_nodes": count_nodes(statuses)
            for name, statuses in STATUS_CLASSES.items()
        },
        "parser_version": lit(PARSER_VERSION),
    }


@cache
def _nodes(parents: bool, causes: bool) -> Column:
    """Join results to node definitions within each row, using ``map_zip_with``'s hash lookup."""
    result_fields = [
        "status",
        "compile_seconds",
        "execute_seconds",
        "failures",
        "rows_affected",
    ]
    result_fields += ["cause"] if causes else []

    def build_node(unique_id: Column, result: Column, definition: Column) -> Column:
        fields = [
            unique_id.alias("unique_id"),
            js.string_or_default(definition["resource_type"], lit("unknown"), 64).alias(
                "resource_type"
            ),
            js.string_or_default(definition["name"], unique_id, 512).alias("node_name"),
            coalesce(result["execution_seconds"], lit(0.0)).alias("execution_seconds"),
            *(result[name].alias(name) for name in result_fields),
        ]
        if parents:
            parent_ids = array_compact(
                transform(definition["depends_on"]["nodes"], js.string)
            )
            fields.append(
                coalesce(array_distinct(parent_ids), array()).alias("parents")
            )
        return struct(*fields)

    results_by_id = map_from_arrays("outcomes.unique_id", "outcomes")
    return map_values(map_zip_with(results_by_id, "manifest_doc.nodes", build_node))
