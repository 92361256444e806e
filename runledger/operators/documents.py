"""Parse strict JSON documents of any size, falling back to Python only when Spark rejects them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    sha2,
    struct,
    try_variant_get,
    when,
)

from runledger.functions import json_values as js
from runledger.functions.json_outline import prune_json, parse_pruned_json
from runledger.functions.rules import any_of, with_columns_evaluated_once
from runledger.session import configure_session, materialize, materialize_with_metrics

# Maps parsed documents to validation results, passing the listed columns through unchanged.
Validator = Callable[[DataFrame, list[str]], DataFrame]


def validate_documents(
    df: DataFrame, file_schemas: dict[str, str], validator: Validator
) -> DataFrame:
    """Replace the binary columns named in ``file_schemas`` with the output of ``validator``.

    For each file, the validator receives ``<file>_sha256``, ``<file>_is_json`` and ``<file>_doc``,
    parsed with that file's schema. All rows are parsed and validated once in the JVM, and the
    result is materialized. Only rows with a rejected document retain their raw bytes. Those rows
    are reparsed in Python, and revalidated if the document only exceeded the parser's limits.
    """
    configure_session(df.sparkSession)
    passthrough_cols = df.drop(*file_schemas).columns
    rejection_flags = {
        f"{f}_refused": isnotnull(f) & ~col(f"{f}_is_json") for f in file_schemas
    }
    raw_files = struct(
        *file_schemas, *(flag.alias(name) for name, flag in rejection_flags.items())
    )
    parsed_df = _parse_documents(df, file_schemas).withColumn(
        "refused", when(any_of(rejection_flags.values()), raw_files)
    )
    validated_df, metrics = materialize_with_metrics(
        validator(parsed_df, [*passthrough_cols, "refused"]),
        "documents",
        refused=count("refused"),
    )
    if metrics["refused"]:
        validated_df = _reparse_rejected(
            validated_df, file_schemas, validator, passthrough_cols
        )
    return validated_df.drop("refused")


def _parse_documents(df: DataFrame, file_schemas: dict[str, str]) -> DataFrame:
    digest_cols = {}
    frame_cols = {}
    document_cols = {}
    for file, schema in file_schemas.items():
        digest = col(f"{file}_sha256")
        frame = col(f"{file}_frame")
        digest_cols[f"{file}_sha256"] = sha2(file, 256)
        frame_cols[f"{file}_frame"] = js.parse_framed_json(col(file), digest)
        document_cols[f"{file}_is_json"] = js.is_single_value(frame, digest)
        document_cols[f"{file}_doc"] = try_variant_get(frame, "$[0]", schema)
    return with_columns_evaluated_once(
        df.withColumns(digest_cols).withColumns(frame_cols), **document_cols
    )


def _reparse_rejected(
    df: DataFrame,
    file_schemas: dict[str, str],
    validator: Validator,
    passthrough_cols: list[str],
) -> DataFrame:
    pruned_cols = {
        f"{f}_outline": prune_json(col(f"refused.{f}"), file_schemas[f])
        for f in file_schemas
    }
    is_recovered = any_of(
        col(f"refused.{f}_refused") & isnotnull(f"{f}_outline") for f in file_schemas
    )
    reparsed_df = df.filter("refused IS NOT NULL").withColumns(pruned_cols)
    reparsed_df, metrics = materialize_with_metrics(
        reparsed_df, "outlines", rescued=count_if(is_recovered)
    )
    if not metrics["rescued"]:
        return df

    document_cols = {}
    for file, schema in file_schemas.items():
        document_cols[f"{file}_sha256"] = sha2(f"refused.{file}", 256)
        document_cols[f"{file}_is_json"] = isnotnull(f"{file}_outline")
        document_cols[f"{file}_doc"] = parse_pruned_json(col(f"{file}_outline"), schema)
    recovered_df = validator(
        with_columns_evaluated_once(reparsed_df.filter(is_recovered), **document_cols),
        passthrough_cols,
    )
    unchanged_df = df.filter("refused IS NULL").union(
        reparsed_df.filter(~is_recovered).drop(*pruned_cols)
    )
    return unchanged_df.drop("refused").union(materialize(recovered_df, "rescued"))
