"""Strict fallback parser for JSON documents that Spark's parser rejects.

Spark limits nesting depth and the length of strings, keys and numbers, although JSON does not.
Documents that exceed those limits are pruned to the requested fields, in a form that Spark can
parse and that gives the same result as the original for every validation rule. Strings that are
needed in full are split into chunks and reassembled in the JVM.
"""

import hashlib
import json
import math
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    parse_json,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Within Spark's key and string length limits, and well above those of any validation rule.
NAME_CHARS, PIECE_CHARS = 10_000, 1_000_000
_MAX_PARSE_DEPTH = 200
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)


def prune_json(content: Column, schema_ddl: str) -> Column:
    """Prune a document to the fields in ``schema_ddl``, as JSON text; null if not strict JSON."""
    schema = DataType.fromDDL(schema_ddl)

    def json_outline(documents: pa.Array) -> pa.Array:
        return pa.array(
            [_prune_document(document.as_py(), schema) for document in documents],
            pa.string(),
        )

    return arrow_udf(json_outline, "string")(content)


def parse_pruned_json(text: Column, schema_ddl: str) -> Column:
    """Parse the output of ``prune_json`` with the given schema, reassembling chunked strings."""
    chunked_ddl = schema_ddl.replace(": string", ": array<string>")
    return _reassemble_value(
        try_variant_get(parse_json(text), "$", chunked_ddl),
        DataType.fromDDL(schema_ddl),
    )


def _reassemble_value(value: Column, schema: DataType) -> Column:
    def rebuild_struct(struct_col: Column) -> Column:
        fields = (
            _reassemble_value(struct_col[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        return when(struct_col.isNotNull(), struct(*fields))

    match schema:
        case StringType():
            return array_join(value, "")
        case ArrayType():
            return transform(
                value, lambda item: _reassemble_value(item, schema.elementType)
            )
        case MapType():
            return transform_values(
                value, lambda _, item: _reassemble_value(item, schema.valueType)
            )
        case StructType():
            # Bind the struct to a lambda variable so it is evaluated once rather than per field.
            return transform(array(value), rebuild_struct)[0]
    return value


def _prune_document(content: bytes | None, schema: DataType) -> str | None:
    try:
        return json.dumps(_prune(_parse((content or b"").decode()), schema))
    except ValueError:
        return None


def _parse(text: str) -> object:
    """Parse JSON of any depth, validating overly deep containers separately and emptying them."""
    buffer_stack: list[list[str]] = [[]]
    depth = offset = 0
    for token in _STRING_OR_BRACKET.finditer(text):
        char = text[token.start()]
        if char in "[{":
            depth += 1
            if depth == _MAX_PARSE_DEPTH * len(buffer_stack):
                buffer_stack[-1] += text[offset : token.start()], "[]"
                buffer_stack.append([])
                offset = token.start()
        elif char in "]}":
            if depth == _MAX_PARSE_DEPTH * (len(buffer_stack) - 1):
                _parse_shallow("".join(buffer_stack.pop()) + text[offset : token.end()])
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("a container is not closed")
    return _parse_shallow("".join(buffer_stack[0]) + text[offset:])


def _parse_shallow(text: str) -> object:
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def parse_integer(digits: str) -> int | float:
        return int(digits) if len(digits) <= 20 else float(digits)

    return json.loads(text, parse_int=parse_integer, parse_constant=reject_constant)


def _prune(value: object, schema: DataType) -> object:
    match value, schema:
        case _, StringType() if value is not None:
            text = (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
            return [
                text[start : start + PIECE_CHARS]
                for start in range(0, len(text), PIECE_CHARS)
            ]
        case dict(), StructType():
            return {
                f.name: _prune(value[f.name], f.dataType)
                for f in schema
                if f.name in value
            }
        case dict(), MapType():
            return {
                _truncate_name(key): _prune(item, schema.valueType)
                for key, item in value.items()
            }
        case list(), ArrayType():
            return [_prune(item, schema.elementType) for item in value]
        case dict() | list(), _:
            return type(value)()
        case str(), _:
            return _truncate_name(value)
        case float(), _ if math.isinf(value):
            return None
    return value


def _truncate_name(name: str) -> str:
    """Truncate an overlong name and append its hash. Rules and facts only use the prefix."""
    if len(name) <= NAME_CHARS:
        return name
    return (
        name[:NAME_CHARS]
        + hashlib.sha256(name.encode(errors="surrogatepass")).hexdigest()
    )
