"""Normalise the free-form labels and ids reported by a scheduler."""

from pyspark.sql import Column
from pyspark.sql.functions import length, lower, regexp_replace, when

from runledger.settings import MAX_LABEL_LENGTH

WHITE_SPACE = r"(?U:[\s\x1c-\x1f])"
NUMERIC_ID_PATTERN = rf"\A{WHITE_SPACE}*([+-]?[0-9]+){WHITE_SPACE}*\z"


def is_valid_label(text: Column) -> Column:
    """Check that text is non-empty, within the length limit and free of control characters."""
    return length(text).between(1, MAX_LABEL_LENGTH) & ~text.rlike(r"[\x00-\x1f]")


def normalise_label(text: Column) -> Column:
    """Trim and lowercase a label; invalid labels become ``unknown``."""
    label = lower(regexp_replace(text, rf"\A{WHITE_SPACE}+|{WHITE_SPACE}+\z", ""))
    return when(is_valid_label(label), label).otherwise("unknown")


def parse_numeric_id_sql(text_expr: str) -> str:
    """Build SQL that parses optionally signed digits as a 64-bit id; null for any other text."""
    return (
        f"try_cast(regexp_extract({text_expr}, r'{NUMERIC_ID_PATTERN}', 1) AS BIGINT)"
    )
