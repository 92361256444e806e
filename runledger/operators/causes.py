"""Classify node failures by their error messages without exposing any message text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    transform,
)

from runledger.functions.rules import first_match
from runledger.schemas import ATTEMPT_KEY, JOB_KEY, STATUS_CLASSES

# Regex for each failure cause; the first match wins. Patterns match on word boundaries, so an
# identifier such as session_timeout_log is not a false positive.
CAUSE_PATTERNS = {
    "data_test": r"rows? (break|broke|violate|fail)\w*|got \d+ results?|configured to fail",
    "compilation": r"compil(e|ation)|syntax|not defined|undefined|unresolved\w*|cannot resolve"
    r"|parse exception|ambiguous",
    "infrastructure": r"(worker|executor|node|cluster)\b.{0,80}\b(lost|terminated|unavailable)"
    r"|out of memory|memory error|heap space|stack overflow|no space left|fetch failed"
    r"|connection (reset|refused|closed|lost)|service unavailable",
    "bad_data": r"cannot be (read as|cast|parsed|converted)|malformed|overflow|divi\w+ by zero"
    r"|zero division|invalid (value|input)|number format|out of range|constraint violat\w+",
    "access": r"privileges?|permissions?|denied|forbidden|(un|not )authori[sz]ed|access control"
    r"|credentials?|(un)?authenticat\w+|token (has )?expired",
    "timeout": r"timed? ?out|deadline|limit of \d+ (second|minute|hour)s?",
    "missing_object": r"not found|cannot be found|does not exist|no such",
    "write_conflict": r"concurrent\w*|deadlock|conflict",
    "cancelled": r"cancell?ed|interrupted|aborted",
}
# Matches an error class (in brackets or before a colon) or an exception name.
ERROR_NAME_PATTERN = r"\[[A-Z_.]{4,}+\]|(?<![\w.])[A-Z]++_[A-Z_]++:|\b[A-Z][A-Za-z]{2,80}(?:Exception|Error)\b"
# Matches the parts that vary between failures with the same cause: quoted or qualified names,
# names after a keyword such as "table", paths and IDs.
OBJECT_NAME_PATTERN = (
    r"`[^`\n]*+`|(?<!\w)'[^'\n]*+'|\"[^\"\n]*+\"|(?<![\w-])[\w-]++(?:[./:]++[\w-]++)++"
    r"|(?<=\b(?:column|relation|role|schema|table|view|reading|writing) )"
    r"(?!(?:or|not|is|was|does|cannot)\b)\w++|\b(?=[a-f-]*+\d)[0-9a-f-]{8,}+\b"
)


def cause_of(message: Column) -> Column:
    """Classify a message as a known cause, ``other_<digest>``, or ``unreported`` if it is blank.

    Error classes and exception names are matched first, then the text with identifiers masked.
    Unrecognized messages get the same label if they differ only in identifiers and numbers.
    """
    error_names = array_join(
        regexp_extract_all(message, lit(ERROR_NAME_PATTERN), 0), "; "
    )
    masked_message = regexp_replace(lower(message), OBJECT_NAME_PATTERN, "_")
    normalized_message = struct(
        lower(regexp_replace(error_names, "_|(?<=[a-z])(?=[A-Z])", " ")).alias("names"),
        regexp_replace(masked_message, r"\d+", "0").alias("wording"),
    )

    def classify(normalized: Column) -> Column:
        cause_rules = (
            (normalized[field].rlike(rf"(?s)\b({pattern})\b"), cause)
            for field in ("names", "wording")
            for cause, pattern in CAUSE_PATTERNS.items()
        )
        is_blank = ~normalized["wording"].rlike(r"\S").eqNullSafe(True)
        fallback_label = concat(
            lit("other_"), substring(sha2(normalized["wording"], 256), 1, 12)
        )
        return first_match((is_blank, "unreported"), *cause_rules).otherwise(
            fallback_label
        )

    return transform(array(normalized_message), classify)[0]


def extract_failure_causes(parsed_df: DataFrame) -> DataFrame:
    """Return each failed node and its cause from the output of ``parse_pairs(..., cause=cause_of)``."""
    nodes_df = parsed_df.filter("failed_nodes > 0").select(
        *ATTEMPT_KEY, inline_outer("nodes")
    )
    failed_df = nodes_df.filter(col("status").isin(STATUS_CLASSES["failed"]))
    return failed_df.select(
        *ATTEMPT_KEY, "unique_id", "resource_type", "status", "cause"
    )


def summarize_causes(failures: DataFrame) -> DataFrame:
    """Count failures, distinct nodes and distinct runs per job and cause."""
    return failures.groupBy(*JOB_KEY, "cause").agg(
        count("*").alias("failures"),
        count_distinct("unique_id").alias("nodes"),
        count_distinct("job_run_id").alias("runs"),
    )
