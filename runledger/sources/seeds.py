"""Read and write seeds: UTF-8 CSV files with a header and declared column types."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    struct,
    to_csv,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from runledger.functions.rules import all_of
from runledger.functions.times import format_utc

CSV_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_CSV_PARSE_OPTIONS = {
    name: str(value)
    for name, value in (CSV_DIALECT_OPTIONS | STRICT_READ_OPTIONS).items()
}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a seed, failing on a header mismatch or a value that cannot be parsed as its type.

    Each file is read once. LF and CRLF line endings are accepted and blank lines are skipped.
    Quoted line breaks are preserved, except for a trailing carriage return in a row's last value.
    Only strings can contain line breaks, so seeds without string columns remain splittable.
    """
    struct_type = StructType.fromDDL(schema)
    non_string_fields = [
        field for field in struct_type if not isinstance(field.dataType, StringType)
    ]
    if len(non_string_fields) == len(struct_type):
        return spark.read.options(**CSV_DIALECT_OPTIONS, **STRICT_READ_OPTIONS).csv(
            path, struct_type
        )

    # Convert non-string values with the CSV parser. A dummy first field prevents a blank line.
    csv_line = to_csv(
        struct(lit(0), *(field.name for field in non_string_fields)), _CSV_PARSE_OPTIONS
    )
    parse_schema = ", ".join(
        [
            "_ int",
            *(f"`{c.name}` {c.dataType.simpleString()}" for c in non_string_fields),
        ]
    )
    df = _read_raw_rows(spark, path, struct_type.names)
    df = df.withColumn("_values", from_csv(csv_line, parse_schema, _CSV_PARSE_OPTIONS))
    return df.withColumns(
        {c.name: col("_values")[c.name] for c in non_string_fields}
    ).select(struct_type.names)


def write_seed(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV that ``read_seed`` can load losslessly."""
    for name, dtype in df.dtypes:
        if dtype == "timestamp":
            df = df.withColumn(name, format_utc(col(name)))
    df.write.options(**CSV_DIALECT_OPTIONS).csv(path, lineSep="\n", emptyValue="")


def _read_raw_rows(
    spark: SparkSession, path: str, column_names: list[str]
) -> DataFrame:
    """Validate each file's header and return its data rows as strings.

    Spark's line ending detection would also normalize line breaks inside quotes, so all files are
    split on LF instead. The trailing CR is stripped from each row's last value, and a line with
    only a CR is skipped as a comment. That CR would fail Spark's built-in header check, so the
    header is read as the first row of its file and validated here.
    """
    options = (
        CSV_DIALECT_OPTIONS
        | STRICT_READ_OPTIONS
        | {"header": False, "multiLine": True, "comment": "\r"}
    )
    string_schema = StructType(
        [StructField(name, StringType()) for name in column_names]
    )
    df = spark.read.options(**options).csv(path, string_schema, lineSep="\n")
    df = df.withColumns(
        {
            column_names[-1]: nullif(
                regexp_replace(column_names[-1], r"\r\z", ""), lit("")
            ),
            "_file": xxhash64("_metadata.file_path"),
            "_place": monotonically_increasing_id(),
        }
    )
    is_first = col("_place") == F.min("_place").over(Window.partitionBy("_file"))
    is_header = all_of(lower(name).eqNullSafe(name.lower()) for name in column_names)
    header_error = raise_error(
        f"the header of a seed file is not {','.join(column_names)}"
    )
    is_data = when(~is_first, True).when(is_header, False).otherwise(header_error)
    return df.withColumn("_is_data", is_data).filter("_is_data")
