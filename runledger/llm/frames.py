"""Column expressions and DataFrame transformations shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    transform,
    xxhash64,
)

from runledger.session import configure_session

WHITESPACE_CHARS = r"\x20\x09-\x0D"
# Python workers use memory outside the executor heap, so keep their Arrow batches small.
CORPUS_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
_SAMPLE_HASH_RANGE = 1 << 52


def configure_corpus_session(spark: SparkSession) -> SparkSession:
    """Apply the settings that handle skewed joins and limit Python worker memory."""
    for name, value in CORPUS_CONF.items():
        spark.conf.set(name, value)
    return configure_session(spark)


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def text_or_empty() -> Column:
    """Return ``valid_text()`` with nulls replaced by an empty string."""
    return coalesce(valid_text(), lit(""))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``."""
    return docs_df.select(doc_id(), text_or_empty().alias("text"))


def words(text: Column) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once and only if this expression is reached."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def bounded_sample(df: DataFrame, max_rows: int, key: str = "doc_id") -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly by key hash; keep all rows if within the limit."""
    hash_fraction = pmod(xxhash64(key), lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE
    sampled_df = df.filter(hash_fraction < max_rows / max(df.count(), 1))
    # Without the coalesce, later projections would be pushed below the limit and force a full sort.
    return sampled_df.orderBy(hash_fraction).limit(max_rows).coalesce(1)


def clean_binary_labels(labels_df: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping null and conflicting labels."""
    non_null_df = labels_df.select(
        doc_id(), col(column).cast("int").alias("label")
    ).dropna()
    label_range_df = non_null_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("top")
    )
    return label_range_df.filter("label = top AND label IN (0, 1)").drop("top")
