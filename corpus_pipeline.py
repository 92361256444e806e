"""Five-stage pipeline from raw documents to packed training sequences, each stage saved as Parquet.

Every stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. All but the last
preserve the input columns, regardless of their names, and keep ``n_chars`` in sync with the
text. Every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from runledger.llm import packing, pii, quality_rules, simhash, substring_dedup
from runledger.llm.frames import configure_corpus_session, valid_text
from runledger.llm.queries import get_pseudonym_secret, read_corpus, token_pieces
from runledger.session import discarding_intermediates, new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that fail the row-level quality rules, including null and empty texts."""
    return quality_rules.filter_by_rules(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping one row with the smallest id. Null ids are kept."""
    configure_corpus_session(spark)
    return simhash.deduplicate(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages of 20 words or more.

    All rows are kept, even if no words remain. Rows with a null text or id are unchanged, and rows
    that share an id are not deduplicated against each other.
    """
    configure_corpus_session(spark)
    aliases = [
        name if name in ("doc_id", "text") else f"carried_{index}"
        for index, name in enumerate(docs.columns)
    ]
    passthrough_cols = [col(name) for name in aliases if name.startswith("carried_")]
    deduped_df = substring_dedup.remove_duplicate_substrings(
        docs.toDF(*aliases), carry=passthrough_cols
    )
    return _update_char_count(deduped_df.select(aliases).toDF(*docs.columns))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII and credentials of any length in each row. Null texts stay null."""
    configure_corpus_session(spark)
    text = pii.pseudonymise_column(valid_text(), get_pseudonym_secret(spark))["text"]
    return _update_char_count(docs.withColumn("text", text))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and return chunks of token ids, ordered by their 4,096-token sequence.

    A null or empty text yields a single end token. ``packing.build_sequences`` concatenates and
    pads the chunks.
    """
    configure_corpus_session(spark)
    return packing.assign_sequences(token_pieces(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's ``documents`` table, writing each to shared scratch space."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with discarding_intermediates(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))
