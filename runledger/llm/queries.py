"""Predefined corpus queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
)

from runledger.llm import (
    clustering,
    embedding_dedup,
    grid,
    licenses,
    packing,
    pii,
    quality_ranking,
    quality_rules,
    sentencepiece_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    whitening,
)
from runledger.llm.frames import clean_binary_labels, configure_corpus_session, words
from runledger.session import materialize

TOKENIZER_DIR_CONF = "spark.runledger.tokenizerDir"
SECRET_CONF = "spark.runledger.pseudonymSecret"
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
# This secret is public, so anyone can reverse pseudonyms generated with it.
DEMO_SECRET = "for trials only"

log = logging.getLogger(__name__)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return configure_corpus_session(spark).read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_file(spark: SparkSession, name: str) -> str:
    """Return the path of a file under ``spark.runledger.tokenizerDir`` or ``TOKENIZER_DIR``."""
    tokenizer_dir = spark.conf.get(TOKENIZER_DIR_CONF, None) or os.environ.get(
        "TOKENIZER_DIR"
    )
    if not tokenizer_dir:
        raise ValueError(
            f"set {TOKENIZER_DIR_CONF} or the environment variable TOKENIZER_DIR"
        )
    return os.path.join(tokenizer_dir, name)


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Return ``spark.runledger.pseudonymSecret``, falling back to the demo secret with a warning."""
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        log.warning("%s is not set; anyone can reverse these pseudonyms", SECRET_CONF)
    return (secret or DEMO_SECRET).encode()


def token_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into chunks for 4,096-token sequences, with token ids and their checksum."""
    tokenizer_path = resolve_tokenizer_file(docs.sparkSession, PACKING_TOKENIZER)
    chunks_df = packing.split_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the rules."""
    return quality_rules.evaluate_rules(read_corpus(spark, data_dir)).drop(
        "rejected_by"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's learned quality score, holding out the labels of a third of the ids."""
    held_out = _assign_fold(3) == 1
    labels = clean_binary_labels(
        read_corpus(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    scored_df = quality_ranking.classify(read_corpus(spark, data_dir), labels)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = resolve_tokenizer_file(spark, SENTENCEPIECE_MODEL)
    encoded_df = sentencepiece_scan.encode(read_corpus(spark, data_dir), model_path)
    decoded_text = sentencepiece_scan.decode(col("ids"), model_path)
    return encoded_df.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (sha2(decoded_text, 256) == col("text_sha256")).alias("round_trip"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, holding out the labels of a fifth of the ids."""
    held_out = _assign_fold(5) == 0
    labels = clean_binary_labels(
        read_corpus(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    docs = read_corpus(spark, data_dir)
    scored_df = toxicity.score_toxicity(docs, toxicity.fit(docs, labels))
    terms = array_join("terms", " ").alias("terms")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", terms
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of all documents packed into 4,096-token sequences."""
    return packing.assign_sequences(
        token_pieces(read_corpus(spark, data_dir)).drop("ids")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the first document in its near-duplicate group."""
    groups_df = simhash.near_duplicates(read_corpus(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document contains or declares, and their most restrictive category."""
    licenses_df = licenses.detect_licenses(read_corpus(spark, data_dir))
    return licenses_df.withColumn("licenses", array_join("licenses", " "))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words duplicating an earlier passage and a hash of the rest."""
    deduplicated_df = substring_dedup.remove_duplicate_substrings(
        read_corpus(spark, data_dir)
    )
    digest = sha2(concat_ws(" ", words(col("text"))), 256)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label and the first vector in its group."""
    return embedding_dedup.find_near_duplicates(
        read_corpus(spark, data_dir, "embeddings")
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymised, plus replacement counts by kind."""
    return pii.pseudonymise(read_corpus(spark, data_dir), get_pseudonym_secret(spark))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes duplicating an earlier document and a hash of the rest."""
    return suffix_dedup.remove_duplicate_bytes(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's first 16 whitened components.

    The model is fitted on the distinct vectors after quantising to steps of 1/64.
    """
    embeddings = read_corpus(spark, data_dir, "embeddings")
    vectors = grid.quantise_embeddings(embeddings, steps=64, origin=1_000_000)
    distinct_vectors = materialize(
        vectors.select("vector").distinct(), "distinct-vectors"
    )
    model = whitening.fit(distinct_vectors, components=16)
    whitened_df = whitening.whiten(vectors, model)
    whitened_df = whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    )
    return whitened_df.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.moments.count).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        lit(model.explained.tolist())
        .cast("array<double>")[col("place")]
        .alias("explained"),
        lit(whitening.identity_error(distinct_vectors, model)).alias("identity_error"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's k-means cluster assignment along with the inertia values.

    Runs five iterations with 40 clusters on vectors quantised to steps of 1/256.
    """
    vectors = grid.quantise_embeddings(
        read_corpus(spark, data_dir, "embeddings"), steps=256, dimensions=64
    )
    assignments_df, clusters_df = clustering.k_means(
        vectors, clusters=40, rounds=5, seed=2
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    summary_df = clusters_df.withColumn("centroid_sha256", digest).drop(
        "centroid", "size"
    )
    return assignments_df.join(broadcast(summary_df), "cluster").select(
        "vec_id", "cluster", "distance", *summary_df.columns[1:]
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
