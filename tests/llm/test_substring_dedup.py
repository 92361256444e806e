"""Tests comparing relative Lempel-Ziv deduplication with a brute-force set of all word windows."""

import hashlib
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from runledger.llm import queries, substring_dedup
from runledger.llm.sql import load_reference_sql
from runledger.llm.substring_dedup import _LempelZivParser, remove_duplicate_substrings
from tests.comparing import collect_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text


def assert_matches_brute_force(spark, rows, window, block_windows):
    result = remove_duplicate_substrings(
        make_documents_df(spark, rows), window, block_windows
    )
    actual = collect_tuples(result, "doc_id", "text", "n_words", "n_removed")
    kept_words = corpus.deduplicate_word_windows(rows, window)
    word_counts = {doc_id: len(corpus.words(text)) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            kept_words[doc_id],
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words[doc_id]),
        )
        for doc_id in sorted(kept_words)
    ]
    assert [
        (doc_id, corpus.words(text), *counts) for doc_id, text, *counts in actual
    ] == expected


@pytest.mark.parametrize(
    "window, block_windows, kinds", [(1, 1, 900), (4, 3, 6), (12, 16, 2)]
)
def test_small_vocabulary_with_overlapping_duplicates(
    scattered, window, block_windows, kinds
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(str(rng.randrange(kinds)) for _ in range(rng.randint(0, 70))))
        for doc_id in rng.sample(range(-100, 100), 70)
    ]
    assert_matches_brute_force(scattered, rows, window, block_windows)


def test_spliced_skewed_periodic_edge_case_and_long_texts(scattered):
    rng = random.Random(1)
    source_words = generate_text(0, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 50_000,
        generate_text(1, 80_000),
        f"x {generate_text(1, 80_000)} y",
    ]
    for seed in range(2, 60):
        starts = rng.choices(range(380), k=3)
        copied_words = [
            word
            for start in starts
            for word in source_words[start : start + rng.randint(17, 45)]
        ]
        texts.append(
            " ".join(
                [
                    generate_text(seed, 5),
                    *copied_words,
                    *source_words[:25] * (seed % 3 == 0),
                ]
            )
        )
    assert_matches_brute_force(scattered, list(enumerate(texts)), 20, 128)


def test_short_periodic_texts_with_only_intra_document_duplicates(spark):
    cases = [(period, size) for period in range(1, 25) for size in (19, 20, 21, 25, 44)]
    texts = [
        " ".join((generate_text(seed, period).split() * 44)[:size])
        for seed, (period, size) in enumerate(cases)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 20, 128)


def test_finds_duplicate_across_factor_boundary(spark):
    docs = make_documents_df(spark, [(1, "a b c d"), (2, "c d e"), (3, "a b c d e z")])
    assert collect_tuples(
        remove_duplicate_substrings(docs, 3).filter("doc_id = 3"), "text", "spans"
    ) == [("z", [{"start": 0, "stop": 5}])]


def test_key_collisions_do_not_cause_false_matches():
    codes = np.array([1, 2, 3, 4, 5, 3, 4, 6])
    parser = _LempelZivParser(codes, np.zeros(8, np.int64), np.arange(8) < 7, window=2)
    assert [span for span in parser.long_factors(0) if span[0] < span[1]] == [(5, 7)]


def test_finds_all_duplicates_despite_minimizer_and_64_bit_key_collisions(
    spark, monkeypatch
):
    original_window_keys = substring_dedup._window_keys
    monkeypatch.setattr(substring_dedup, "short_keys", lambda hashes, _: hashes * 0)
    monkeypatch.setattr(
        substring_dedup,
        "_window_keys",
        lambda *args: original_window_keys(*args) * [0, 1],
    )
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {generate_text(100 + doc_id % 7, 25)}")
        for doc_id in range(21)
    ]
    assert_matches_brute_force(spark, rows, 20, 16)


def test_preserves_whitespace_around_removed_spans(spark):
    texts = ["p q r", " a\tb p q r\n\nc  d ", "p q r e\n", "f  p q r", "p\nq r", None]
    cleaned = collect_tuples(
        remove_duplicate_substrings(make_documents_df(spark, enumerate(texts)), 3),
        "doc_id",
        "text",
    )
    assert [text for _, text in cleaned] == [
        "p q r",
        " a\tb\n\nc  d ",
        "e\n",
        "f",
        "",
        None,
    ]


def test_handles_null_ids_duplicate_ids_and_passthrough_columns(spark):
    rows = [
        (None, "a b c"),
        (1, "a b c"),
        (1, "a b c"),
        (1, "d e f a b c"),
        (2, "a b c x d e f"),
    ]
    docs = corpus.with_conflicting_columns(make_documents_df(spark, rows))
    cleaned_df = remove_duplicate_substrings(
        docs, 3, carry=[col("reference").alias("note")]
    )
    expected = [(*row, "my reference") for row in [*rows[:-1], (2, "x")]]
    assert collect_tuples(cleaned_df, "doc_id", "text", "note") == expected


def test_empty_table(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_and_shuffles_text_once(scattered, data_dir):
    rows = sorted(corpus.read_sample_texts(data_dir))
    kept_words = corpus.deduplicate_word_windows(rows)
    expected = []
    for doc_id, text in rows:
        n_words = len(corpus.words(text))
        digest = hashlib.sha256(" ".join(kept_words[doc_id]).encode())
        expected.append(
            (doc_id, n_words, n_words - len(kept_words[doc_id]), digest.hexdigest())
        )
    result = queries.repeated_passages(scattered, data_dir)
    assert sorted(map(tuple, result.collect())) == expected
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    assert (
        sorted(connection.sql(load_reference_sql("repeated_passages")).fetchall())
        == expected
    )
    # One scan feeds the shuffle; the other only selects rows with a null ID.
    plan = corpus.get_physical_plan(result).split("Initial Plan")[0]
    assert plan.count("FileScan") == 2 and "Window" not in plan
