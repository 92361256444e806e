"""Tests comparing the max-plus scan tokenizer with the SentencePiece library."""

import itertools
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from runledger.llm import queries, sentencepiece_scan
from runledger.llm.lattice import Lattice
from tests.comparing import collect_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

# Synthetic texts where a token boundary at one end determines the tokenization at the other.
LONG_RUN_TEXTS = [
    "a" * 201,
    " " * 150 + "x",
    "=" * 133,
    "in" * 90 + "g",
    "-" * 77 + "> b",
    "e" * 34,
]


@pytest.fixture(scope="module")
def bpe_file():
    return corpus.get_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe(bpe_file):
    return SentencePieceProcessor(model_file=bpe_file)


@pytest.fixture(scope="module")
def lattice(bpe_file):
    return Lattice(Path(bpe_file).read_bytes())


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aeinrst =-.▁\n梦😀") | st.text(), min_size=1, max_size=5))
def test_best_paths_match_bpe_encoding(lattice, bpe, texts):
    normalised = pa.array([bpe.normalize(text) for text in texts], pa.string())
    assert lattice.best_paths(normalised).to_pylist() == [
        bpe.encode(text) for text in texts
    ]


@pytest.mark.parametrize("length", [1, 2, 3, 6, 7])
def test_product_tree_finds_optimal_state_sequence(length):
    rng = np.random.default_rng(length)
    sizes = [1, *rng.integers(1, 4, length - 1), 1]
    matrices = [rng.normal(size=shape) for shape in itertools.pairwise(sizes)]

    def path_weight(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, itertools.pairwise(states))
        )

    best_states = max(itertools.product(*map(range, sizes)), key=path_weight)
    assert sentencepiece_scan.boundary_states(matrices) == list(best_states)


@pytest.mark.parametrize("chunk_chars", [17, 64])
def test_chunked_encoding_matches_sentencepiece_and_round_trips(
    scattered, bpe_file, bpe, chunk_chars
):
    rng = random.Random(chunk_chars)
    random_texts = [
        "".join(rng.choices("aaeinrst  梦\n", k=size)) for size in range(12, 75, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *LONG_RUN_TEXTS,
        *random_texts,
        generate_text(1, 100),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, texts[-2]), (0, texts[-2])]
    docs = corpus.with_conflicting_columns(make_documents_df(scattered, rows))
    encoded_df = sentencepiece_scan.encode(docs, bpe_file, chunk_chars)
    encoded_df = encoded_df.withColumn(
        "text", sentencepiece_scan.decode(col("ids"), bpe_file)
    )
    expected = [(doc_id, text or "", bpe.encode(text or "")) for doc_id, text in rows]
    assert sorted(
        collect_tuples(encoded_df, "doc_id", "text", "ids"), key=repr
    ) == sorted(expected, key=repr)


def test_encodes_very_long_document(spark, bpe_file, bpe):
    text = generate_text(2, 150_000)
    encoded_df = sentencepiece_scan.encode(
        make_documents_df(spark, [(1, text)]), bpe_file
    )
    assert collect_tuples(encoded_df, "ids") == [(bpe.encode(text),)]


def test_unigram_encoding_has_optimal_score(spark, bpe_file, tmp_path):
    # Reuse the BPE vocabulary and append a protobuf field that sets the model type to unigram.
    # Raise the whitespace scores so that SentencePiece's single-precision sums are also exact.
    proto = (
        Path(bpe_file)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -3e4))
    )
    (tmp_path / "unigram.model").write_bytes(proto + b"\x12\x02\x18\x01")
    model = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    texts = [
        "the interesting international conference " * 9 + "ended",
        "intheinterest" * 30,
    ]
    docs = make_documents_df(spark, enumerate(texts))
    for doc_id, ids in collect_tuples(
        sentencepiece_scan.encode(docs, f"{tmp_path}/unigram.model", 19),
        "doc_id",
        "ids",
    ):
        assert sum(model.get_score(ids)) == sum(
            model.get_score(model.encode(texts[doc_id]))
        )
        assert model.decode(ids) == texts[doc_id]


def test_decode_handles_special_and_invalid_ids(spark, bpe_file, bpe):
    hello_ids = bpe.encode("hello")
    cases = [
        None,
        [],
        [1, *hello_ids, 2],
        [0],
        [bpe.piece_to_id("<0xE6>")],
        [-1, *hello_ids, None, 10**6],
    ]
    ids_df = spark.createDataFrame(list(enumerate(cases)), "at int, ids array<int>")
    decoded = collect_tuples(
        ids_df.select("at", sentencepiece_scan.decode(col("ids"), bpe_file))
    )
    assert [text for _, text in decoded] == [None, "", "hello", " ⁇ ", "�", "hello"]


def test_empty_table_and_invalid_chunk_size(spark, bpe_file):
    assert sentencepiece_scan.encode(make_documents_df(spark, []), bpe_file).isEmpty()
    with pytest.raises(ValueError, match="longest piece"):
        sentencepiece_scan.encode(make_documents_df(spark, []), bpe_file, 16)


def test_query_matches_sentencepiece_on_sample(spark, data_dir, bpe):
    result = collect_tuples(
        queries.sentencepiece_ids(spark, data_dir), "doc_id", "ids", "round_trip"
    )
    texts = sorted(corpus.read_sample_texts(data_dir))
    assert result == [(doc_id, bpe.encode(text or ""), True) for doc_id, text in texts]
