"""Tests for harmonic bin packing, using the tokenizer's output on whole texts as the reference."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from runledger.llm import batches, packing, queries
from runledger.llm.tokenising import make_text_encoder
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    get_operators_above_scans,
    collect_tuples,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizer_file():
    return corpus.get_tokenizer_path("word_bpe_49k.json")


def encode_token_bytes(tokenizer_file: str, rows: list[tuple]) -> dict[int, bytes]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in rows
    }
    return {
        doc_id: np.array([*ids, EOS_TOKEN_ID], "<u4").tobytes()
        for doc_id, ids in ids_by_doc.items()
    }


def group_contiguous_pieces(
    pieces: list[dict], group_col: str, position_col: str
) -> dict[int, list[dict]]:
    """Group pieces by document or sequence, asserting that each group is contiguous."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        assert piece[position_col] == sum(
            previous["length"] for previous in groups[piece[group_col]]
        )
        groups[piece[group_col]].append(piece)
    return groups


def assert_valid_packing(
    pieces: list[dict], expected: dict[int, bytes], capacity: int = 4096
) -> float:
    """Assert that every token is packed exactly once without overlap, and return the padding ratio."""
    by_document = group_contiguous_pieces(pieces, "doc_id", "start")
    assert by_document.keys() == expected.keys()
    for doc_id, doc_pieces in by_document.items():
        assert 4 * sum(piece["length"] for piece in doc_pieces) == len(expected[doc_id])
        for piece in doc_pieces:
            token_bytes = expected[doc_id][4 * piece["start"] :][: 4 * piece["length"]]
            assert (piece["ids_crc32"], 4 * piece["doc_tokens"]) == (
                zlib.crc32(token_bytes),
                len(expected[doc_id]),
            )
    sequences = group_contiguous_pieces(pieces, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    token_counts = [
        sum(piece["length"] for piece in sequence) for sequence in sequences.values()
    ]
    assert max(token_counts) <= capacity
    return 1 - sum(token_counts) / (capacity * len(token_counts))


@pytest.fixture(scope="module")
def both_encoders(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return make_text_encoder(tokenizer), tokenizer


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("aAsJÉßàíÿÞ×İ\u030c'.,!$1 \n") | st.text(), max_size=6))
def test_fast_path_encoder_matches_tokenizer(both_encoders, texts):
    encode, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_small_cache_evicts_words_and_returns_correct_tokens(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_SLOTS", 7)
    monkeypatch.setattr(batches, "MEMO_BYTES", 500)

    def encode_utf8(words):
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = batches.WordTokenCache(encode_utf8)
    for seed in (1, 2, 1, 3, 2):
        words = pa.array(sorted(set(generate_text(seed, 12).split())))
        assert cache(words) == encode_utf8(words)
    assert len(cache.words) < 30


def test_query_packs_sample_data_with_little_padding(spark, data_dir, tokenizer_file):
    pieces = collect_dicts(queries.packed_pieces(spark, data_dir))
    assert (
        assert_valid_packing(
            pieces,
            encode_token_bytes(tokenizer_file, corpus.read_sample_texts(data_dir)),
        )
        < 0.02
    )


def test_packs_edge_case_and_very_long_texts(spark, tokenizer_file):
    texts = [*EDGE_CASE_TEXTS, "it's<|endoftext|>ok ́a", generate_text(1, 40_000)]
    docs = corpus.with_conflicting_columns(make_documents_df(spark, enumerate(texts)))
    assignments = packing.assign_sequences(queries.token_pieces(docs))
    assert_valid_packing(
        collect_dicts(assignments), encode_token_bytes(tokenizer_file, enumerate(texts))
    )


def test_size_class_has_fixed_pieces_per_sequence_regardless_of_partitioning(scattered):
    lengths = np.random.default_rng(0).integers(1, 65, 900).tolist() + [20] * 450
    rows = [(doc_id, 0, length, length) for doc_id, length in enumerate(lengths)]
    pieces = scattered.createDataFrame(
        rows, ["doc_id", "start", "length", "doc_tokens"]
    )
    assignments = collect_dicts(
        packing.assign_sequences(pieces.repartition(5), capacity=64, shards=7)
    )
    assert_same_rows(
        packing.assign_sequences(pieces.coalesce(1), capacity=64, shards=7), assignments
    )

    size_class_counts = Counter(64 // length for length in lengths)
    sequences = group_contiguous_pieces(assignments, "sequence_id", "offset")
    for sequence_id in range(sum(count // k for k, count in size_class_counts.items())):
        assert {64 // piece["length"] for piece in sequences[sequence_id]} == {
            len(sequences[sequence_id])
        }
    assert all(
        sum(piece["length"] for piece in sequence) <= 64
        for sequence in sequences.values()
    )


def test_token_ids_are_shuffled_once(cluster, tokenizer_file, plan_of):
    docs = make_documents_df(
        cluster, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(5)]
    )
    assignments = packing.assign_sequences(
        packing.split_documents(docs, tokenizer_file, EOS_TOKEN_ID)
    )
    (operators,) = get_operators_above_scans(plan_of(assignments), "ids#")
    assert sum("Exchange" in operator for operator in operators) == 1


def test_large_slack_splits_only_documents_over_capacity(spark, tokenizer_file):
    docs = make_documents_df(spark, [(size, "a " * size) for size in (32, 40, 150)])
    pieces = packing.split_documents(
        docs, tokenizer_file, EOS_TOKEN_ID, capacity=64, slack=1
    )
    assert collect_tuples(pieces, "doc_id", "length") == [
        (32, 33),
        (40, 41),
        (150, 23),
        (150, 64),
        (150, 64),
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_preserves_all_tokens_with_duplicate_rows_and_null_doc_ids(spark, name):
    rows = [
        (doc_id, generate_text(doc_id, doc_id).replace(" ", "  \n", 1))
        for doc_id in range(25)
    ]
    rows += [rows[7], rows[7], (None, "nameless")]
    expected = encode_token_bytes(corpus.get_tokenizer_path(name), rows)
    packed = packing.pack_documents(
        make_documents_df(spark, rows),
        corpus.get_tokenizer_path(name),
        EOS_TOKEN_ID,
        32,
        pad_id=99_999,
    )
    token_counts = Counter()
    for sequence in collect_dicts(packed):
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        n_tokens = sequence["n_tokens"]
        assert ids[n_tokens:] == (
            [] if n_tokens.bit_count() == 1 else [99_999] * (32 - n_tokens)
        )
        token_counts.update(ids[:n_tokens])
    assert token_counts == Counter(
        np.frombuffer(b"".join(expected[doc_id] for doc_id, _ in rows), "<u4").tolist()
    )


def test_handles_empty_input(spark, tokenizer_file):
    assert packing.pack_documents(
        make_documents_df(spark, []), tokenizer_file, EOS_TOKEN_ID
    ).isEmpty()
