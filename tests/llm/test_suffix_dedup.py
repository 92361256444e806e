"""Tests that byte-level substring deduplication is exact regardless of sharding."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runledger.llm import queries, suffix_dedup
from runledger.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from runledger.llm.suffix_dedup import ShardingConfig, remove_duplicate_bytes
from tests.comparing import assert_same_rows, collect_dicts, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_text,
    read_sample_texts,
    run_reference_sql,
    with_conflicting_columns,
)


def brute_force_dedup(rows, min_bytes=50):
    """Return (doc_id, kept bytes, original length, removed byte count, removed spans) per row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[offset : offset + min_bytes], doc_id)
    results = []
    for doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for offset in range(len(text) - min_bytes + 1) if doc_id is not None else ():
            if first_doc_ids[text[offset : offset + min_bytes]] < doc_id:
                removed_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        spans = tuple(match.span() for match in re.finditer(b"\1+", removed_mask))
        results.append((doc_id, kept_bytes, len(text), sum(removed_mask), spans))
    return sorted(results, key=repr)


def collect_sorted_rows(df):
    rows = [tuple(row.values()) for row in collect_dicts(df)]
    rows = [
        (*row[:-1], tuple(tuple(span.values()) for span in row[-1])) for row in rows
    ]
    return sorted(rows, key=repr)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=90), st.integers(1, 60)
)
def test_lcp_array_matches_brute_force(values, limit):
    text = np.array(values, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    prefixes = [
        (bytes(values) * 61)[offset : offset + limit] for offset in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == expected


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for doc_id, kept_bytes, n_bytes, n_removed, spans in brute_force_dedup(
            read_sample_texts(data_dir)
        )
    ]
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
    assert_same_rows(queries.repeated_bytes(spark, data_dir), expected)


def test_edge_case_rows(scattered):
    passage = generate_text(1, 40)
    long_text = generate_text(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2, 100),
        (None, passage),
        (-5, f"{passage[:49]}|{passage[60:110]}"),
        (1, f"{passage} {passage}"),
        (1, f"{passage} {passage}"),
        (1, f"other words, then {passage}"),
        (2, passage[120:145]),
        (3, passage[145:180]),
        (4, "é" * 30 + "è"),
        (5, "é" * 30 + "ê"),
        (6, long_text),
        (2**63 - 1, f"{long_text[777:200_000]}!{long_text[100_000:]}"),
    ]
    result = remove_duplicate_bytes(
        with_conflicting_columns(make_documents_df(scattered, rows))
    )
    assert collect_sorted_rows(result) == brute_force_dedup(rows)


@pytest.mark.parametrize("size", [1, 7, 50])
def test_splitting_shards_does_not_change_result(scattered, size):
    rng = random.Random(size)
    common_passage = generate_text(3, 30)

    def make_near_duplicate():
        offset = rng.randrange(len(common_passage))
        return (
            common_passage[:offset] + rng.choice("xyz") + common_passage[offset + 1 :]
        )

    rows = [
        (n, f"{generate_text(n, 3)}{make_near_duplicate()}{'ab' * rng.randrange(40)}")
        for n in range(150)
    ]
    sharding = ShardingConfig(section_bytes=1000, anchor_copies=2, fan_in=32)
    result = remove_duplicate_bytes(make_documents_df(scattered, rows), size, sharding)
    assert collect_sorted_rows(result) == brute_force_dedup(rows, size)


def build_passages(texts):
    table = pa.table(
        {
            "doc_id": np.arange(len(texts)),
            "text": texts,
            "row": np.random.default_rng(0).integers(-(2**63), 2**63, len(texts)),
            "section": np.zeros(len(texts), np.int32),
        }
    )
    anchor_runs = suffix_dedup._AnchorRuns(table, 50, 1)
    shard_assignments = suffix_dedup._assign_shards(
        suffix_dedup._compute_anchor_stats(table, anchor_runs), 100
    )
    return suffix_dedup._extract_passages(
        table, anchor_runs, shard_assignments
    ).sort_by("shard")


def test_periodic_text_forwards_each_window_at_most_once_per_part():
    passages = build_passages(["again and " * 30_000] * 2)
    batches = suffix_dedup._find_duplicates_in_shards(
        passages.to_batches(), 50, fan_in=1 << 18
    )
    unresolved = pa.Table.from_batches(filter(len, batches)).drop_null().to_pandas()
    assert (
        unresolved.shard.value_counts().max()
        <= max(passages["parts"].to_pylist())
        < 1000
    )


def test_common_passage_is_spread_across_shards_and_unique_text_is_not_shuffled():
    common_passage = generate_text(4, 50)
    n_docs = 3000
    passages = build_passages(
        [f"{generate_text(n + 10, 200)} {common_passage}" for n in range(n_docs)]
    ).to_pandas()
    shard_sizes = passages.length.groupby(passages.shard).sum()
    assert shard_sizes.max() < 2 * 100 * len(common_passage)
    assert shard_sizes.sum() < 1.5 * n_docs * len(common_passage)


def test_query_matches_reference_sql_when_spans_split_multibyte_characters(
    spark, small_dir, tmp_path
):
    edge_cases = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "é" * 30 + "è", "é" * 30 + "ê"]
    docs = make_documents_df(
        spark, [*read_sample_texts(small_dir), *enumerate(edge_cases, 10**6)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.repeated_bytes(spark, str(tmp_path))
    assert_same_rows(result, run_reference_sql("repeated_bytes", documents=docs))


def test_query_shuffles_text_once(spark, small_dir):
    result = queries.repeated_bytes(spark, small_dir)
    result.collect()
    final_plan = get_physical_plan(result).partition("Initial Plan")[0]
    assert len(re.findall(r"ReusedExchange \[[^\]]*text", final_plan)) == 2


def test_empty_table_and_invalid_min_bytes(spark):
    assert collect_tuples(remove_duplicate_bytes(make_documents_df(spark, []))) == []
    with pytest.raises(ValueError):
        remove_duplicate_bytes(make_documents_df(spark, []), min_bytes=0)
