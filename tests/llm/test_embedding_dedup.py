"""Tests for pivot-index embedding deduplication against a brute-force all-pairs baseline."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from runledger.llm import embedding_dedup, queries
from runledger.llm.embedding_dedup import (
    EXACT_INDEX,
    IndexConfig,
    measure_recall,
    find_near_duplicates,
)
from runledger.llm.pivots import SearchParams, fit_pivots
from tests.comparing import collect_tuples
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(rng, vector: np.ndarray, cosine: float) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    roots = corpus.find_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (vec_id, degree, roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    )


def test_high_recall_at_threshold_and_no_false_positives(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(1500, 64))
    neighbours = [
        make_vector_at_cosine(rng, centre, (0.9301, 0.9299)[i % 3 == 0])
        for i, centre in enumerate(centres)
    ]
    rows = [
        (vec_id, vector.tolist(), vec_id % 2)
        for vec_id, vector in enumerate([*centres, *neighbours])
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    result = find_near_duplicates(df)
    expected = brute_force_dedup(rows)
    actual = collect_tuples(result)
    assert all(
        row == expected_row or row[1:] == (0, row[0], True)
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 0

    sampled_recall = sum(row[1] for row in actual[::50]) / sum(
        row[1] for row in expected[::50]
    )
    assert measure_recall(df, result, block_rows=25) == sampled_recall
    assert measure_recall(df, result.withColumn("n_links", lit(0))) == 0


def make_anisotropic_vectors(rng, count: int) -> np.ndarray:
    """Generate independent unit vectors with pairwise cosine similarity of about 0.8."""
    vectors = 2 + rng.normal(size=(count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("count", [20_000, 80_000])
def test_shuffle_replication_is_bounded_for_anisotropic_vectors(count):
    vectors = make_anisotropic_vectors(np.random.default_rng(2), count).astype(
        np.float32
    )
    num_pivots = math.ceil(4 * math.sqrt(count))
    pivots, search_params = fit_pivots(
        vectors[: 2 * num_pivots], num_pivots, 0.93, SearchParams(8, 16, 4), 0.95
    )
    posting_list_sizes = np.bincount(
        pivots.nearest(vectors, search_params.posted_to).ravel()
    )
    assert (
        posting_list_sizes @ np.ceil(posting_list_sizes / IndexConfig.block_rows)
        <= 13 * count
    )


def test_recall_on_anisotropic_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = make_anisotropic_vectors(rng, 40_000)
    vectors = [
        *vectors,
        *(make_vector_at_cosine(rng, vector, 0.9301) for vector in vectors),
    ]
    table = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    df = spark.createDataFrame(table).withColumn("label", lit(1))
    assert 0.9 <= measure_recall(df, find_near_duplicates(df)) <= 1


def test_exact_index_matches_brute_force(spark):
    vectors = 3 + np.random.default_rng(4).normal(size=(300, 64))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    result = find_near_duplicates(
        spark.createDataFrame(rows, SCHEMA), index=EXACT_INDEX
    )
    assert collect_tuples(result) == brute_force_dedup(rows)


@pytest.mark.parametrize("min_core", [2, 1000])
def test_skewed_group_is_tiled_and_each_edge_counted_once(scattered, min_core):
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(150, 32)))
    vectors += [make_vector_at_cosine(rng, vectors[0], 0.995) for _ in range(70)] + [
        vectors[0]
    ] * 30
    for _ in range(15):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.98))
    rows = [(-i, vector.tolist(), int(i % 7 == 0)) for i, vector in enumerate(vectors)]
    index = IndexConfig(block_rows=16, min_core=min_core)
    result = find_near_duplicates(scattered.createDataFrame(rows, SCHEMA), index=index)
    assert collect_tuples(result) == brute_force_dedup(rows)


def test_large_near_duplicate_group_skips_pairwise_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a pair was compared")

    monkeypatch.setattr(embedding_dedup, "_cosines", fail_if_called)
    vector_expr = "transform(sequence(1, 16), axis -> axis + pmod(xxhash64(id, axis), 1000) / 1000)"
    df = spark.range(60_000).selectExpr(
        "id AS vec_id", f"{vector_expr} AS embedding", "1 AS label"
    )
    assert collect_tuples(
        find_near_duplicates(df).groupBy("n_links", "component_id").count()
    ) == [(59_999, 0, 60_000)]


def test_handles_invalid_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    rows += [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [1e300, -0.0], 1),
        (3, [1.0, -0.0], 1),
    ]
    rows += [(4, [1.0, 0.0, 0.0], 1), (5, [1.0, 0.0], None), (6, [1.0, 0.0], None)]
    rows += [(7, [1.0, 0.0], 2), (None, [1.0, 0.0], 1)]
    df = corpus.with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, 6, 7, *range(10, 22))]
    duplicates = [(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 3)]
    assert collect_tuples(find_near_duplicates(df)) == [
        (None, 0, None, True),
        *duplicates,
        *singletons,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_handles_input_without_valid_vectors(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    result = find_near_duplicates(df)
    assert result.count() == len(rows) and measure_recall(df, result) == 1


def test_query_matches_brute_force_on_sample_data(spark, large_dir):
    rows = [
        tuple(row.values()) for row in corpus.read_sample_table(large_dir, "embeddings")
    ]
    assert collect_tuples(
        queries.embedding_groups(spark, large_dir)
    ) == brute_force_dedup(rows)
