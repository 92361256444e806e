"""Tests comparing whitening with a reference covariance computed in exact arithmetic."""

import math

import numpy as np
import pytest

from runledger.llm import grid, queries, whitening
from tests.comparing import collect_tuples
from tests.llm.corpus import read_sample_table, with_conflicting_columns
from tests.llm.vectors import make_embeddings_df, make_invalid_rows


def compute_exact_covariance(vectors):
    scaled = len(vectors) * vectors - vectors.sum(axis=0)
    return (scaled.T @ scaled / len(vectors) ** 3).astype(float)


def assert_whitened(result, rows):
    rows = [
        (vec_id, [math.floor(64 * c) + 1_000_000 for c in vector])
        for vec_id, vector in rows
    ]
    distinct_vectors = np.array(sorted({tuple(vector) for _, vector in rows}), object)
    count = len(distinct_vectors)
    totals = distinct_vectors.sum(axis=0)
    covariance = compute_exact_covariance(distinct_vectors)
    variances, axes = (part[..., ::-1][..., :16] for part in np.linalg.eigh(covariance))
    for index, variance in enumerate(variances):
        component_rows = [row for row in result if row[1] == index + 1]
        scaled = [
            count * np.array(vector, object) - totals for _, vector in sorted(rows)
        ]
        assert [row[:4] for row in component_rows] == [
            (vec_id, index + 1, count, sum(centred**2))
            for (vec_id, _), centred in zip(sorted(rows), scaled)
        ]
        expected = (
            np.array(scaled, float) / count @ axes[:, index] / math.sqrt(variance)
        )
        whitened, explained, error = np.array([row[4:] for row in component_rows]).T
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-8
        )
        assert explained == pytest.approx(variance / np.trace(covariance))
        assert len(set(error)) == 1 and error[0] < 1e-10
    assert len(result) == len(rows) * len(variances)


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_table(data_dir, "embeddings")
    ]
    valid_rows = [row for row in rows if row[1]]
    assert_whitened(
        collect_tuples(queries.whitened_embeddings(spark, data_dir)), valid_rows
    )


def test_counts_duplicate_vectors_once_and_drops_invalid_rows(scattered, tmp_path):
    rows = list(enumerate(np.random.default_rng(1).normal(size=(40, 5)).tolist()))
    rows += [rows[0], *((100 + n, rows[1][1]) for n in range(30))]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(scattered, rows + make_invalid_rows(5))
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_whitened(
        collect_tuples(queries.whitened_embeddings(scattered, str(tmp_path))), rows
    )


def test_polarisation_identity_is_exact_for_mixed_scale_dimensions(spark):
    rng = np.random.default_rng(2)
    values = np.column_stack(
        [rng.integers(-(2**52), 2**52, 99), rng.integers(0, 3, (99, 2))]
    )
    values[:, 2] += 2**50
    vectors = grid.quantise_embeddings(
        make_embeddings_df(spark, list(enumerate(values.astype(float).tolist()))), 1
    )
    model = whitening.fit(vectors, components=1)
    assert np.array_equal(
        model.moments.covariance, compute_exact_covariance(values.astype(object))
    )
    centred = 99 * values.astype(object) - values.astype(object).sum(axis=0)
    deviations = collect_tuples(whitening.whiten(vectors, model), "vec_id", "deviation")
    assert [int(deviation) for _, deviation in deviations] == (centred**2).sum(
        axis=1
    ).tolist()


@pytest.mark.parametrize(
    "vectors, components",
    [([], 0), ([[1.0, 2.0]] * 3, 0), ([[n, 2.0 * n, 5.0] for n in range(4)], 1)],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    rows = [(None, vector) for vector in vectors]
    make_embeddings_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    result = collect_tuples(
        queries.whitened_embeddings(spark, str(tmp_path)), "component", "explained"
    )
    assert result == [(1, pytest.approx(1.0))] * len(vectors) * components


def test_identity_error_detects_drift(spark):
    values = np.random.default_rng(3).normal(size=(200, 3))
    baseline, drifted = (
        grid.quantise_embeddings(
            make_embeddings_df(spark, list(enumerate(matrix.tolist()))), 4096
        )
        for matrix in (values, 2 * values + 1)
    )
    model = whitening.fit(baseline, components=3)
    assert whitening.identity_error(drifted, model) == pytest.approx(3, abs=0.01)
