"""Tests that k-means with lower-bound pruning matches brute-force k-means."""

import hashlib
import math

import numpy as np
import pytest

from runledger.llm import clustering, grid, queries
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    read_sample_table,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.llm.vectors import make_embeddings_df, make_invalid_rows


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_kmeans(rows, num_clusters, num_iterations, seed, scale, dtype=np.int64):
    """Return the (id, cluster, squared distance) assignments and the final centroids."""
    rows = [
        (vec_id, [math.floor(scale * x) for x in vector]) for vec_id, vector in rows
    ]
    shuffled = sorted(
        ("z" if vec_id is None else sha256(f"{seed}:{vec_id}"), vector)
        for vec_id, vector in rows
    )
    vectors = np.array([vector for _, vector in rows], dtype)
    centroids = np.array([vector for _, vector in shuffled[:num_clusters]], dtype)
    for iteration in range(num_iterations + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster_id in set(nearest) if iteration < num_iterations else ():
            cluster_vectors = vectors[nearest == cluster_id]
            centroids[cluster_id] = cluster_vectors.sum(axis=0) // len(cluster_vectors)
    members = zip(
        [vec_id for vec_id, _ in rows], nearest.tolist(), distances.min(axis=1).tolist()
    )
    return sorted(members, key=repr), centroids.tolist()


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_table(data_dir, "embeddings")
    ]
    members, centroids = brute_force_kmeans(
        [row for row in rows if row[1]], 40, 5, 2, 256
    )
    inertias = [
        sum(row[2] for row in members if row[1] == cluster_id)
        for cluster_id in range(40)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in members
    ]
    assert collect_tuples(queries.embedding_clusters(spark, data_dir)) == sorted(
        expected
    )


def test_query_matches_reference_sql_with_duplicate_and_invalid_vectors(
    spark, small_dir, tmp_path
):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_table(small_dir, "embeddings")
    ]
    rows += [(20_000 + n, rows[0][1]) for n in range(len(rows) // 2)]
    df = make_embeddings_df(
        spark,
        rows + [row for row in make_invalid_rows(64) if 1e300 not in (row[1] or [])],
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    result = queries.embedding_clusters(spark, str(tmp_path))
    assert_same_rows(result, run_reference_sql("embedding_clusters", embeddings=df))


@pytest.mark.parametrize("leading", [0, 2, 9])
def test_handles_ties_duplicates_and_empty_clusters(scattered, leading):
    grid_points = (
        np.random.default_rng(4).integers(-2, 2, (60, 3)).astype(float).tolist()
    )
    rows = [
        *enumerate(grid_points + [grid_points[0]] * 40),
        (3, grid_points[5]),
        (None, grid_points[6]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(scattered, rows + make_invalid_rows(3))
    )
    result = clustering.k_means(
        grid.quantise_embeddings(df, 1, dimensions=3), 12, 2, 7, leading
    )
    members, centroids = brute_force_kmeans(rows, 12, 2, 7, 1)
    assert sorted(collect_tuples(result.members), key=repr) == members
    assert collect_tuples(result.clusters, "cluster", "centroid") == list(
        enumerate(centroids)
    )
    assert (0, 0) in collect_tuples(result.clusters, "size", "cluster_inertia")


def test_distances_overflowing_int64_are_compared_exactly_and_reported_as_null(spark):
    rows = list(
        enumerate([[2.0**58 * sign, n] for sign in (-1, 1) for n in (0, 3, 2.0**40)])
    )
    result = clustering.k_means(
        grid.quantise_embeddings(make_embeddings_df(spark, rows), 1), 2, 1
    )
    members, centroids = brute_force_kmeans(rows, 2, 1, 0, 1, object)
    assert collect_tuples(result.members) == [(*row[:2], None) for row in members]
    assert collect_tuples(result.clusters, "centroid", "inertia") == sorted(
        (c, None) for c in centroids
    )


def test_handles_fewer_rows_than_clusters_and_empty_input(spark):
    for rows in ([(1, [1.0]), (2, [5.0])], []):
        result = clustering.k_means(
            grid.quantise_embeddings(make_embeddings_df(spark, rows), 1), 40, 1
        )
        assert collect_tuples(result.members, "vec_id", "distance") == [
            (vec_id, 0) for vec_id, _ in rows
        ]
        assert collect_tuples(result.clusters, "size") == [(1,)] * len(rows)


def test_lower_bounds_hold_and_prune_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12)) @ rng.normal(size=(12, 64)) * 20
    vectors = (centres.repeat(20, axis=0) + rng.normal(size=(800, 64)) * 5).astype(
        np.int64
    )
    principal_axes = np.linalg.eigh(np.cov(vectors.T))[1][:, ::-1]
    rotation = clustering.Rotation(
        np.zeros(64, np.int64), principal_axes, clustering.SKETCH_DIMENSIONS
    )
    bounds = clustering.Centroids(vectors[::20], rotation).lower_bounds(
        rotation.sketch(vectors)
    )
    distances = ((vectors[::20, None] - vectors) ** 2).sum(axis=2)
    assert (bounds <= distances).all()
    assert (bounds <= distances.min(axis=0)).mean() < 0.05
