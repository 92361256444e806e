"""Exact k-means on integer vectors, with distance computations pruned by PCA lower bounds.

Each vector is materialised once with a sketch: its leading principal coordinates and the norm of
the residual. Rotation preserves distances, and the distance between two residuals is at least the
difference of their norms, so the squared distance between two sketches is a lower bound on that
between their vectors. Exact integer distances are computed only for centroids whose bound does not
exceed the current best distance. Sketches therefore save work without affecting the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, concat, count, expr, lit, sha2

from runledger.llm.batches import Batches
from runledger.llm.grid import (
    as_lists,
    as_matrix,
    sum_exact,
    iter_mini_batches,
    widen_for_products,
)
from runledger.llm.whitening import compute_moments
from runledger.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

SKETCH_DIMENSIONS = 16
_MEMBERS_SCHEMA = "vec_id long, cluster int, distance long"
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<long>, size long, cluster_inertia long, inertia long"
)
_LONG_LIMIT = 1 << 63
# Bounds are reduced by this fraction of the squared norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9


class KMeansResult(NamedTuple):
    """``members`` has one row per vector and ``clusters`` one per centroid; see ``k_means``."""

    members: DataFrame
    clusters: DataFrame


@dataclass(frozen=True)
class Rotation:
    """Orthonormal ``axes`` around a ``centre``; sketches keep the first ``leading`` axes."""

    centre: np.ndarray
    axes: np.ndarray
    leading: int

    def sketch(self, vectors: np.ndarray) -> np.ndarray:
        """Return each row's leading coordinates, followed by the norm of its residual."""
        leading, residual = np.split(
            (vectors - self.centre) @ self.axes, [self.leading], axis=1
        )
        return np.column_stack([leading, np.linalg.norm(residual, axis=1)])


class Centroids:
    """Centroid vectors and their sketches."""

    def __init__(self, vectors: np.ndarray, rotation: Rotation) -> None:
        self.vectors = vectors
        self.sketches = rotation.sketch(vectors)

    def lower_bounds(self, sketches: np.ndarray) -> np.ndarray:
        """Return a lower bound on the squared distance for each (centroid, sketch) pair."""
        squared_norms = np.add.outer(
            (self.sketches**2).sum(axis=1), (sketches**2).sum(axis=1)
        )
        return (1 - _TOLERANCE) * squared_norms - 2 * self.sketches @ sketches.T

    def nearest(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid (lowest index on ties) and its squared distance."""
        vectors = as_matrix(batch["vector"])
        bounds = self.lower_bounds(as_matrix(batch["sketch"]))
        widened = widen_for_products(
            np.concatenate([vectors, self.vectors]), 4 * vectors.shape[1]
        )
        vectors, centroids = np.split(widened, [len(vectors)])
        assignments = bounds.argmin(axis=0)
        best_distances = _squared_distances(vectors, centroids[assignments])
        for cluster_id, centroid in enumerate(centroids):
            candidates = np.flatnonzero(
                (bounds[cluster_id] <= best_distances) & (assignments != cluster_id)
            )
            exact = _squared_distances(vectors[candidates], centroid)
            current = best_distances[candidates]
            is_better = (exact < current) | (exact == current) & (
                cluster_id < assignments[candidates]
            )
            (
                assignments[candidates[is_better]],
                best_distances[candidates[is_better]],
            ) = (cluster_id, exact[is_better])
        return assignments, best_distances

    def tally(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the count and vector sum of the rows nearest to each centroid, as a flat array."""
        summands = widen_for_products(
            np.insert(as_matrix(batch["vector"]), 0, 1, axis=1), len(batch)
        )
        totals = np.zeros((len(self.vectors), summands.shape[1]), summands.dtype)
        np.add.at(totals, self.nearest(batch)[0], summands)
        return totals.ravel()

    def assign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each row's id, nearest centroid and squared distance (null on long overflow)."""
        for batch in iter_mini_batches(batches):
            assignments, distances = self.nearest(batch)
            overflows = (distances >= _LONG_LIMIT).astype(bool)
            distances = pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )
            columns = [batch["vec_id"], assignments.astype(np.int32), distances]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])


def k_means(
    vectors_df: DataFrame,
    clusters: int,
    rounds: int,
    seed: int = 0,
    leading: int = SKETCH_DIMENSIONS,
) -> KMeansResult:
    """Cluster rows of ``vec_id`` and a ``vector`` of longs, as from ``grid.quantise_embeddings``.

    Centroids are initialised from the rows with the smallest SHA-256 of ``<seed>:<vec_id>``. Each
    round moves a centroid to the floored mean of its rows; empty clusters keep their centroid.
    Distance ties go to the lower cluster id. A round is one scan and shuffles only per-task totals.

    ``members`` holds each row's ``vec_id``, final ``cluster`` and squared ``distance``.
    ``clusters`` holds each ``centroid``, its ``size``, and the per-cluster and overall distance sums
    as ``cluster_inertia`` and ``inertia``. A distance or sum that overflows a long is null.

    Duplicate rows are counted separately. During initialisation, rows with the same id are ordered
    by vector and null ids sort last. With fewer rows than ``clusters`` there are fewer centroids.
    """
    if clusters < 1 or rounds < 0 or leading < 0:
        raise ValueError(
            "clusters must be positive, and rounds and leading not negative"
        )
    spark = vectors_df.sparkSession
    vectors_df = vectors_df.select("vec_id", "vector")
    id_hash = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_centroids = vectors_df.withColumn("draw", id_hash).orderBy(
        asc_nulls_last("draw"), "vector"
    )
    initial_centroids = np.array(
        [row.vector for row in initial_centroids.limit(clusters).collect()], np.int64
    )
    if not len(initial_centroids):
        return KMeansResult(
            *(
                spark.createDataFrame([], schema)
                for schema in (_MEMBERS_SCHEMA, _CLUSTERS_SCHEMA)
            )
        )

    moments = compute_moments(vectors_df)
    rotation = Rotation(moments.centre, moments.principal_axes()[1], leading)
    sketched_df = materialize(_with_sketches(vectors_df, rotation), "sketches")
    centroids = Centroids(initial_centroids, rotation)
    for _ in range(rounds):
        totals = sum_exact(sketched_df.drop("vec_id"), centroids.tally).reshape(
            len(initial_centroids), -1
        )
        sizes, sums = np.split(totals, [1], axis=1)
        updated_centroids = np.where(
            sizes > 0, sums // np.maximum(sizes, 1), centroids.vectors
        )
        centroids = Centroids(updated_centroids.astype(np.int64), rotation)
    members_df = materialize(
        sketched_df.mapInArrow(centroids.assign, _MEMBERS_SCHEMA), "members"
    )
    return KMeansResult(members_df, _summarise_clusters(members_df, centroids.vectors))


def _with_sketches(vectors_df: DataFrame, rotation: Rotation) -> DataFrame:
    def append_sketches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_mini_batches(batches):
            yield batch.append_column(
                "sketch", as_lists(rotation.sketch(as_matrix(batch["vector"])))
            )

    return vectors_df.mapInArrow(
        append_sketches, "vec_id long, vector array<long>, sketch array<double>"
    )


def _squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    diffs = vectors - others
    return np.einsum("ij,ij->i", diffs, diffs)


def _summarise_clusters(members_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    distance = expr(f"coalesce(CAST(distance AS DECIMAL(38, 0)), {_LONG_LIMIT})")
    totals = members_df.groupBy("cluster").agg(count("*"), F.sum(distance)).collect()
    sizes, inertias = [0] * len(centroids), [0] * len(centroids)
    for cluster_id, size, inertia in totals:
        sizes[cluster_id], inertias[cluster_id] = size, int(inertia)
    *inertias, total_inertia = (
        value if value < _LONG_LIMIT else None for value in (*inertias, sum(inertias))
    )
    columns = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": as_lists(centroids),
        "size": sizes,
        "cluster_inertia": pa.array(inertias, pa.int64()),
        "inertia": pa.array([total_inertia] * len(centroids), pa.int64()),
    }
    return members_df.sparkSession.createDataFrame(pa.table(columns))
