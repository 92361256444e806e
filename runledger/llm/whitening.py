"""PCA whitening of embeddings, using a covariance matrix that is exact until the final division.

Only sums of squares are aggregated: for each centred dimension and for each pairwise sum of
dimensions. The polarisation identity, Cov(a, b) = (Var(a + b) - Var(a) - Var(b)) / 2, then gives
the cross-covariances. Integer arithmetic avoids catastrophic cancellation in that subtraction.

The functions expect a ``vector`` column of equal-length arrays of longs, as produced by
``grid.quantise_embeddings``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.batches import Batches
from runledger.llm.grid import (
    WIDE_DECIMAL,
    as_lists,
    as_matrix,
    sum_exact,
    iter_mini_batches,
    widen_for_products,
)
from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Variances below this fraction of the largest are within the rounding error of the eigenvalues.
_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Moments:
    """The mean, stored as ``centre + excess / count``, and covariance of ``count`` vectors."""

    count: int
    centre: np.ndarray
    excess: np.ndarray
    covariance: np.ndarray

    def principal_axes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the eigenvalues in descending order and the unit eigenvectors as columns.

        Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
        """
        variances, axes = np.linalg.eigh(self.covariance)
        signs = np.where(
            axes.max(axis=0, initial=0) >= -axes.min(axis=0, initial=0), 1, -1
        )
        return variances[::-1], (axes * signs)[:, ::-1]


@dataclass(frozen=True)
class WhiteningModel:
    """A ``projection`` onto unit-variance components, with their ``explained`` variance ratios."""

    moments: Moments
    projection: np.ndarray
    explained: np.ndarray

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        moments = self.moments
        return (
            vectors - moments.centre - moments.excess / moments.count
        ) @ self.projection


def compute_moments(vectors: DataFrame) -> Moments:
    """Compute the mean and population covariance of all rows in two passes.

    Rows are centred on the floor of the mean to keep their squares small, and the totals are then
    corrected for the fractional part. Empty input gives moments with no dimensions.
    """
    vectors = vectors.select("vector")

    def count_and_sum(batch: pa.RecordBatch) -> np.ndarray:
        return np.append(
            len(batch),
            widen_for_products(as_matrix(batch["vector"]), len(batch)).sum(axis=0),
        )

    totals = sum_exact(vectors, count_and_sum)
    if not len(totals):
        return Moments(0, *np.zeros((2, 0), np.int64), np.zeros((0, 0)))
    count = totals[0]
    centre = (totals[1:] // totals[0]).astype(int)
    remainder = totals[1:] % totals[0]

    def sum_squares(batch: pa.RecordBatch) -> np.ndarray:
        columns = widen_for_products(
            (as_matrix(batch["vector"]) - centre).T.copy(), 4 * len(batch)
        )
        pair_squares = (
            _squared_norms(column + columns[i + 1 :])
            for i, column in enumerate(columns)
        )
        return np.concatenate([_squared_norms(columns), *pair_squares])

    left, right = np.triu_indices(len(centre), 1)
    centred_sums = np.concatenate([remainder, remainder[left] + remainder[right]])
    # Variances are scaled by count**2, which makes them integers.
    dim_vars, pair_vars = np.split(
        count * sum_exact(vectors, sum_squares) - centred_sums**2, [len(centre)]
    )
    scaled_cov = np.diag(2 * dim_vars)
    scaled_cov[left, right] = scaled_cov[right, left] = (
        pair_vars - dim_vars[left] - dim_vars[right]
    )
    return Moments(
        count,
        centre,
        remainder.astype(int),
        (scaled_cov / (2 * count**2)).astype(float),
    )


def fit(vectors: DataFrame, components: int) -> WhiteningModel:
    """Fit a whitening model on equally weighted rows. Deduplicate first to count duplicates once.

    Zero-variance directions cannot be whitened, so the model may have fewer than ``components``
    components, and none if all vectors are equal. Tied eigenvalues follow LAPACK's ordering.
    """
    if components < 1:
        raise ValueError("components must be positive")
    moments = compute_moments(vectors)
    variances, axes = moments.principal_axes()
    selected_idx = np.flatnonzero(
        variances > _VARIANCE_TOLERANCE * variances.max(initial=0)
    )[:components]
    explained_ratios = variances[selected_idx] / np.trace(moments.covariance)
    return WhiteningModel(
        moments,
        axes[:, selected_idx] / np.sqrt(variances[selected_idx]),
        explained_ratios,
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the ``whitened`` components and the exact ``deviation`` for each row.

    The deviation is the squared distance from the fitted mean times the square of the fitted
    count, or null if it exceeds 38 digits. Rows are transformed independently, so ids may be null
    or duplicated.
    """
    count = model.moments.count
    centre = model.moments.centre
    remainder = model.moments.excess

    def project(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in iter_mini_batches(batches):
            matrix = as_matrix(batch["vector"])
            scaled = count * widen_for_products(matrix - centre, 2 * count) - remainder
            squared_norms = _squared_norms(
                widen_for_products(scaled, len(centre))
            ).tolist()
            deviation = pa.array(
                [value if value < 10**38 else None for value in squared_norms],
                WIDE_DECIMAL,
            )
            columns = [batch["vec_id"], as_lists(model(matrix)), deviation]
            yield pa.record_batch(columns, ["vec_id", "whitened", "deviation"])

    schema = "vec_id long, whitened array<double>, deviation decimal(38, 0)"
    return vectors.select("vec_id", "vector").mapInArrow(project, schema)


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    On the training rows this validates the fit, and on new rows it measures drift. Returns 0 if
    there are no rows or no components.
    """

    def compute_gram_matrix(batches: Batches) -> Iterator[pa.RecordBatch]:
        whitened = (
            np.insert(model(as_matrix(batch["vector"])), 0, 1, axis=1)
            for batch in iter_mini_batches(batches)
        )
        totals = np.ravel(sum(matrix.T @ matrix for matrix in whitened)).astype(float)
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})

    partial_sums_df = vectors.select("vector").mapInArrow(
        compute_gram_matrix, "place long, total double"
    )
    totals = [
        total
        for _, total in sorted(
            partial_sums_df.groupBy("place").agg(F.sum("total")).collect()
        )
    ]
    if len(totals) < 2:
        return 0.0
    means = np.reshape(totals, (len(model.explained) + 1, -1)) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)
