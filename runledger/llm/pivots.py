"""Fit the pivots and search parameters of a permutation index to a sample of unit vectors.

Pivots are initially spaced at twice the threshold angle, so a group of near-duplicates maps to one
pivot instead of being split across several by noise. If a pivot is still overloaded, e.g. because
the vectors share a common direction, its posting list is split by adding sub-pivots at
progressively narrower spacing. A finer index has lower recall, so each one is evaluated on the
sample and the finest that meets the recall target is selected.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from runledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

MINI_BATCH_ROWS = 256
NO_CORE = -1
# A balanced index has two sampled vectors per pivot; a pivot with more than this is overloaded.
_CROWD = 6
_SPACINGS = 4
# Numbers of extra posting lists per vector to try. Each extra list adds three signature pivots.
_EXTRA_LIST_COUNTS = 0, 4, 8, 16, 24
_NUM_PROBES = 1024


class SearchParams(NamedTuple):
    """Search parameters of the index, each a count of a vector's nearest pivots.

    Attributes:
        posted_to: Number of posting lists the vector is added to.
        described_by: Number of pivots in the vector's signature.
        min_shared: Minimum number of signature pivots a candidate pair must share.
    """

    posted_to: int
    described_by: int
    min_shared: int


class Pivots:
    """Unit pivot vectors, mean-centred for ranking to remove any common direction."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.centre = vectors.sum(axis=0) / max(len(vectors), 1)
        self._directions = _l2_normalise(vectors - self.centre)

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each vector's ``k`` nearest pivots, nearest first."""
        k = min(k, len(self.vectors))
        indices = np.empty((len(vectors), k), np.int32)
        for start in range(0, len(vectors), MINI_BATCH_ROWS):
            distances = (
                self.centre - vectors[start : start + MINI_BATCH_ROWS]
            ) @ self._directions.T
            top_k = np.argpartition(distances, k - 1)[:, :k]
            order = np.argsort(np.take_along_axis(distances, top_k, 1))
            indices[start : start + MINI_BATCH_ROWS] = np.take_along_axis(
                top_k, order, 1
            )
        return indices

    def cores(
        self, vectors: np.ndarray, nearest_pivot: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return each vector's nearest pivot if within half the threshold angle, else ``NO_CORE``."""
        # The margin is much larger than float32 rounding error.
        core_cosine = math.sqrt((1 + threshold) / 2) + 1e-4
        return np.where(
            (vectors * self.vectors[nearest_pivot]).sum(axis=1) >= core_cosine,
            nearest_pivot,
            NO_CORE,
        )


def fit_pivots(
    sample: np.ndarray,
    max_pivots: int,
    threshold: float,
    min_params: SearchParams,
    target_recall: float,
) -> tuple[Pivots, SearchParams]:
    """Return up to ``max_pivots`` pivots and the smallest search parameters that meet the recall.

    Pivots are seeded from the first ``max_pivots`` sample vectors and evaluated on the last ones.
    If no index reaches ``target_recall``, the pivots are halved until one does; a single pivot has
    perfect recall.
    """
    candidates = list(_iter_pivot_refinements(sample, max_pivots, threshold))
    probes = sample[-min(len(sample) // 2, _NUM_PROBES) :]
    neighbours = _perturb_to_cosine(probes, threshold)
    while True:
        pivots = candidates.pop()
        if len(pivots.vectors) <= min_params.posted_to:
            return pivots, min_params
        for extra in _EXTRA_LIST_COUNTS:
            params = SearchParams(
                min_params.posted_to + extra,
                min_params.described_by + 3 * extra,
                min_params.min_shared,
            )
            if _estimate_recall(pivots, params, probes, neighbours) >= target_recall:
                return pivots, params
        candidates = candidates or [Pivots(pivots.vectors[::2])]


def _iter_pivot_refinements(
    sample: np.ndarray, max_pivots: int, threshold: float
) -> Iterator[Pivots]:
    """Yield progressively finer pivot sets.

    Seeds are well-separated sample vectors. Each pivot is the normalised mean of its seed's
    near-duplicates in the sample.
    """
    seeds = np.zeros((max_pivots, sample.shape[1]), np.float32)
    num_seeds = 0
    is_eligible = np.ones(len(sample), bool)
    for max_cosine in np.linspace(2 * threshold**2 - 1, threshold, _SPACINGS):
        for candidate in sample[:max_pivots][is_eligible[:max_pivots]]:
            if (
                num_seeds < max_pivots
                and (seeds[:num_seeds] @ candidate < max_cosine).all()
            ):
                seeds[num_seeds], num_seeds = candidate, num_seeds + 1
        seed_batches = np.split(
            seeds[:num_seeds], range(MINI_BATCH_ROWS, num_seeds, MINI_BATCH_ROWS)
        )
        sums = [
            batch + (batch @ sample.T >= threshold).astype(np.float32) @ sample
            for batch in seed_batches
        ]
        yield (pivots := Pivots(_l2_normalise(np.concatenate(sums))))
        if not num_seeds:
            return
        nearest_pivot = pivots.nearest(sample, 1)[:, 0]
        is_outside_core = pivots.cores(sample, nearest_pivot, threshold) == NO_CORE
        is_eligible = (
            is_outside_core
            & (np.bincount(nearest_pivot, is_outside_core) > _CROWD)[nearest_pivot]
        )
        if not is_eligible.any():
            return


def _perturb_to_cosine(vectors: np.ndarray, cosine: float) -> np.ndarray:
    """Return a synthetic neighbour of each vector at the given cosine similarity.

    The perturbation direction is derived from the difference between two other vectors.
    """
    offsets = np.roll(vectors, 1, axis=0) - np.roll(vectors, 2, axis=0)
    offsets = _l2_normalise(
        offsets - (offsets * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return _l2_normalise(cosine * vectors + math.sqrt(1 - cosine**2) * offsets)


def _estimate_recall(
    pivots: Pivots, params: SearchParams, left: np.ndarray, right: np.ndarray
) -> float:
    left_pivots, right_pivots = (
        pivots.nearest(side, params.described_by) for side in (left, right)
    )
    matches = left_pivots[:, :, None] == right_pivots[:, None, :]
    shares_posting_list = matches[:, : params.posted_to, : params.posted_to].any(
        axis=(1, 2)
    )
    return np.mean(
        shares_posting_list
        & (matches.sum(axis=(1, 2)) >= min(params.min_shared, left_pivots.shape[1]))
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.float32(1e-12)
    )
