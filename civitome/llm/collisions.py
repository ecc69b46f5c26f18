"""Nearest-neighbour search over one block of vectors using query-aware LSH (Huang et al., VLDB 2015).

Each random projection stores the vectors in a sorted array. For a given search radius, a vector collides
with the query if it falls in a window around the query's projection. Increasing the radius widens the
windows without rebuilding the index (virtual rehashing). Only vectors with enough collisions are scored.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

# Measured in standard deviations of the projection of a vector at the search radius.
_HALF_WINDOW = 1.2
_INITIAL_RADIUS = 0.5
_LEAST_GROWTH, _MOST_GROWTH = 1.2, 1.5
_DIAMETER = 2.0
_ROUNDING_TOLERANCE = 1e-9
# Windows are expanded to page boundaries, so a vector's position in each array fits in one byte.
_PAGES = 255


@dataclass(frozen=True)
class LshConfig:
    """LSH settings: the number of projections and the collision threshold for candidates.

    The threshold is ``margin`` binomial standard deviations below the expected collision count of a
    vector at the search radius. A larger margin improves recall but scores more vectors.
    """

    projections: int = 128
    margin: float = 1.0
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count for a vector to be scored."""
        probability = math.erf(_HALF_WINDOW / math.sqrt(2))
        expected = self.projections * probability
        return max(
            1,
            math.floor(
                expected - self.margin * math.sqrt(expected * (1 - probability))
            ),
        )

    def directions(self, n_dims: int) -> np.ndarray:
        """Generate one projection direction per row, scaled so that a unit vector projects with variance 1.

        Directions are generated in orthogonal sets, which gives lower variance in the collision counts
        than independent directions.
        """
        rng = np.random.default_rng(self.seed)
        basis_size = min(n_dims, self.projections)
        bases = [
            np.linalg.qr(rng.normal(size=(n_dims, basis_size))).Q
            for _ in range(0, self.projections, basis_size)
        ]
        return np.hstack(bases).T[: self.projections] * math.sqrt(n_dims)


class CollisionIndex:
    """An LSH index for maximum inner product search over finite, non-zero vectors.

    An extra coordinate maps the vectors onto the unit sphere, where a larger inner product with a query
    means a smaller distance to it (Neyshabur and Srebro, ICML 2015). ``n_verified`` counts the candidates
    that passed the threshold across all searches, as a measure of selectivity.
    """

    def __init__(self, vectors: np.ndarray, hashing: LshConfig):
        self.n_verified = 0
        self._threshold = hashing.threshold
        self._count_type = np.min_scalar_type(hashing.projections)
        scaled = _scale_by_max_norm(vectors)
        self._points = np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )
        self._directions = hashing.directions(self._points.shape[1])

        projected = self._directions @ self._points.T
        order = projected.argsort(axis=1)
        page_size = -(-len(vectors) // _PAGES)
        self._pages, self._scratch = np.empty((2, *order.shape), np.uint8)
        np.put_along_axis(
            self._pages, order, np.arange(len(vectors)) // page_size, axis=1
        )
        # Offset the sorted arrays into disjoint ranges and concatenate them, so one binary search covers all.
        self._reach = _DIAMETER * math.sqrt(self._points.shape[1]) + 1
        self._floors = 2 * self._reach * np.arange(hashing.projections)
        sorted_projections = (
            np.take_along_axis(projected, order, axis=1) + self._floors[:, None]
        )
        page_starts = np.arange(0, len(vectors), page_size)
        self._page_lows = sorted_projections[:, page_starts].ravel()
        self._page_highs = np.maximum.reduceat(
            sorted_projections, page_starts, axis=1
        ).ravel()
        self._first_pages = len(page_starts) * np.arange(hashing.projections)

    def search(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the ``k`` nearest verified vectors and any possible ties, in ascending order.

        The radius grows until it contains ``k`` vectors that meet the collision threshold.
        """
        if len(self._points) <= k:
            return np.arange(len(self._points))
        query_point = np.append(_scale_by_max_norm(query[None]), 0)
        centres = self._directions @ query_point + self._floors
        radius = _INITIAL_RADIUS
        while True:
            collisions = self._collisions(centres, radius)
            candidates = np.flatnonzero(collisions >= self._threshold)
            if len(candidates) < k:
                # Widen the windows enough that the k-th highest count is expected to reach the threshold.
                kth_count = max(
                    int(np.sort(collisions, kind="stable")[-k]), self._threshold / 4
                )
                radius *= max(
                    self._window_for(self._threshold) / self._window_for(kth_count),
                    _LEAST_GROWTH,
                )
                continue
            similarities = self._points.take(candidates, axis=0) @ query_point
            kth_similarity = np.partition(similarities, -k)[-k]
            kth_distance = math.sqrt(max(2 - 2 * kth_similarity, 0))
            if kth_distance <= radius:
                self.n_verified += len(candidates)
                return candidates[similarities >= kth_similarity - _ROUNDING_TOLERANCE]
            radius = min(kth_distance + _ROUNDING_TOLERANCE, radius * _MOST_GROWTH)

    def _window_for(self, collisions: float) -> float:
        """Return the window half-width, in standard deviations, that gives this expected collision count."""
        return NormalDist().inv_cdf((1 + collisions / (len(self._pages) + 1)) / 2)

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        half_window = min(_HALF_WINDOW * radius, self._reach)
        start_page = (
            self._page_highs.searchsorted(centres - half_window, "left")
            - self._first_pages
        )
        end_page = (
            self._page_lows.searchsorted(centres + half_window, "right")
            - self._first_pages
        )
        # Page numbers are unsigned, so pages before the window wrap around and fail the upper bound check.
        np.subtract(
            self._pages, start_page.astype(np.uint8)[:, None], out=self._scratch
        )
        np.less(
            self._scratch,
            (end_page - start_page).astype(np.uint8)[:, None],
            out=self._scratch.view(bool),
        )
        return self._scratch.sum(axis=0, dtype=self._count_type)


def _scale_by_max_norm(vectors: np.ndarray) -> np.ndarray:
    """Scale all vectors by the same factor so that the largest L2 norm is 1."""
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=1).max()
