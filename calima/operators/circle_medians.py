"""Exact fixed-radius medians around many nearby points, computed within one task's spatial partition."""

from collections.abc import Iterator

import numpy as np

from calima.functions.geo import MARGIN_KM
from calima.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Outliers = tuple[np.ndarray, np.ndarray, np.ndarray]

_CENTRE_BATCH_SIZE = 32


class RadiusMedians:
    """Fixed-radius medians of weighted ``values`` at ``points``. NaN coordinates mark a point inside every circle."""

    def __init__(
        self,
        points: np.ndarray,
        values: np.ndarray,
        weights: np.ndarray,
        radius: float,
        factor: float,
        min_others: int,
    ):
        self.points = points
        self.values = values
        self.weights = weights
        self.radius = radius
        self.factor = factor
        self.min_others = min_others
        self.distinct, self.level = np.unique(values, return_inverse=True)

    def outliers(self, centres: np.ndarray) -> Outliers:
        """Return the ``centres`` whose value exceeds ``factor`` times the median of their neighbours in the radius.

        Also returns the total weight and the median of those neighbours.
        """
        by_value = np.argsort(self.level)
        by_value = by_value[self.weights[by_value] > 0]
        always_inside = np.isnan(self.points[by_value, 0])
        batches = self._descend(
            centres, self._histogram(by_value[always_inside]), by_value[~always_inside]
        )
        empty_result = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        return tuple(map(np.concatenate, zip(empty_result, *batches, strict=True)))

    def _descend(
        self, centres: np.ndarray, shared_hist: np.ndarray, candidates: np.ndarray
    ) -> Iterator[Outliers]:
        """Move the ``candidates`` inside every circle into ``shared_hist``, then recursively bisect the centres."""
        if not len(centres):
            return
        centroid = self.points[centres].mean(axis=0)
        spread = (
            np.linalg.norm(self.points[centres] - centroid, axis=1).max() + MARGIN_KM
        )
        offsets = self.points[candidates] - centroid
        distance = np.sqrt(np.einsum("ij,ij->i", offsets, offsets))
        inside = distance <= self.radius - spread
        shared_hist = shared_hist + self._histogram(candidates[inside])
        candidates = candidates[~inside & (distance <= self.radius + spread)]

        # Lower bound on every median: the value at rank (shared weight // 2) when all candidates are included.
        min_level = np.searchsorted(
            (shared_hist + self._histogram(candidates)).cumsum(), shared_hist.sum() // 2
        )
        centres = centres[self.values[centres] > self.factor * self.distinct[min_level]]
        if len(centres) > _CENTRE_BATCH_SIZE:
            split_axis = np.ptp(self.points[centres], axis=0).argmax()
            for half in np.array_split(
                centres[np.argsort(self.points[centres, split_axis])], 2
            ):
                yield from self._descend(half, shared_hist, candidates)
        elif len(centres):
            yield self._settle(centres, shared_hist, candidates, centroid)

    def _settle(
        self,
        centres: np.ndarray,
        shared_hist: np.ndarray,
        candidates: np.ndarray,
        centroid: np.ndarray,
    ) -> Outliers:
        centre_offsets = self.points[centres] - centroid
        candidate_offsets = self.points[candidates] - centroid
        slack = 2 * centre_offsets @ candidate_offsets.T
        slack -= (
            np.einsum("ij,ij->i", candidate_offsets, candidate_offsets) - self.radius**2
        )
        weights_in_radius = (
            slack >= np.einsum("ij,ij->i", centre_offsets, centre_offsets)[:, None]
        ) * self.weights[candidates]
        levels, starts = np.unique(self.level[candidates], return_index=True)
        histograms = np.tile(shared_hist, (len(centres), 1))
        histograms[:, levels] += np.add.reduceat(weights_in_radius, starts, axis=1)
        histograms[np.arange(len(centres)), self.level[centres]] -= 1
        cumulative = histograms.cumsum(axis=1)
        neighbour_weight = cumulative[:, -1:]
        lower, upper = (
            self.distinct[(cumulative > rank).argmax(axis=1)]
            for rank in ((neighbour_weight - 1) // 2, neighbour_weight // 2)
        )
        median = (lower + upper) / 2
        is_outlier = (neighbour_weight[:, 0] >= max(self.min_others, 1)) & (
            self.values[centres] > self.factor * median
        )
        return centres[is_outlier], neighbour_weight[is_outlier, 0], median[is_outlier]

    def _histogram(self, indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.level[indices], self.weights[indices], len(self.distinct)
        ).astype(np.int64)
