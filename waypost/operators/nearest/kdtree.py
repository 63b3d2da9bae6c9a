"""Vectorised k-d tree for batched point queries: the executor-side part of the nearest-site join."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from waypost.runtime.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_LEAF_SIZE = 16
_POINTS_PER_BATCH = 4096
_NULL_TIME_SENTINEL = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Search:
    """Nearest-neighbour search parameters. Distance is Euclidean over the DOUBLE columns ``axes``.

    A point matches its ``count`` nearest sites and every site at most ``slack`` farther than the last of them,
    so ties always match. A ``stretch`` above 1 allows approximate matches, up to that factor times the exact distance.
    If ``moment`` names a column of the points, a site must satisfy ``valid_from <= moment < valid_to``.
    """

    axes: tuple[str, ...] = ("latitude", "longitude")
    count: int = 1
    slack: float = 0.0
    stretch: float = 1.0
    moment: str | None = None

    @property
    def point_columns(self) -> list[str]:
        return [*self.axes, self.moment] if self.moment else [*self.axes]

    @property
    def site_columns(self) -> list[str]:
        return [*self.axes, "valid_from", "valid_to"] if self.moment else [*self.axes]


def to_numpy_arrays(columns: Iterable[pa.Array | pa.ChunkedArray]) -> list[np.ndarray]:
    """Convert Arrow columns to NumPy arrays, with timestamps as integers. Nulls become values that match no site."""
    return [
        np.asarray(
            column.cast(pa.int64()).fill_null(_NULL_TIME_SENTINEL)
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in columns
    ]


class KdTree:
    """A balanced k-d tree in heap layout: node ``i`` has the children ``2i`` and ``2i + 1``.

    ``sites`` and ``points`` are lists of arrays, in the order of the search's columns.
    """

    def __init__(
        self, sites: list[np.ndarray], search: Search, leaf_size: int = _LEAF_SIZE
    ):
        self.search = search
        self.n_axes = len(search.axes)
        n_sites = len(sites[0])
        self.depth = ((n_sites - 1) // max(leaf_size, 2 * search.count)).bit_length()
        self.n_leaves = 1 << self.depth
        self.split_column = np.zeros(self.n_leaves, np.intp)
        self.split_value = np.zeros(self.n_leaves)
        order = self._split(np.array(sites, float))

        # Pad all leaves to the same number of slots. Padding repeats the leaf's last site, at infinite distance.
        offsets = (np.arange(self.n_leaves + 1) * n_sites) >> self.depth
        slots = offsets[:-1, None] + np.arange(
            max(np.diff(offsets).max(), search.count)
        )
        self.leaf_sites = order[np.minimum(slots, offsets[1:, None] - 1)]
        self.leaf_columns = [column[self.leaf_sites] for column in sites]
        self.fit_boxes(
            [c.min(axis=1) for c in self.leaf_columns],
            [c.max(axis=1) for c in self.leaf_columns],
        )
        self.leaf_columns[0][slots >= offsets[1:, None]] = np.inf

    def _split(self, sites: np.ndarray) -> np.ndarray:
        """Split each node at the median of its widest axis, or by time if its validity intervals are mostly short.

        Processes all nodes of a level at once, and returns the site indices in leaf order.
        """
        n_sites = sites.shape[1]
        ranks = sites.argsort(axis=1).argsort(axis=1)
        # Measure validity intervals in timestamp ranks so that open-ended intervals do not dominate.
        validity_ranks = np.unique(sites[self.n_axes :], return_inverse=True)[
            1
        ].reshape(-1, n_sites)
        order = np.arange(n_sites)
        for level in range(self.depth):
            offsets = (np.arange((2 << level) + 1) * n_sites) >> (level + 1)
            starts = offsets[:-1:2]
            midpoints = offsets[1::2]
            sizes = np.diff(offsets[::2])
            coords = sites[: self.n_axes, order]
            extents = np.maximum.reduceat(coords, starts, axis=1) - np.minimum.reduceat(
                coords, starts, axis=1
            )
            column = extents.argmax(axis=0)
            if self.search.moment:
                from_rank, to_rank = validity_ranks[:, order]
                span = np.maximum.reduceat(to_rank, starts) - np.minimum.reduceat(
                    from_rank, starts
                )
                column[
                    4 * np.add.reduceat(to_rank - from_rank, starts) < span * sizes
                ] = self.n_axes
            node = np.repeat(np.arange(1 << level), sizes)
            order = order[np.argsort(node * n_sites + ranks[column[node], order])]
            self.split_column[1 << level : 2 << level] = column
            self.split_value[1 << level : 2 << level] = sites[column, order[midpoints]]
        return order

    def fit_boxes(self, lows: list[np.ndarray], highs: list[np.ndarray]) -> None:
        """Set each leaf's bounds per site column, and derive the bounding boxes of the internal nodes."""
        self.lows = [self._heap_of(leaf_bounds, np.minimum) for leaf_bounds in lows]
        self.highs = [self._heap_of(leaf_bounds, np.maximum) for leaf_bounds in highs]

    @staticmethod
    def _heap_of(leaf_values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Build a heap-layout array in which each node combines its two children's values. Index 0 is unused."""
        levels = [leaf_values]
        while len(levels[0]) > 1:
            levels.insert(0, combine(levels[0][::2], levels[0][1::2]))
        return np.concatenate([levels[0], *levels])

    def leaf_of(self, points: list[np.ndarray]) -> np.ndarray:
        """Return the index of the leaf whose region contains each point."""
        values = np.array(points, float)
        point_idx = np.arange(values.shape[1])
        node = np.ones_like(point_idx)
        for _ in range(self.depth):
            node = 2 * node + (
                values[self.split_column[node], point_idx] >= self.split_value[node]
            )
        return node - self.n_leaves

    def leaves_within(
        self, points: list[np.ndarray], radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, leaf) pairs where the leaf may contain a match within the point's ``radius``."""
        radius = radius.copy()
        point_idx = np.arange(len(radius))
        node = np.ones_like(point_idx)
        for level in range(self.depth + 1):
            if level:
                point_idx = np.repeat(point_idx, 2)
                node = np.repeat(2 * node, 2)
                node[1::2] += 1
            sq_distance = 0.0
            for axis in range(self.n_axes):
                value = points[axis][point_idx]
                sq_distance = (
                    sq_distance
                    + (
                        value
                        - np.clip(value, self.lows[axis][node], self.highs[axis][node])
                    )
                    ** 2
                )
            in_range = np.sqrt(sq_distance) <= radius[point_idx] + self.search.slack
            if self.search.moment:
                timestamps = points[-1][point_idx]
                in_range &= (self.lows[-2][node] <= timestamps) & (
                    timestamps < self.highs[-1][node]
                )
            point_idx = point_idx[in_range]
            node = node[in_range]
            # Many candidate nodes indicate a loose radius, so probe one leaf under each node to tighten it.
            needs_probe = np.bincount(point_idx)[point_idx] > 4
            probe_distances = self._distances(
                points,
                point_idx[needs_probe],
                (node[needs_probe] << (self.depth - level)) - self.n_leaves,
            )
            np.minimum.at(
                radius, point_idx[needs_probe], self._last_wanted(probe_distances)
            )
        return point_idx, node - self.n_leaves

    def _distances(
        self, points: list[np.ndarray], point_idx: np.ndarray, leaves: np.ndarray
    ) -> np.ndarray:
        """Return one row of slot distances per (point, leaf) pair; padding and ineligible sites get infinity."""
        sq_distances = 0.0
        for axis in range(self.n_axes):
            sq_distances = (
                sq_distances
                + (points[axis][point_idx, None] - self.leaf_columns[axis][leaves]) ** 2
            )
        if self.search.moment:
            timestamps = points[-1][point_idx, None]
            sq_distances[
                (timestamps < self.leaf_columns[-2][leaves])
                | (timestamps >= self.leaf_columns[-1][leaves])
            ] = np.inf
        return np.sqrt(sq_distances)

    def _last_wanted(self, distances: np.ndarray) -> np.ndarray:
        """Return the ``count``-th smallest value in each row of ``_distances``, an upper bound on the search radius."""
        if self.search.count == 1:
            return distances.min(axis=1)
        return np.sort(distances, axis=1)[:, self.search.count - 1]

    def home_radius(self, points: list[np.ndarray]) -> np.ndarray:
        """Return an upper bound on each point's search radius, using only the point's own leaf."""
        return self._last_wanted(
            self._distances(points, np.arange(len(points[0])), self.leaf_of(points))
        )

    def nearest(
        self, points: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all matches as (point, site, distance) arrays, ordered by point and then by distance."""
        batch_results = []
        for start in range(0, max(len(points[0]), 1), _POINTS_PER_BATCH):
            point_idx, site_idx, distances = self._nearest(
                [column[start : start + _POINTS_PER_BATCH] for column in points]
            )
            batch_results.append((point_idx + start, site_idx, distances))
        return tuple(np.concatenate(arrays) for arrays in zip(*batch_results))

    def _nearest(
        self, points: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute an initial radius from each point's own leaf, then scan the other leaves within that radius."""
        all_idx = np.arange(len(points[0]))
        own_leaf = self.leaf_of(points)
        own_distances = self._distances(points, all_idx, own_leaf)
        radius = self._last_wanted(own_distances)

        point_idx, leaves = self.leaves_within(points, radius / self.search.stretch)
        is_other_leaf = leaves != own_leaf[point_idx]
        point_idx = point_idx[is_other_leaf]
        leaves = leaves[is_other_leaf]
        other_distances = self._distances(points, point_idx, leaves)
        np.minimum.at(radius, point_idx, self._last_wanted(other_distances))

        point_idx = np.r_[all_idx, point_idx]
        leaves = np.r_[own_leaf, leaves]
        distances = np.r_[own_distances, other_distances]
        pair, slot = np.nonzero(
            (distances <= radius[point_idx, None] + self.search.slack)
            & (distances < np.inf)
        )
        point_idx = point_idx[pair]
        site_idx = self.leaf_sites[leaves[pair], slot]
        distances = distances[pair, slot]
        order = np.lexsort((distances, point_idx))
        point_idx = point_idx[order]
        site_idx = site_idx[order]
        distances = distances[order]
        is_match = (
            distances
            <= self.radius_of(point_idx, distances, len(all_idx))[point_idx]
            + self.search.slack
        )
        return point_idx[is_match], site_idx[is_match], distances[is_match]

    def radius_of(
        self, point_idx: np.ndarray, distances: np.ndarray, n_points: int
    ) -> np.ndarray:
        """Return each point's distance to its ``count``-th nearest match, or infinity if it has fewer matches."""
        is_kth = (
            np.arange(len(point_idx)) - np.searchsorted(point_idx, point_idx)
            == self.search.count - 1
        )
        radius = np.full(n_points, np.inf)
        radius[point_idx[is_kth]] = distances[is_kth]
        return radius


def group_values_by_point(
    point_idx: np.ndarray, values: pa.Array, n_points: int
) -> pa.ListArray:
    """Group ``values``, which must be sorted by ``point_idx``, into one list per point."""
    return pa.ListArray.from_arrays(
        np.searchsorted(point_idx, np.arange(n_points + 1)).astype(np.int32), values
    )
