"""Query-aware LSH with collision counting over one vector shard (based on Huang et al., 2015).

Each random projection is a sorted array. A search centres a window on the query's projection in
each array, and vectors that fall in enough windows are scored exactly. The windows widen (virtual
rehashing) until the search radius covers the k-th nearest neighbour found.

An extra coordinate maps all vectors onto a sphere, which reduces maximum inner product search to
nearest-neighbour search.
"""

import math

import numpy as np

PROJECTIONS = 128

# Window half-width as a multiple of the radius, and the radius's maximum growth factor per step.
_HALF_WIDTH, _GROWTH = 1.4, 1.4
# Standard deviations by which a vector at the radius may fall below its expected collision count.
_TOLERANCE = 1.6
_DIAMETER = 2.0
# Number of equal-frequency buckets per projection, chosen so that a bucket index fits in one byte.
_CELLS = 255


class CollisionIndex:
    """Index of sorted random projections for finite, non-zero vectors of equal dimension."""

    def __init__(
        self, vectors: np.ndarray, n_projections: int = PROJECTIONS, seed: int = 0
    ):
        self._vectors = vectors
        scaled = _scale_to_unit_ball(vectors)
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        self._points = np.column_stack([scaled, extra_coord])
        self._directions = _directions(n_projections, self._points.shape[1], seed)
        self._first_radius = max(
            math.sqrt(2 * self._points.var(axis=0).sum()) / 3, 0.01
        )

        projected = self._directions @ self._points.T
        order = projected.argsort(axis=1)
        self._cells, self._buffer = np.empty((2, *order.shape), np.uint8)
        self._within = np.empty(order.shape, bool)
        np.put_along_axis(
            self._cells, order, np.arange(len(vectors)) * _CELLS // len(vectors), 1
        )
        # Offset the concatenated projections so that a window cannot overlap the next one.
        self._origins = np.arange(n_projections) * (
            4 * math.sqrt(self._points.shape[1]) + 8
        )
        last_in_bucket = order[
            :, (np.arange(1, _CELLS + 1) * len(vectors) - 1) // _CELLS
        ]
        upper_bounds = np.take_along_axis(projected, last_in_bucket, 1)
        self._borders = (upper_bounds + self._origins[:, None]).ravel()
        self._threshold = _compute_collision_threshold(
            n_projections, self._points.shape[1]
        )

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and exact inner products for at least ``k`` candidates, if available."""
        unit_query = _scale_to_unit_ball(query[None])[0]
        centres = self._directions[:, :-1] @ unit_query + self._origins
        is_verified = np.zeros(len(self._vectors), bool)
        scores = np.empty(len(self._vectors))
        radius = self._first_radius
        while True:
            collisions = self._collisions(centres, radius)
            # Always verify the rows with the most collisions, to estimate the required radius.
            top_rows = np.argsort(collisions, kind="stable")[-2 * k :]
            is_candidate = (collisions >= self._threshold) | (radius >= _DIAMETER)
            is_candidate[top_rows] = True
            new_rows = np.flatnonzero(is_candidate & ~is_verified)
            is_verified[new_rows] = True
            # Sum row by row so that identical vectors get identical scores in every shard.
            scores[new_rows] = (self._vectors[new_rows] * query).sum(axis=1)
            rows = np.flatnonzero(is_verified)
            required_radius = _DIAMETER
            if len(rows) >= k:
                kth_point = self._points[rows[np.argpartition(scores[rows], -k)[-k]]]
                required_radius = min(
                    math.sqrt(max(2 - 2 * kth_point[:-1] @ unit_query, 0)), _DIAMETER
                )
            if required_radius <= radius:
                return rows, scores[rows]
            radius = min(radius * _GROWTH, required_radius)

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Count the projections in which each vector falls within the query's window."""
        half_width = _HALF_WIDTH * radius
        bounds = np.searchsorted(
            self._borders, [centres - half_width, centres + half_width]
        )
        starts, ends = (bounds - np.arange(len(centres)) * _CELLS).astype(np.uint8)
        # Unsigned subtraction wraps around, so buckets below the window also fail the upper bound.
        np.subtract(self._cells, starts[:, None], out=self._buffer)
        np.less(self._buffer, (ends - starts)[:, None], out=self._within)
        return self._within.view(np.uint8).sum(
            axis=0, dtype=np.min_scalar_type(len(centres))
        )


def _compute_collision_threshold(n_projections: int, dim: int) -> int:
    """Return the collision count that a vector at the radius reaches with about 95% probability.

    The variance is binomial, minus the part that the distance determines for a full orthogonal set.
    """
    probability = math.erf(_HALF_WIDTH / math.sqrt(2))
    correction = (
        _HALF_WIDTH**2
        * math.exp(-(_HALF_WIDTH**2))
        / math.pi
        * min(n_projections / dim, 1)
    )
    stddev = math.sqrt(n_projections * (probability * (1 - probability) - correction))
    return math.floor(n_projections * probability - _TOLERANCE * stddev)


def _scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    return scaled / np.linalg.norm(scaled, axis=1).max()


def _directions(n_projections: int, dim: int, seed: int) -> np.ndarray:
    """Sample directions in orthogonal blocks, for lower collision variance than Gaussian ones."""
    rng = np.random.default_rng(seed)
    block_size = min(n_projections, dim)
    blocks = [
        np.linalg.qr(rng.standard_normal((dim, block_size))).Q.T
        for _ in range(-(-n_projections // block_size))
    ]
    return np.concatenate(blocks)[:n_projections] * math.sqrt(dim)
