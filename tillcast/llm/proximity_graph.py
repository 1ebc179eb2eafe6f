"""A flat proximity graph over the unit vectors of one shard, and the clustering used to assign vectors to shards.

The pruning rule and the search follow Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search
on a Single Node" (2019).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tillcast.llm.vectors import paired_inner_products

_KMEANS_ITERATIONS = 10
_ROW_BATCH_SIZE = 128

# Greater than the squared distance between any two unit vectors.
_SENTINEL_DISTANCE = np.float32(5)


@dataclass(frozen=True)
class Clusters:
    """A product quantizer with ``k`` k-means centers for each half of the dimensions, giving ``k * k`` centroids."""

    halves: tuple[np.ndarray, ...]

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> Clusters:
        """Fit about ``num_clusters`` clusters on a ``sample`` of unit vectors, which must be in random order."""
        centers_per_half = math.ceil(math.sqrt(num_clusters))
        return cls(
            tuple(
                _k_means(subvectors, centers_per_half)
                for subvectors in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def count(self) -> int:
        return math.prod(len(centers) for centers in self.halves)

    @property
    def width(self) -> int:
        return sum(centers.shape[1] for centers in self.halves)

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return each point's ``k`` nearest cluster ids. Only the ``k`` nearest centers per half need to be combined."""
        distances, center_ids = [], []
        for subvectors, centers in zip(
            np.array_split(points[:, : self.width], 2, axis=1), self.halves, strict=True
        ):
            center_distances = _relative_distances(subvectors, centers)
            center_ids.append(
                np.argsort(center_distances, axis=1, kind="stable")[:, :k]
            )
            distances.append(
                np.take_along_axis(center_distances, center_ids[-1], axis=1)
            )
        total_distances = (distances[0][:, :, None] + distances[1][:, None, :]).reshape(
            len(points), -1
        )
        cluster_ids = (
            center_ids[0][:, :, None] * len(self.halves[1]) + center_ids[1][:, None, :]
        ).reshape(len(points), -1)
        return np.take_along_axis(
            cluster_ids,
            np.argsort(total_distances, axis=1, kind="stable")[:, :k],
            axis=1,
        )


def robust_prune(points: np.ndarray, degree: int, alpha: float) -> np.ndarray:
    """Select up to ``degree`` neighbors for each point, padding unused slots with -1.

    Each point selects its nearest remaining candidate and prunes candidates that are ``alpha`` times closer to that
    neighbor than to the point. Candidates that are closer by a smaller factor are deferred until no others remain,
    which preserves edges leading out of dense clusters.
    """
    distances = np.maximum(2 - 2 * points @ points.T, 0)
    batches = np.array_split(
        np.arange(len(points)), math.ceil(len(points) / _ROW_BATCH_SIZE)
    )
    return np.concatenate(
        [_prune(distances, nodes, min(degree, len(points)), alpha) for nodes in batches]
    )


def _prune(
    distances: np.ndarray, nodes: np.ndarray, degree: int, alpha: float
) -> np.ndarray:
    """Select neighbors for ``nodes``. A candidate is covered while a selected neighbor is within its ``cover_radius``."""
    node_distances = distances[nodes]
    rows = np.arange(len(nodes))
    cover_radius = node_distances.copy()
    min_neighbor_distances = np.full_like(node_distances, _SENTINEL_DISTANCE)
    min_neighbor_distances[rows, nodes] = 0

    def find_nearest_uncovered(subset: slice | np.ndarray) -> np.ndarray:
        masked_distances = (
            min_neighbor_distances[subset] <= cover_radius[subset]
        ) * _SENTINEL_DISTANCE
        nearest = np.maximum(
            masked_distances, node_distances[subset], out=masked_distances
        ).argmin(axis=1)
        return np.where(
            masked_distances[np.arange(len(masked_distances)), nearest]
            < _SENTINEL_DISTANCE,
            nearest,
            -1,
        )

    neighbors = np.full((len(nodes), degree), -1)
    for selected in neighbors.T:
        selected[:] = find_nearest_uncovered(slice(None))
        if len(exhausted := np.flatnonzero(selected < 0)):
            cover_radius[exhausted] = node_distances[exhausted] / np.float32(alpha**2)
            selected[exhausted] = find_nearest_uncovered(exhausted)
        np.minimum(
            min_neighbor_distances, distances[selected], out=min_neighbor_distances
        )
        min_neighbor_distances[rows, selected] = 0
    return neighbors


def medoid(points: np.ndarray) -> int:
    """Return the index of the point with the smallest sum of squared distances to the others."""
    return int((points @ points.mean(axis=0)).argmax())


def range_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Search the graph greedily from each query's ``entry_points`` for points with similarity at least ``min_cosine``.

    The candidate list holds every in-range point found so far plus the ``beam`` best out-of-range points. A search ends
    once all candidates are expanded. ``adjacency``, ``entry_points`` and the result are boolean matrices with one
    column per point.
    """
    edge_bitsets = np.packbits(
        np.pad(adjacency, [(0, 0), (0, -len(points) % 64)]).ravel()
    ).view(np.uint64)
    edge_bitsets = edge_bitsets.reshape(len(points), -1)
    matches = np.zeros(entry_points.shape, bool)
    for start in range(0, len(queries), _ROW_BATCH_SIZE):
        batch = slice(start, start + _ROW_BATCH_SIZE)
        matches[batch] = _beam_search(
            points,
            edge_bitsets,
            queries[batch],
            entry_points[batch],
            min_cosine,
            min(beam, len(points)),
        )
    return matches


def _beam_search(
    points: np.ndarray,
    edge_bitsets: np.ndarray,
    queries: np.ndarray,
    frontier: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Run all queries in lockstep. ``beam_scores`` holds each query's top out-of-range cosines in ascending order."""
    matches = np.zeros(frontier.shape, bool)
    visited = np.packbits(frontier, axis=1)
    beam_scores = np.full((len(queries), beam), -np.inf)
    active = np.arange(len(queries))
    while len(flat_indices := np.flatnonzero(frontier)):
        rows = flat_indices // len(points)
        nodes = flat_indices - rows * len(points)
        positions = (
            np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(active)))[rows]
        )
        cosines = paired_inner_products(queries[active], rows, points, nodes)
        in_range = cosines >= min_cosine
        matches[active[rows[in_range]], nodes[in_range]] = True
        out_of_range_scores = np.full((len(active), positions.max() + 1), -np.inf)
        out_of_range_scores[rows, positions] = np.where(in_range, -np.inf, cosines)
        beam_scores = np.sort(np.hstack([beam_scores, out_of_range_scores]), axis=1)[
            :, -beam:
        ]
        to_expand = np.flatnonzero(cosines >= beam_scores[:, 0][rows])
        if not len(to_expand):
            break
        still_active, row_starts = np.unique(rows[to_expand], return_index=True)
        active = active[still_active]
        beam_scores = beam_scores[still_active]
        visited = visited[still_active]
        frontier_bits = (
            np.bitwise_or.reduceat(edge_bitsets[nodes[to_expand]], row_starts).view(
                np.uint8
            )[:, : visited.shape[1]]
            & ~visited
        )
        visited |= frontier_bits
        frontier = np.unpackbits(frontier_bits, axis=1, count=len(points)).view(bool)
    return matches


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centers = points[:num_clusters].copy()
    batches = np.array_split(points, math.ceil(len(points) / _ROW_BATCH_SIZE))
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [_relative_distances(batch, centers).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centers)
        sizes = np.bincount(labels, minlength=len(centers))[:, None]
        np.add.at(sums, labels, points)
        np.divide(sums, sizes, out=centers, where=sizes > 0)
    return centers


def _relative_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared distances from points to centers, minus each point's squared norm."""
    return (centers**2).sum(axis=1) - 2 * points @ centers.T
