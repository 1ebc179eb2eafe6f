"""Tests for proximity graph search against a brute-force reference."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from tillcast.llm.embedding_dedup import GraphSettings, _fit_shards
from tillcast.llm.proximity_graph import medoid, range_search, robust_prune
from tillcast.llm.queries import embedding_near_duplicates
from tillcast.llm.vectors import normalize_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_vectors_at_cosine(points, cosine, rng):
    orthogonal = rng.normal(size=points.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def test_overlap_grows_with_shard_count_to_colocate_pairs_near_threshold():
    rng, overlaps = np.random.default_rng(5), []
    sample, points = (normalize_rows(rng.normal(size=(3_000, 64))) for _ in range(2))
    for count in (2_000, 1_000_000):
        clusters, settings = _fit_shards(sample, count, 0.9, GraphSettings())
        left, right = (
            clusters.nearest(vectors, settings.overlap)
            for vectors in (points, make_vectors_at_cosine(points, 0.91, rng))
        )
        assert (left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean() >= 0.95
        overlaps.append(settings.overlap)
    assert overlaps[0] == GraphSettings().overlap < overlaps[1]


def test_robust_prune_drops_redundant_neighbors():
    angles = np.radians([0, 10, 20, -15])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    assert robust_prune(points, degree=3, alpha=1.2)[0].tolist() == [1, 3, -1]


def test_range_search_from_medoid_finds_near_duplicates():
    rng = np.random.default_rng(3)
    points = normalize_rows(rng.normal(size=(800, 32))).astype(np.float32)
    adjacency, start_mask = np.zeros((2, 800, 800), bool)
    for node, neighbors in enumerate(robust_prune(points, degree=16, alpha=1.2)):
        adjacency[node, neighbors[neighbors >= 0]] = True
    start_mask[:, medoid(points)] = True
    matches = range_search(
        points,
        adjacency | adjacency.T,
        make_vectors_at_cosine(points, 0.95, rng),
        start_mask,
        0.9,
        beam=10,
    )
    assert matches.diagonal().mean() >= 0.95
