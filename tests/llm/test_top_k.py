"""Tests that pruning does not change top-k search results."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from tillcast.llm.queries import nearest_by_inner_product
from tillcast.llm.queries_sql import NEAREST_BY_INNER_PRODUCT
from tillcast.llm.top_k import _prune_candidates
from tillcast.llm.vectors import row_norms

INTEGER_VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_top_k(queries, vectors, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(rows)


def test_each_pruning_rule_eliminates_candidates():
    bucket = np.array([[10.0, 0], [0, 10], [9, 3], [4, 0]])
    rows, columns = _prune_candidates(
        np.array([[1.0, 0]] * 3),
        np.array([1.01, 0.97, 0.5]),
        bucket,
        row_norms(bucket),
        4,
    )
    assert list(zip(rows, columns)) == [(1, 0), (1, 3), (2, 0), (2, 2)]
