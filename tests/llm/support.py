"""Brute-force reference implementations shared by the corpus tests."""

from __future__ import annotations

from collections.abc import Sequence

import duckdb
import numpy as np
import pyarrow as pa


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def reference_component_ids(
    ids: Sequence[int], adjacency: np.ndarray
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using depth-first search."""
    components: dict[int, int] = {}
    for root in np.argsort(ids):
        stack = [root]
        while stack:
            if ids[node := stack.pop()] not in components:
                components[ids[node]] = ids[root]
                stack += np.flatnonzero(adjacency[node]).tolist()
    return components
