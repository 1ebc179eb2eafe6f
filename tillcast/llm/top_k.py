"""Exact top-k inner product search over vectors bucketed by norm.

An inner product is the product of two norms and a cosine. A query's current k-th best score and a bucket's maximum norm
therefore give the minimum cosine a candidate needs. If it exceeds one, the bucket is skipped. A high minimum restricts
each coordinate to a narrow range, and a low one still prunes vectors whose norm is too small. The remaining candidates
are scored exactly (Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015).

Candidates are sharded by descending norm and queries are hash-partitioned into blocks; each task processes one block
and one shard. The shard with the largest norms is searched first. Its scores set each query's score threshold
(``floor``), and the query is then routed only to the remaining shards that could reach that threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tillcast.llm.batches import value_sizes
from tillcast.llm.vectors import (
    normalize_rows,
    to_padded_matrix,
    paired_inner_products,
    vector_norm,
)
from tillcast.operators.frames import repartition_by_keys
from tillcast.operators.ordering import add_position
from tillcast.sources.scratch import materialize

# A bucket ends where norms drop below this fraction of its largest norm, subject to these (min, max) row counts.
_BUCKET_NORM_RATIO = 0.9
_BUCKET_ROWS = (32, 512)

# The cosine threshold at which coordinate pruning beats norm pruning, and how many top query coordinates it uses.
_COORDINATE_COSINE = 0.9
_FOCUS_COORDINATES = 4

# Bounds are relaxed by this much, relative to the largest possible score, so rounding errors never prune a result.
_TOLERANCE = 1e-9

# Inner products of integer vectors with norms below this limit cannot overflow 64 bits.
_MAX_INTEGER_VECTOR_NORM = 3e9


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_self: bool = True,
    block_rows: int = 2_048,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id``, 1-based ``rank``, candidate id and ``score``.

    Ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all. Scores are exact
    longs if both inputs hold integer vectors, and doubles otherwise. Vectors with fewer dimensions, including empty
    ones, are zero-padded.

    A row is dropped if its integer id or its vector is null, a component is null or non-finite, or scores are longs and
    its norm is at least 3e9. Rows are deduplicated by id, keeping the vector that sorts first. Empty input returns no
    rows, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, candidates)
    ]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    query_df = materialize(
        _prepare_vectors(queries, id_column, vector_column, score_type), "queries"
    )
    num_blocks = max(1, math.ceil(query_df.count() / block_rows))
    query_df = query_df.withColumn(
        "block", pmod(xxhash64("id"), lit(num_blocks)).cast("int")
    )
    corpus = _prepare_vectors(
        candidates, id_column, vector_column, score_type
    ).withColumn("shortness", -col("length"))
    corpus = add_position(corpus, ["shortness", "id"])
    corpus = corpus.selectExpr(
        "id", "vector", "length", f"int(position div {shard_rows}) AS shard"
    )

    def search(routed: DataFrame, shards: DataFrame) -> DataFrame:
        keys = ["block", "shard"]
        replicas = shards.withColumn(
            "block", explode(sequence(lit(0), lit(num_blocks - 1)))
        )
        cogrouped = (
            repartition_by_keys(routed, keys)
            .groupBy(*keys)
            .cogroup(repartition_by_keys(replicas, keys).groupBy(*keys))
        )
        schema = f"query_id long, id long, score {score_type}"
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, exclude_self), schema
        )

    initial_queries = query_df.withColumns({"shard": lit(0), "floor": lit(-math.inf)})
    first_pass = materialize(
        search(initial_queries, corpus.filter("shard = 0")), "first-scores"
    )
    scores = first_pass.unionByName(
        search(
            _route_to_remaining_shards(query_df, first_pass, corpus, k),
            corpus.filter("shard > 0"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return scores.select(
        "query_id", rank.alias("rank"), col("id").alias(id_column), "score"
    ).filter(col("rank") <= k)


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, score_type: str
) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long"), col(vector_column).cast(f"array<{score_type}>")
    )
    with_norms = vectors.toDF("id", "vector").withColumn(
        "length", vector_norm("vector")
    )
    max_norm = _MAX_INTEGER_VECTOR_NORM if score_type == "long" else math.inf
    valid = with_norms.filter(col("id").isNotNull() & (col("length") < max_norm))
    return (
        valid.groupBy("id")
        .agg(F.min(struct("vector", "length")).alias("first"))
        .select("id", "first.*")
    )


def _route_to_remaining_shards(
    queries: DataFrame, first_scores: DataFrame, corpus: DataFrame, k: int
) -> DataFrame:
    """Replicate each query, with its score threshold ``floor``, to every later shard whose max norm could reach it."""
    thresholds = first_scores.groupBy(col("query_id").alias("id")).agg(
        when(count("*") >= k, F.min("score")).cast("double").alias("floor")
    )
    shards = (
        corpus.filter("shard > 0")
        .groupBy("shard")
        .agg(F.max("length").alias("longest"))
    )
    all_shards = shards.agg(collect_list(struct("shard", "longest"))).scalar()
    joined = (
        queries.join(thresholds, "id", "left")
        .fillna({"floor": -math.inf})
        .withColumn("shards", all_shards)
    )
    routed = joined.select(*queries.columns, "floor", inline("shards"))
    return routed.filter(
        col("length") * col("longest") * (1 + _TOLERANCE) >= col("floor")
    ).drop("longest")


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Find up to ``k`` top candidates in the shard for each query in the block, pruning by its score threshold."""
    shard = shard.sort_by([("length", "descending"), ("id", "ascending")])
    width = max(value_sizes(table["vector"]).max(initial=1) for table in (block, shard))
    queries, query_ids, query_norms = _to_numpy_columns(block, width)
    vectors, ids, norms = _to_numpy_columns(
        _limit_duplicate_vectors(shard, k + exclude_self), width
    )
    unit_queries = normalize_rows(queries)
    thresholds = block["floor"].to_numpy().copy()
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, vectors.dtype))
    for bucket in _bucket_by_norm(norms):
        max_scores = query_norms * norms[bucket.start]
        min_cos = (
            np.divide(
                thresholds,
                max_scores,
                out=np.where(thresholds > 0, np.inf, -np.inf),
                where=max_scores > 0,
            )
            - _TOLERANCE
        )
        rows, columns = _prune_candidates(
            unit_queries, min_cos, vectors[bucket], norms[bucket], k + exclude_self
        )
        columns = columns + bucket.start
        if exclude_self:
            not_self = query_ids[rows] != ids[columns]
            rows, columns = rows[not_self], columns[not_self]
        scored = (
            rows,
            ids[columns],
            paired_inner_products(queries, rows, vectors, columns),
        )
        best = _keep_top_k(
            *map(np.concatenate, zip(best, scored, strict=True)), k, thresholds
        )
    return pa.table({"query_id": query_ids[best[0]], "id": best[1], "score": best[2]})


def _limit_duplicate_vectors(shard: pa.Table, max_copies: int) -> pa.Table:
    """Keep at most ``max_copies`` of each vector. Later duplicates score the same and lose the tie-break on id."""
    vectors = to_padded_matrix(shard["vector"])
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel(),
        return_inverse=True,
    )
    order = np.argsort(group_ids, kind="stable")
    return shard.take(
        np.sort(order[_rank_within_groups(group_ids[order]) < max_copies])
    )


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position among equal keys. The input must be sorted in ascending order."""
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _to_numpy_columns(
    table: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        to_padded_matrix(table["vector"], width),
        table["id"].to_numpy(),
        table["length"].to_numpy(),
    )


def _bucket_by_norm(descending_norms: np.ndarray) -> Iterator[slice]:
    start = 0
    while start < len(descending_norms):
        num_similar = np.count_nonzero(
            descending_norms[start:] >= _BUCKET_NORM_RATIO * descending_norms[start]
        )
        stop = start + int(np.clip(num_similar, *_BUCKET_ROWS))
        yield slice(start, stop)
        start = stop


def _prune_candidates(
    queries: np.ndarray,
    min_cos: np.ndarray,
    bucket: np.ndarray,
    norms: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (unit query, bucket vector) pairs that remain after pruning.

    Each query's cosine threshold ``min_cos`` selects between norm pruning and coordinate pruning.
    """
    mask = np.zeros((len(queries), len(bucket)), bool)
    by_norm = min_cos < _COORDINATE_COSINE
    by_coordinates = ~by_norm & (min_cos <= 1)
    if by_norm.any():
        num_eligible = np.count_nonzero(
            norms >= max(min_cos[by_norm].min(), 0) * norms[0]
        )
        scaled = bucket[:num_eligible] / (norms[0] or 1)
        mask[by_norm, :num_eligible] = _screen_by_inner_product(
            queries[by_norm], min_cos[by_norm], scaled, k
        )
    if by_coordinates.any():
        mask[by_coordinates] = _within_angular_bounds(
            queries[by_coordinates], min_cos[by_coordinates], normalize_rows(bucket)
        )
    return mask.nonzero()


def _screen_by_inner_product(
    queries: np.ndarray, thresholds: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Flag products that reach ``thresholds`` and may be in a query's top ``k``, using one matrix multiplication."""
    products = queries @ vectors.T
    mask = products >= thresholds[:, None]
    exceeds_k = np.count_nonzero(mask, axis=1) > k
    if exceeds_k.any():
        cutoffs = np.partition(products[exceeds_k], -k, axis=1)[:, [-k]]
        mask[exceeds_k] = products[exceeds_k] >= cutoffs - _TOLERANCE
    return mask


def _within_angular_bounds(
    queries: np.ndarray, min_cos: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Flag the pairs of unit vectors that could reach ``min_cos``, based on each query's largest coordinates.

    If two vectors are within some angle of each other, their angles to any axis differ by at most that angle.
    """
    focus_axes = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    query_angles = np.arccos(
        np.take_along_axis(queries, focus_axes, axis=1).clip(-1, 1)
    )
    vector_angles = np.arccos(vectors.T.clip(-1, 1))
    max_angles = np.arccos(min_cos)[:, None] + math.sqrt(_TOLERANCE)
    mask = np.ones((len(queries), len(vectors)), bool)
    for axes, query_angle in zip(focus_axes.T, query_angles.T, strict=True):
        mask &= np.abs(vector_angles[axes] - query_angle[:, None]) <= max_angles
    return mask


def _keep_top_k(
    rows: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    k: int,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top ``k`` entries per query row, and increase ``thresholds`` in place to the k-th best scores."""
    order = np.lexsort((ids, -scores, rows))
    ranks = _rank_within_groups(rows[order])
    kth_indices = order[ranks == k - 1]
    top_indices = order[ranks < k]
    thresholds[rows[kth_indices]] = np.maximum(
        thresholds[rows[kth_indices]], scores[kth_indices]
    )
    return rows[top_indices], ids[top_indices], scores[top_indices]
