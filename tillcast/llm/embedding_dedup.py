"""Near-duplicate detection for embeddings, using approximate nearest neighbor search on a robust-pruned graph.

Each distinct vector is assigned to the shards of its nearest clusters, with enough overlap to co-locate pairs at the
similarity threshold. A graph is built per shard, and each vector's adjacency lists are merged across its shards. Each
vector then queries its shards, starting from their medoids and its own neighbors, and the candidate pairs are verified
in double precision. A pair is assigned to the first shard that both vectors share, so each task can count its links and
reduce them to a spanning forest without shuffling any pairs. Finally, recall is measured against brute force on a
sample that grows until it has enough ground-truth links. If recall is too low, the search reruns with wider settings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    first,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillcast.llm.batches import map_slices, sizes_to_offsets, value_sizes
from tillcast.llm.components import merge_labels, with_components
from tillcast.llm.proximity_graph import Clusters, medoid, range_search, robust_prune
from tillcast.llm.tiles import replicate_to_tiles, count_group_parts, with_parts
from tillcast.llm.vectors import (
    normalize_rows,
    to_padded_matrix,
    paired_inner_products,
    row_norms,
    vector_norm,
)
from tillcast.operators.frames import join_lookup, repartition_by_keys
from tillcast.sources.scratch import materialize

# The graph search runs in single precision, so pairs this far below the threshold are also treated as candidates.
_FLOAT32_TOLERANCE = 1e-4
# Rounding decides whether a pair this close to the threshold links, so the audit excludes it from the ground truth.
_FLOAT64_TOLERANCE = 1e-12
_AUDIT_BATCH_SIZE = 256

_TILE_KEY = ("shard", "low_part", "high_part")
_ADJACENCY_SCHEMA = pa.schema(
    {"shard": pa.int64(), "id": pa.int64(), "neighbors": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building the graph index and auditing its recall.

    Each vector is assigned to at least ``overlap`` shards, which average ``shard_rows`` rows; shards larger than
    ``part_rows`` are split. A vector has at most ``degree`` neighbors per shard, pruned with the factor ``alpha``, and
    its search expands the ``beam`` best out-of-range points. Clusters are fitted on at most ``sample_rows`` vectors.
    The audit sample starts at about ``audit_rows`` vectors and grows until it has ground-truth links in
    ``audit_components`` components or covers all vectors. The measured recall must reach ``min_recall``.
    """

    shard_rows: int = 768
    part_rows: int = 1_536
    overlap: int = 3
    degree: int = 16
    alpha: float = 1.2
    beam: int = 10
    sample_rows: int = 20_000
    audit_rows: int = 4_000
    audit_components: int = 400
    min_recall: float = 0.95

    def widened(self) -> GraphSettings:
        return replace(
            self, overlap=2 * self.overlap, degree=2 * self.degree, beam=2 * self.beam
        )


def cluster_by_embedding(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    settings: GraphSettings = GraphSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id, ``n_links``, ``component_id``, ``kept`` flag and the audited ``recall``.

    Two vectors are linked if their cosine similarity is at least ``min_cosine``; there are no false positives. The
    component id is the smallest id in the connected component, and that row is marked as kept. Vectors that are null,
    empty or zero, or contain a null or non-finite element, have no links. Shorter vectors are zero-padded. Duplicate
    rows link to each other like any identical vectors, and different vectors with the same id have their links
    combined. Rows with a null id are dropped, empty input returns no rows, and other columns are ignored.
    """
    df = (
        embeddings.select(col(id_column).cast("long"), vector_column)
        .toDF("id", "vector")
        .dropna(subset="id")
    )
    # Two hashes identify exact duplicates and serve as the join key, so the join back does not shuffle the vectors.
    digest = concat_ws(":", xxhash64("vector"), xxhash64(size("vector"), "vector"))
    df = df.withColumn("digest", when(vector_norm("vector") > 0, digest))
    distinct_df, linked_df, recall = _search_with_recall_audit(
        df.dropna(subset="digest"), min_cosine, settings
    )
    link_counts_df = join_lookup(
        distinct_df.select("digest", "id", "copies"), linked_df, ["id"]
    )
    components_df = link_counts_df.withColumn(
        "component_id", coalesce("component_id", "id")
    ).drop("id")
    component_id = coalesce("component_id", "id")
    return join_lookup(df.drop("vector"), components_df, ["digest"]).select(
        col("id").alias(id_column),
        expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
        lit(recall).alias("recall"),
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    by_digest = df.groupBy("digest")
    return by_digest.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        first("vector").alias("vector"),
    )


def _search_with_recall_audit(
    df: DataFrame, min_cosine: float, settings: GraphSettings
) -> tuple[DataFrame, DataFrame, float]:
    """Return the distinct vectors, the ``links`` and ``component_id`` of each linked ``id``, and the recall."""
    vectors_df = _deduplicate_vectors(df)
    num_vectors = df.agg(approx_count_distinct("digest")).first()[0]
    if not num_vectors:
        return (
            vectors_df,
            vectors_df.selectExpr("id", "0L AS links", "id AS component_id"),
            1.0,
        )
    # Pre-filter by hash; otherwise every partition would send a full sample to the global sort and limit.
    sampled_df = _deduplicate_vectors(
        df.where(pmod(xxhash64("vector"), lit(num_vectors)) < settings.sample_rows)
    )
    sample = sampled_df.orderBy(xxhash64("id")).limit(settings.sample_rows).toArrow()
    clusters, settings = _fit_shards(
        normalize_rows(to_padded_matrix(sample["vector"])),
        num_vectors,
        min_cosine,
        settings,
    )
    audit = None
    while True:
        vectors_df = materialize(
            vectors_df.withColumn(
                "shards", _nearest_shards(clusters, settings.overlap)
            ),
            "vectors",
        )
        matches_df = materialize(
            _search_neighbors(vectors_df.drop("digest"), min_cosine, settings), "found"
        )
        link_counts_df = matches_df.groupBy("id").agg(F.sum("links").alias("links"))
        linked_df = materialize(
            with_components(link_counts_df, matches_df.select("id", "root")), "linked"
        )
        audit = audit or _RecallAudit(
            vectors_df.select("id", "copies", "vector"),
            num_vectors,
            min_cosine,
            settings,
        )
        if (recall := audit.recall(linked_df)) >= settings.min_recall:
            return vectors_df, linked_df, recall
        if (
            settings.overlap >= clusters.count
            and min(settings.degree, settings.beam) >= 2 * settings.part_rows
        ):
            raise RuntimeError(
                f"The widest search reaches a recall of only {recall:.3f}"
            )
        settings = settings.widened()


def _fit_shards(
    sample: np.ndarray, num_vectors: int, min_cosine: float, settings: GraphSettings
) -> tuple[Clusters, GraphSettings]:
    """Fit clusters for ``num_vectors`` vectors, raising overlap until ``min_recall`` of worst-case pairs share a shard.

    With more shards, more pairs are split across shard boundaries. To estimate this loss even when real links are rare,
    a fifth of the sample is held out and paired with synthetic neighbors at exactly ``min_cosine`` in random directions.
    """
    holdout = sample[: math.ceil(len(sample) / 5)]
    train = sample[len(sample) // 5 :]
    directions = np.random.default_rng(0).normal(size=holdout.shape)
    directions = normalize_rows(
        directions - (directions * holdout).sum(axis=1, keepdims=True) * holdout
    )
    synthetic = normalize_rows(
        min_cosine * holdout + math.sqrt(max(1 - min_cosine**2, 0)) * directions
    )
    batches = np.array_split(
        np.arange(len(holdout)), math.ceil(len(holdout) / _AUDIT_BATCH_SIZE)
    )
    while True:
        clusters, num_colocated = (
            Clusters.fit(
                train, math.ceil(num_vectors * settings.overlap / settings.shard_rows)
            ),
            0,
        )
        for batch in batches:
            shards = np.hstack(
                [
                    clusters.nearest(points[batch], settings.overlap)
                    for points in (holdout, synthetic)
                ]
            )
            num_colocated += (np.diff(np.sort(shards)) == 0).any(axis=1).sum()
        if (
            num_colocated >= settings.min_recall * len(holdout)
            or settings.overlap >= clusters.count
        ):
            return clusters, settings
        settings = replace(
            settings, overlap=settings.overlap + max(settings.overlap // 4, 1)
        )


def _nearest_shards(clusters: Clusters, overlap: int) -> Column:
    def assign_shards(vectors: pa.Array) -> pa.Array:
        shards = clusters.nearest(
            normalize_rows(to_padded_matrix(vectors, clusters.width)), overlap
        )
        return pa.ListArray.from_arrays(
            np.arange(len(shards) + 1) * shards.shape[1], shards.ravel()
        )

    return map_slices(col("vector"), assign_shards, "array<long>", slice_size=1 << 16)


def _search_neighbors(
    vectors_df: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per linked vector and tile: its ``id``, link count, and the smallest id reachable in that tile.

    The build and search stages reuse the same shuffle of the vectors. Only adjacency lists are shuffled between them.
    """
    sharded_df = vectors_df.withColumn("shard", explode("shards"))
    part_counts = count_group_parts(sharded_df, "shard", settings.part_rows)

    def group_by_tile(df: DataFrame) -> GroupedData:
        return repartition_by_keys(
            replicate_to_tiles(with_parts(df, "shard", part_counts)), _TILE_KEY
        ).groupBy(*_TILE_KEY)

    tiles = group_by_tile(sharded_df)
    adjacency_df = tiles.applyInArrow(
        lambda tile: _build_adjacency_lists(tile, settings),
        from_arrow_schema(_ADJACENCY_SCHEMA),
    )
    return tiles.cogroup(group_by_tile(adjacency_df)).applyInArrow(
        lambda tile, adj_lists: _search_tile(
            tile, adj_lists, min_cosine, settings.beam
        ),
        "id long, links long, root long",
    )


def _build_adjacency_lists(tile: pa.Table, settings: GraphSettings) -> pa.Table:
    """Build the graph for a single-part tile and emit each edge for every ``shard`` that contains both endpoints."""
    if tile["low_part"][0] != tile["high_part"][0]:
        return _ADJACENCY_SCHEMA.empty_table()
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    shards = to_padded_matrix(tile["shards"])
    neighbors = robust_prune(
        normalize_rows(to_padded_matrix(tile["vector"])).astype(np.float32),
        settings.degree,
        settings.alpha,
    )
    unique_shards, shard_indices = np.unique(shards, return_inverse=True)
    is_member = np.zeros((len(ids), len(unique_shards)), bool)
    np.put_along_axis(is_member, shard_indices, True, axis=1)
    # Axes: (vector, shard of that vector, neighbor).
    is_shared = (
        is_member[neighbors[:, None, :], shard_indices[:, :, None]]
        & (neighbors >= 0)[:, None, :]
    )
    sizes = is_shared.sum(axis=2).ravel()
    targets = np.broadcast_to(ids[neighbors][:, None, :], is_shared.shape)[is_shared]
    adj_lists = pa.ListArray.from_arrays(sizes_to_offsets(sizes), targets)
    return pa.table(
        [shards.ravel(), ids.repeat(shards.shape[1]), adj_lists],
        schema=_ADJACENCY_SCHEMA,
    ).filter(sizes > 0)


def _search_tile(
    tile: pa.Table, adj_lists: pa.Table, min_cosine: float, beam: int
) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    vectors = to_padded_matrix(tile["vector"]).astype(np.float64)
    points = normalize_rows(vectors).astype(np.float32)
    adjacency = _merge_adjacency_lists(adj_lists, tile["id"])
    candidates = _find_candidate_pairs(
        tile, points, adjacency, min_cosine - _FLOAT32_TOLERANCE, beam
    )
    shards = to_padded_matrix(tile["shards"])
    for earlier_shard in set(shards[shards < tile["shard"][0].as_py()].tolist()):
        members = np.flatnonzero((shards == earlier_shard).any(axis=1))
        candidates[np.ix_(members, members)] = False
    left, right = np.divmod(
        np.flatnonzero(np.triu(candidates | candidates.T, 1)), len(ids)
    )
    norms = row_norms(vectors)
    is_match = (
        paired_inner_products(vectors, left, vectors, right)
        / (norms[left] * norms[right])
        >= min_cosine
    )
    left, right = left[is_match], right[is_match]
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[merge_labels(np.arange(len(ids)), left, right)]
    return pa.table(
        {"id": ids, "links": link_counts.astype(np.int64), "root": roots}
    ).filter(link_counts > 0)


def _merge_adjacency_lists(adj_lists: pa.Table, ids: pa.ChunkedArray) -> np.ndarray:
    """Merge the adjacency lists from all shards into a symmetric boolean adjacency matrix over ``ids``."""
    sources = (
        pc.index_in(adj_lists["id"], ids)
        .to_numpy()
        .repeat(value_sizes(adj_lists["neighbors"]))
    )
    targets = (
        pc.index_in(pc.list_flatten(adj_lists["neighbors"]), ids)
        .fill_null(-1)
        .to_numpy()
    )
    sources = sources[targets >= 0]
    targets = targets[targets >= 0]
    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[sources, targets] = adjacency[targets, sources] = True
    return adjacency


def _find_candidate_pairs(
    tile: pa.Table,
    points: np.ndarray,
    adjacency: np.ndarray,
    min_cosine: float,
    beam: int,
) -> np.ndarray:
    """Return a mask of candidate pairs by querying the tile's ``low_part`` graph with its ``high_part`` vectors."""
    query_indices, nodes = (
        np.flatnonzero(pc.equal(tile["part"], tile[column]))
        for column in ("high_part", "low_part")
    )
    candidates = np.zeros_like(adjacency)
    if len(nodes):
        graph = adjacency[nodes].take(nodes, axis=1)
        entry_points = adjacency[query_indices].take(nodes, axis=1)
        entry_points[:, medoid(points[nodes])] = True
        matches = range_search(
            points[nodes], graph, points[query_indices], entry_points, min_cosine, beam
        )
        rows, columns = np.divmod(np.flatnonzero(matches), len(nodes))
        candidates[query_indices[rows], nodes[columns]] = True
    return candidates


@dataclass
class _RecallAudit:
    """Ground-truth links for a growing sample of the roughly ``count`` distinct ``vectors``, reused across searches."""

    vectors: DataFrame
    count: int
    min_cosine: float
    settings: GraphSettings
    folds_done: int = 0
    truth: DataFrame | None = None

    @property
    def folds(self) -> int:
        return math.ceil(self.count / self.settings.audit_rows)

    def recall(self, linked_df: DataFrame) -> float:
        """Return the recall of ``linked_df``, or 1 if no ground-truth links exist after checking every vector."""
        if self.truth is None:
            self._grow()
        while True:
            num_components, recall = _measure_recall(self.truth, linked_df)
            if (
                num_components >= max(self.settings.audit_components, 1)
                or self.folds_done >= self.folds
            ):
                return recall if num_components else 1.0
            self._grow()

    def _grow(self) -> None:
        """Double the sample, but collect no more than about ``sample_rows`` vectors at a time."""
        first_fold = self.folds_done
        self.folds_done += max(
            min(first_fold, self.settings.sample_rows // self.settings.audit_rows), 1
        )
        sampled_df = self.vectors.where(
            pmod(xxhash64("id"), lit(self.folds)).between(
                first_fold, self.folds_done - 1
            )
        )
        truth_df = _find_ground_truth_edges(
            self.vectors, sampled_df.toArrow(), self.min_cosine
        )
        self.truth = materialize(
            truth_df if self.truth is None else truth_df.union(self.truth), "audit"
        )


def _measure_recall(
    truth_df: DataFrame, linked_df: DataFrame
) -> tuple[int, float | None]:
    """Return the number of components with ground-truth links, and the recall over those links.

    Recall is the minimum of the micro-average over links and the macro-averages over vectors and over components, so
    one large cluster can neither mask misses elsewhere nor have its own masked. Each vector is attributed to the
    component of its ``lowest`` ground-truth id, which keeps both endpoints of a missed pair in the same group.
    """
    joined_df = join_lookup(truth_df, linked_df.select("id", "links"), ["id"])
    joined_df = join_lookup(
        joined_df, linked_df.selectExpr("id AS lowest", "component_id"), ["lowest"]
    )
    joined_df = joined_df.withColumn(
        "links", expr("least(coalesce(links, 0), true_links)")
    )
    component_stats_df = joined_df.groupBy(coalesce("component_id", "lowest")).agg(
        F.sum("links").alias("links"),
        F.sum("true_links").alias("true_links"),
        expr("sum(links / true_links) AS shares"),
        F.count("*").alias("vectors"),
    )
    recall_expr = "least(sum(links) / sum(true_links), sum(shares) / sum(vectors), avg(links / true_links))"
    return tuple(component_stats_df.selectExpr("count(*)", recall_expr).first())


def _find_ground_truth_edges(
    vectors_df: DataFrame, sample: pa.Table, min_cosine: float
) -> DataFrame:
    """Return each linked id in ``sample``, its exact link count, and the ``lowest`` id among it and its neighbors."""
    if not len(sample):
        return vectors_df.selectExpr("id", "0L AS true_links", "id AS lowest").limit(0)
    sample_ids = sample["id"].to_numpy()
    sample_vectors = to_padded_matrix(sample["vector"])

    def count_by_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(sample_ids), np.int64)
        min_ids = sample_ids.copy()
        queries = normalize_rows(sample_vectors)
        for batch in batches:
            for start in range(0, len(batch), _AUDIT_BATCH_SIZE):
                chunk = batch[start : start + _AUDIT_BATCH_SIZE]
                points = normalize_rows(
                    to_padded_matrix(chunk["vector"], queries.shape[1])
                )[:, : queries.shape[1]]
                is_match = queries @ points.T >= min_cosine + _FLOAT64_TOLERANCE
                rows, columns = np.divmod(np.flatnonzero(is_match), len(points))
                not_self = sample_ids[rows] != chunk["id"].to_numpy()[columns]
                np.add.at(
                    link_counts,
                    rows[not_self],
                    chunk["copies"].to_numpy()[columns[not_self]],
                )
                np.minimum.at(min_ids, rows, chunk["id"].to_numpy()[columns])
        yield pa.record_batch(
            {"id": sample_ids, "true_links": link_counts, "lowest": min_ids}
        ).filter(link_counts > 0)

    partial_counts_df = vectors_df.mapInArrow(
        count_by_brute_force, "id long, true_links long, lowest long"
    )
    return partial_counts_df.groupBy("id").agg(
        F.sum("true_links").alias("true_links"), F.min("lowest").alias("lowest")
    )
