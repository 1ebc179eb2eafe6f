"""Hamming distance similarity join on 64-bit fingerprints using the anchor points algorithm.

The anchors are the codewords of a covering code: every word has a home anchor within the covering radius. If two words
differ in at most ``d`` bits, each lies within ``radius + d`` of the other's home anchor. Each word is therefore
replicated to all anchors within that distance, and each anchor compares its home words with all words it receives
(Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

A single code over all 64 bits would either need about 100,000 replicas per fingerprint or compare a large fraction of
all pairs. Instead, blocks of bits are covered separately, and the distance threshold is divided so that a matching pair
must be within the threshold of at least one block. There are no false negatives, so the block count only affects cost.
At distance 4, three blocks need 32 replicas and compare about one in 5,000 unrelated pairs. Two blocks need 188 and
compare one in 700,000, which is cheaper above roughly 400 million distinct fingerprints.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    expr,
    inline,
    posexplode,
    shiftrightunsigned,
    struct,
)

from tillcast.llm.batches import sizes_to_offsets, value_sizes
from tillcast.llm.components import merge_labels
from tillcast.llm.tiles import replicate_to_tiles, with_asymmetric_parts
from tillcast.operators.frames import repartition_by_keys

_FINGERPRINT_BITS = 64
_COVERING_RADIUS = 1
_BLOCK_COUNTS = (3, 2)

# Estimated cost of shuffling one replica, measured in comparisons.
_COMPARISONS_PER_REPLICA = 500
_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class BitBlock:
    """A contiguous range of fingerprint bits. Fingerprints within ``distance`` on this range are always compared.

    Uses the longest Hamming code that fits, lengthened to ``width`` by repeating its parity-check columns.
    """

    first_bit: int
    width: int
    distance: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def anchors(self) -> int:
        return 1 << (self.width - self.check_bits)

    @property
    def reach(self) -> int:
        return _COVERING_RADIUS + self.distance

    @property
    def replicas(self) -> float:
        """The replication factor: the mean number of anchors within ``reach`` bits of a word."""
        return sum(
            math.comb(self.width, weight) for weight in range(self.reach + 1)
        ) / (1 << self.check_bits)

    def word(self, fingerprint: Column) -> Column:
        return shiftrightunsigned(fingerprint, self.first_bit).bitwiseAND(
            (1 << self.width) - 1
        )

    def flips(self, word: Column) -> Column:
        """Look up by syndrome the XOR masks from ``word`` to each anchor within ``reach``, sorted by Hamming weight."""
        masks_by_syndrome: list[list[str]] = [[] for _ in range(1 << self.check_bits)]
        for weight in range(self.reach + 1):
            for bits in combinations(range(self.width), weight):
                masks_by_syndrome[reduce(xor, map(self._check_column, bits), 0)].append(
                    f"{sum(1 << bit for bit in bits)}L"
                )
        lookup_sql = ", ".join(
            f"array({', '.join(masks)})" for masks in masks_by_syndrome
        )
        return expr(f"array({lookup_sql})")[self._syndrome(word)]

    def _check_column(self, bit: int) -> int:
        return bit % ((1 << self.check_bits) - 1) + 1

    def _syndrome(self, word: Column) -> Column:
        def parity(row: int) -> Column:
            parity_mask = sum(
                1 << bit
                for bit in range(self.width)
                if self._check_column(bit) >> row & 1
            )
            return bit_count(word.bitwiseAND(parity_mask)) % 2

        return sum(parity(row) * (1 << row) for row in range(self.check_bits))


def split_bits(blocks: int, max_distance: int) -> list[BitBlock]:
    """Split the bits into near-equal blocks so that any pair within ``max_distance`` matches on at least one block."""
    if max_distance < 0:
        raise ValueError("The distance cannot be negative")
    if blocks not in _BLOCK_COUNTS:
        raise ValueError(f"The number of blocks must be one of {_BLOCK_COUNTS}")
    bit_ranges = np.array_split(np.arange(_FINGERPRINT_BITS), blocks)[
        : max_distance + 1
    ]
    return [
        BitBlock(int(bits[0]), len(bits), (max_distance - i) // blocks)
        for i, bits in enumerate(bit_ranges)
    ]


def choose_block_count(fingerprint_count: int, max_distance: int) -> int:
    """Return the block count that minimizes total shuffle and comparison cost, assuming unrelated fingerprints."""

    def estimate_cost(block: BitBlock) -> float:
        return block.replicas * (
            _COMPARISONS_PER_REPLICA + fingerprint_count / block.anchors
        )

    return min(
        _BLOCK_COUNTS,
        key=lambda blocks: sum(map(estimate_cost, split_bits(blocks, max_distance))),
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    rows_per_part: int = 16_384,
    blocks: int = 3,
) -> DataFrame:
    """Return edges ``(a, b)`` between the ids of near-duplicates, given distinct ``(id, fingerprint)`` rows.

    The edges yield the same connected components as all pairs within ``max_distance`` bits, but each tile emits at most
    one edge per fingerprint. A skewed anchor with more than ``rows_per_part`` rows is split into parts, which are
    compared pairwise across multiple tasks.
    """
    replicated = replicate_to_tiles(
        with_asymmetric_parts(
            replicate_to_anchors(fingerprints, max_distance, blocks),
            "anchor",
            "at_home",
            rows_per_part,
        )
    )
    tile_keys = ["anchor", "low_part", "high_part"]
    tiles = (
        repartition_by_keys(
            replicated.select(*tile_keys, "id", "fingerprint", "at_home"), tile_keys
        )
        .groupBy(*tile_keys)
        .agg(
            collect_list(struct("id", "fingerprint", "at_home")).alias("members"),
            F.max("at_home").alias("home"),
        )
        .filter("home AND size(members) > 1")
    )
    return tiles.select("members").mapInArrow(
        partial(_find_tile_edges, max_distance=max_distance), "a long, b long"
    )


def replicate_to_anchors(
    fingerprints: DataFrame, max_distance: int, blocks: int = 3
) -> DataFrame:
    """Return one row per fingerprint and ``anchor`` in range. ``at_home`` flags the nearest anchor in each block."""
    block_structs = []
    for i, block in enumerate(split_bits(blocks, max_distance)):
        word = block.word(col("fingerprint"))
        block_structs.append(
            struct((word + (i << 32)).alias("word"), block.flips(word).alias("flips"))
        )
    words = fingerprints.select("id", "fingerprint", inline(array(*block_structs)))
    exploded = words.select(
        "id", "fingerprint", "word", posexplode("flips").alias("rank", "flip")
    )
    return exploded.selectExpr(
        "id", "fingerprint", "word ^ flip AS anchor", "rank = 0 AS at_home"
    )


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten().flatten()
        ids, fingerprints, is_home = (
            field.to_numpy(zero_copy_only=False) for field in members
        )
        roots = ids.copy()
        for start, stop in pairwise(
            sizes_to_offsets(value_sizes(batch["members"])).tolist()
        ):
            indices = start + ids[start:stop].argsort()
            roots[indices] = ids[
                indices[
                    _label_tile_components(
                        fingerprints[indices].view(np.uint64),
                        is_home[indices],
                        max_distance,
                    )
                ]
            ]
        yield pa.record_batch({"a": ids, "b": roots}).filter(ids != roots)


def _label_tile_components(
    fingerprints: np.ndarray, is_home: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each member of a tile with the smallest index in its connected component."""
    labels, (home_indices,) = np.arange(len(fingerprints)), is_home.nonzero()
    batch_size = max(1, _COMPARISON_BATCH_SIZE // len(fingerprints))
    for start in range(0, len(home_indices), batch_size):
        batch_indices = home_indices[start : start + batch_size]
        rows, cols = (
            np.bitwise_count(fingerprints[batch_indices, None] ^ fingerprints)
            <= max_distance
        ).nonzero()
        if len(rows) > len(batch_indices):
            labels = merge_labels(labels, batch_indices[rows], cols)
    return labels
