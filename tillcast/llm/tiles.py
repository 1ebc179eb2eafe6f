"""Tiling of skewed groups for all-pairs comparison.

A group with more than ``rows_per_part`` rows is hash-partitioned on ``id`` into parts, and each pair of parts forms a
tile. Every pair of rows in the group shares a tile, and a tile holds at most about twice ``rows_per_part`` rows,
regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillcast.operators.frames import join_lookup
from tillcast.sources.scratch import materialize


def count_group_parts(df: DataFrame, group_key: str, rows_per_part: int) -> DataFrame:
    """Count the ``parts`` of groups that need more than one, materialized so the planner knows the result is small."""
    part_counts = df.groupBy(group_key).agg(
        ceil(count("*") / rows_per_part).cast("int").alias("parts")
    )
    return materialize(part_counts.filter("parts > 1"), "crowded")


def with_parts(df: DataFrame, group_key: str, part_counts: DataFrame) -> DataFrame:
    """Add the group's number of ``parts`` and a hash-assigned ``part`` to each row."""
    joined = join_lookup(df, part_counts, [group_key]).withColumn(
        "parts", coalesce("parts", lit(1))
    )
    return joined.withColumn("part", pmod(xxhash64("id"), "parts").cast("int"))


def with_asymmetric_parts(
    df: DataFrame, group_key: str, host_column: str, rows_per_part: int
) -> DataFrame:
    """Assign parts like :func:`with_parts` when only pairs that include a row flagged by ``host_column`` are needed.

    In a skewed group, flagged rows (``hosts``) get the lowest part numbers, and for unflagged rows (``guests``)
    ``parts`` counts only those. A guest row is thus replicated once per host part, regardless of the number of guests.
    """
    is_host = col(host_column)
    counts = df.groupBy(group_key).agg(
        count_if(is_host).alias("hosts"), count_if(~is_host).alias("guests")
    )
    skewed = materialize(
        counts.filter(col("hosts") + col("guests") > rows_per_part), "crowded"
    )
    host_parts, guest_parts = (
        ceil(col(side) / rows_per_part) for side in ("hosts", "guests")
    )
    id_hash = xxhash64("id")
    part = when(is_host, pmod(id_hash, host_parts)).otherwise(
        host_parts + pmod(id_hash, guest_parts)
    )
    parts = when(is_host, host_parts + guest_parts).otherwise(host_parts)
    salted = join_lookup(df, skewed, [group_key]).withColumns(
        {"part": part.cast("int"), "parts": parts.cast("int")}
    )
    return (
        salted.fillna({"part": 0, "parts": 1})
        .filter("parts > 0")
        .drop("hosts", "guests")
    )


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to every tile ``(low_part, high_part)`` that includes its part."""
    paired = df.withColumn("other_part", explode(sequence(lit(0), col("parts") - 1)))
    tile_keys = {
        "low_part": least("part", "other_part"),
        "high_part": greatest("part", "other_part"),
    }
    return paired.withColumns(tile_keys).drop("other_part", "parts")
