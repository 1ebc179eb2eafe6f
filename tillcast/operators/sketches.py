"""Approximate aggregations using fixed-size sketches, for tables where exact results would need a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillcast.operators.frames import aggregate_per_column, repartition_by_keys
from tillcast.operators.profiling import null_statistics
from tillcast.operators.rollups import all_not_null

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_PRECISION = 14


def estimate_column_profile(df: DataFrame) -> DataFrame:
    """Compute exact null counts and approximate distinct counts for every column in a single pass."""

    def build_aggregates(name: str) -> dict[str, Column]:
        sketch = hll_sketch_agg(when(col(name).isNotNull(), xxhash64(name)), _PRECISION)
        return null_statistics(name) | {
            "approx_unique_values": hll_sketch_estimate(sketch)
        }

    return aggregate_per_column(df, df.columns, build_aggregates)


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values found in at least a ``min_support`` fraction of non-null rows, with ``rows`` and ``total_rows``.

    The first pass finds heavy-hitter candidates using a fixed number of counters, with no false negatives. The second
    pass computes exact counts for those candidates only.
    """
    values_df = df.select(column).filter(col(column).isNotNull())
    candidates = values_df.freqItems([column], min_support / 2).first()[0]
    counts_df = values_df.groupBy(
        when(col(column).isin(candidates), col(column)).alias(column)
    ).count()
    summary_df = counts_df.agg(
        collect_list(struct(column, col("count").alias("rows"))).alias("candidates"),
        F.sum("count").alias("total_rows"),
    )
    frequencies_df = summary_df.select(inline("candidates"), "total_rows")
    return frequencies_df.filter(
        col(column).isNotNull() & (col("rows") / col("total_rows") >= min_support)
    )


def estimate_active_series(
    df: DataFrame, keys: Sequence[str], periods: Sequence[int]
) -> DataFrame:
    """Return each date's ``row_count`` and ``active_<n>d``, the approximate series count over the trailing ``n`` days.

    Builds one sketch per day and merges the sketches, so rows are not rescanned for each overlapping window.
    """
    daily = df.filter(all_not_null(["date", *keys])).groupBy("date")
    daily = daily.agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(*keys), _PRECISION).alias("series"),
    )
    exploded_df = repartition_by_keys(daily, ["date"]).withColumn(
        "age", explode(sequence(lit(0), lit(max(periods) - 1)))
    )
    merged_sketches = {
        period: hll_union_agg(when(col("age") < period, col("series")))
        for period in periods
    }
    active_counts = (
        hll_sketch_estimate(sketch).alias(f"active_{period}d")
        for period, sketch in merged_sketches.items()
    )
    return (
        exploded_df.groupBy(date_add("date", "age").alias("date"))
        .agg(
            F.sum(when(col("age") == 0, col("rows"))).alias("row_count"), *active_counts
        )
        .filter(col("row_count").isNotNull())
    )
