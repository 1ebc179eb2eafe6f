"""Outlier counts based on the interquartile range (IQR) or z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    first,
    floor,
    lit,
    struct,
    when,
)

from tillcast.functions.values import approx_quantiles, sum_or_zero
from tillcast.operators.frames import (
    join_lookup,
    unpivot_numeric_columns,
    aggregate_per_column,
    global_aggregates,
    add_missing_keys,
)
from tillcast.operators.ordering import add_running_totals

IQR_MULTIPLIER = 1.5
Z_SCORE_THRESHOLD = 3
QUARTILES = {"q1": 0.25, "q3": 0.75}


def iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    """Return the inclusive lower and upper bounds for non-outlier values."""
    return q1 - IQR_MULTIPLIER * (q3 - q1), q3 + IQR_MULTIPLIER * (q3 - q1)


def count_iqr_outliers_by_group(
    df: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Return ``n``, ``unique_values``, exact ``q1`` and ``q3``, ``low_outliers`` and ``high_outliers`` per group.

    Spark's exact percentile holds all distinct values of a group in one task's memory. This function derives the
    quartiles from cumulative value counts instead, so it supports groups of any size.
    """
    value = col(column)
    counts_df = (
        df.filter(value.isNotNull()).groupBy(*by, column).agg(count("*").alias("rows"))
    )
    ranked_df = add_running_totals(counts_df, by, [column], ["rows"])
    quartiles_df = ranked_df.groupBy(*by).agg(
        *(
            _interpolate_quantile(value.cast("double"), quantile).alias(name)
            for name, quantile in QUARTILES.items()
        )
    )
    lower_bound, upper_bound = iqr_bounds(col("q1"), col("q3"))
    return (
        join_lookup(
            ranked_df.select(*by, column, "rows"),
            quartiles_df,
            by,
            "inner",
            match_nulls=True,
        )
        .groupBy(*by, "q1", "q3")
        .agg(
            F.sum("rows").alias("n"),
            count("*").alias("unique_values"),
            sum_or_zero(when(value < lower_bound, col("rows"))).alias("low_outliers"),
            sum_or_zero(when(value > upper_bound, col("rows"))).alias("high_outliers"),
        )
    )


def count_iqr_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact quartiles and an ``outliers`` count per column. Empty or all-null columns get null quartiles."""
    stats_df = count_iqr_outliers_by_group(
        unpivot_numeric_columns(df, columns), ["column_name"], "value"
    )
    all_stats_df = add_missing_keys(stats_df, "column_name", columns).fillna(
        0, stats_df.drop("column_name", *QUARTILES).columns
    )
    return all_stats_df.withColumn(
        "outliers", col("low_outliers") + col("high_outliers")
    )


def count_approx_iqr_outliers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate quartiles with a fixed-size sketch, then count values outside the bounds exactly in a second scan."""
    estimates = df.agg(
        *(
            approx_quantiles(name, list(QUARTILES.values())).alias(name)
            for name in columns
        )
    ).first()

    def build_aggregates(name: str) -> dict[str, Column]:
        q1, q3 = (
            lit(quartile).cast("double") for quartile in estimates[name] or (None, None)
        )
        return {
            "n": count(name),
            "q1": q1,
            "q3": q3,
            "outliers": count_if(~col(name).between(*iqr_bounds(q1, q3))),
        }

    return aggregate_per_column(df, columns, build_aggregates)


def count_zscore_outliers(
    df: DataFrame, columns: Sequence[str], threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return ``n``, ``mean``, ``std`` and the ``outliers`` count (absolute z-score above ``threshold``) per column."""
    moments = {
        name: struct(
            avg(name).alias("mean"),
            F.std(name).alias("std"),
            (F.min(name) < F.max(name)).alias("varies"),
        )
        for name in columns
    }

    def build_aggregates(name: str) -> dict[str, Column]:
        mean, std, has_variance = (
            col("_moments")[name][moment] for moment in ("mean", "std", "varies")
        )
        is_outlier = has_variance & (F.abs(col(name) - mean) > threshold * std)
        return {
            "n": count(name),
            "mean": first(mean),
            "std": first(std),
            "outliers": count_if(is_outlier),
        }

    return aggregate_per_column(
        df.withColumn("_moments", global_aggregates(df, moments)),
        columns,
        build_aggregates,
    )


def _interpolate_quantile(value: Column, quantile: float) -> Column:
    """Linearly interpolate between the two values around the zero-based rank ``quantile * (n - 1)``."""
    rank = quantile * (col("rows_total") - 1)

    def get_value_at_rank(integer_rank: Column) -> Column:
        last_rank = col("rows_so_far") - 1
        return F.max(
            when(integer_rank.between(last_rank - col("rows") + 1, last_rank), value)
        )

    lower = get_value_at_rank(floor(rank))
    upper = get_value_at_rank(ceil(rank))
    return lower + (upper - lower) * F.max(rank - floor(rank))
