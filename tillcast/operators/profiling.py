"""Data profiling: null counts, distinct counts, summary statistics, duplicates and range violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    std,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from tillcast.functions.values import sum_or_zero
from tillcast.operators.frames import (
    numeric_columns,
    aggregate_per_column,
    create_small_dataframe,
    repartition_by_size,
    union_by_name,
    union_labeled,
    add_missing_keys,
)
from tillcast.operators.ordering import add_running_totals
from tillcast.operators.outliers import count_iqr_outliers
from tillcast.sources.scratch import materialize

Ranges = Mapping[str, Mapping[str, float]]

# Schema of the numeric-only statistics. Tables without numeric columns still get these fields, as nulls.
_NUMERIC_PROFILE = (
    "column_name string, mean double, std double, min double, max double, outliers long"
)


def null_statistics(column: str) -> dict[str, Column]:
    row_count = count("*")
    null_count = count("*") - count(column)
    return {
        "total_rows": row_count,
        "null_count": null_count,
        "null_percentage": try_divide(null_count, row_count) * 100,
    }


def moments(column: Column | str) -> dict[str, Column]:
    aggregates = {"mean": avg, "std": std, "min": F.min, "max": F.max}
    return {
        name: aggregate(column).cast("double") for name, aggregate in aggregates.items()
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null counts and exact distinct counts for every column from value frequencies.

    Unpivots the table in a single scan, with one value slot per data type. Multiple ``count_distinct`` aggregates
    would shuffle full-width rows.
    """
    dtypes = {field.name: field.dataType for field in df.schema}
    slots = {
        f"slot_{index}": dtype
        for index, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }

    def build_value_struct(name: str) -> Column:
        values = {
            slot: col(name) if dtypes[name] == dtype else lit(None).cast(dtype)
            for slot, dtype in slots.items()
        }
        return struct(
            lit(name).alias("column_name"),
            *(value.alias(slot) for slot, value in values.items()),
        )

    frequencies_df = (
        df.select(inline(array(*map(build_value_struct, dtypes))))
        .groupBy("column_name", *slots)
        .count()
    )
    is_not_null = expr(" OR ".join(f"{slot} IS NOT NULL" for slot in slots))
    stats_df = frequencies_df.groupBy("column_name").agg(
        F.sum("count").alias("total_rows"),
        F.sum(when(~is_not_null, col("count"))).alias("null_count"),
        count_if(is_not_null).alias("unique_values"),
    )
    null_percentage = (try_divide("null_count", "total_rows") * 100).alias(
        "null_percentage"
    )
    all_stats_df = add_missing_keys(stats_df, "column_name", df.columns).fillna(0)
    return all_stats_df.select(
        "column_name", "total_rows", "null_count", null_percentage, "unique_values"
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Compute the mean, sample standard deviation, minimum and maximum of every numeric column."""
    return aggregate_per_column(df, numeric_columns(df), moments)


def add_range_flags(profile_df: DataFrame, ranges: Ranges) -> DataFrame:
    """Add ``below_min`` and ``above_max`` flags to a profile that has each column's ``min`` and ``max``."""

    def get_bound(side: str) -> Column:
        limits = {
            name: float(bounds[side])
            for name, bounds in ranges.items()
            if side in bounds
        }
        return coalesce(
            *(
                when(col("column_name") == name, limit)
                for name, limit in limits.items()
            ),
            lit(None),
        )

    flags = {
        "below_min": col("min") < get_bound("min"),
        "above_max": col("max") > get_bound("max"),
    }
    return profile_df.withColumns(flags).fillna(False, list(flags))


def count_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return one row with ``duplicate_rows``, the number of exact duplicates excluding first occurrences.

    Counts row hashes first, then compares all columns only for rows that share a hash.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*df.columns))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").select("_hash"),
        "shared-hashes",
    )
    counts_df = (
        hashed_df.join(duplicate_hashes_df, "_hash", "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    return counts_df.agg(sum_or_zero(col("_copies") - 1).alias("duplicate_rows"))


def find_duplicate_rows(
    df: DataFrame, arrival_column: str = "received_at", placed_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per duplicate group, ignoring ``arrival_column``, with ``extra_copies`` and first/last arrival.

    Pass high-cardinality partition keys as ``placed_by`` to keep per-task memory bounded as the table grows.
    """
    return (
        (repartition_by_size(df, placed_by) if placed_by else df)
        .groupBy(*(name for name in df.columns if name != arrival_column))
        .agg(
            (count("*") - 1).alias("extra_copies"),
            F.min(arrival_column).alias(f"first_{arrival_column}"),
            F.max(arrival_column).alias(f"last_{arrival_column}"),
        )
        .filter(col("extra_copies") > 0)
    )


def profile_quality(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Build the full, exact quality profile, one row per column. The scan count does not grow with table width."""
    numeric_cols = numeric_columns(df)
    # The quartile computation already produces distinct counts for double columns.
    double_cols = [
        name
        for name in numeric_cols
        if isinstance(df.schema[name].dataType, DoubleType)
    ]
    other_cols = [name for name in df.columns if name not in double_cols]
    partial_profiles = [create_small_dataframe(df.sparkSession, [], _NUMERIC_PROFILE)]
    if other_cols:
        partial_profiles.append(profile_columns(df.select(other_cols)))
    if numeric_cols:
        distinct_count = when(
            col("column_name").isin(double_cols), col("unique_values")
        ).alias("unique_values")
        partial_profiles.append(
            count_iqr_outliers(df, numeric_cols).select(
                "column_name", distinct_count, "outliers"
            )
        )
        partial_profiles.append(
            aggregate_per_column(
                df, numeric_cols, lambda name: null_statistics(name) | moments(name)
            )
        )
    combined_df = union_by_name(partial_profiles)
    profile_df = combined_df.groupBy("column_name").agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )
    return add_range_flags(profile_df, ranges).select(
        "column_name",
        "total_rows",
        count_duplicate_rows(df).scalar().alias("duplicate_rows"),
        "null_count",
        "null_percentage",
        coalesce("unique_values", lit(0)).alias("unique_values"),
        "mean",
        "std",
        "min",
        "max",
        when(col("column_name").isin(numeric_cols), coalesce("outliers", lit(0))).alias(
            "outliers"
        ),
        "below_min",
        "above_max",
    )


def rank_values_by_frequency(dfs_by_column: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's distinct non-null values as strings, with their ``frequency`` and rank (``position``)."""
    value_counts = {
        name: df.filter(col(name).isNotNull())
        .groupBy(name)
        .agg(count("*").alias("frequency"))
        .select(
            col(name).cast("string").alias("value"), "frequency", lit(1).alias("values")
        )
        for name, df in dfs_by_column.items()
    }
    most_frequent_first = [desc("frequency"), "value"]
    ranked_df = add_running_totals(
        union_labeled("column_name", value_counts),
        ["column_name"],
        most_frequent_first,
        ["values"],
    )
    return ranked_df.select(
        "column_name", "value", "frequency", col("values_so_far").alias("position")
    )
