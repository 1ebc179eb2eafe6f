"""Drift detection between training data and new data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    std,
    trunc,
    try_divide,
)

from tillcast.functions.values import approx_quantiles
from tillcast.operators.frames import (
    unpivot_numeric_columns,
    aggregate_per_column,
    add_missing_keys,
)
from tillcast.operators.ordering import add_running_totals

MEAN_SHIFT_THRESHOLD = 3
_RELATIVE_TOLERANCE = 1e-12


def compute_training_statistics(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_train``, ``train_mean`` and ``train_std`` per column, so later checks need no raw training data."""
    return aggregate_per_column(
        df,
        columns,
        lambda name: {
            "n_train": count(name),
            "train_mean": avg(name),
            "train_std": std(name),
        },
        by,
    )


def check_mean_shift(
    new_df: DataFrame,
    statistics: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Flag columns whose mean is more than three training standard deviations from the training mean.

    Columns and groups without training statistics are skipped.
    """
    means_df = aggregate_per_column(
        new_df, columns, lambda name: {"n_new": count(name), "new_mean": avg(name)}, by
    )
    # Add a relative tolerance so floating-point error in the mean of a constant column is not flagged as a shift.
    threshold = MEAN_SHIFT_THRESHOLD * col("train_std") + _RELATIVE_TOLERANCE * F.abs(
        "train_mean"
    )
    is_shifted = coalesce(
        F.abs(col("new_mean") - col("train_mean")) > threshold, lit(False)
    )
    return statistics.join(means_df, [*by, "column_name"]).withColumn(
        "shifted", is_shifted
    )


def kolmogorov_smirnov(
    df: DataFrame, columns: Sequence[str], is_new: Column, threshold: float
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic between training and new rows for each column.

    Rows where ``is_new`` is null are excluded from both samples.
    """
    samples_df = df.withColumn("_new", is_new).where(col("_new").isNotNull())
    counts = unpivot_numeric_columns(samples_df, columns, keep=["_new"]).groupBy(
        "column_name", "value"
    )
    counts = counts.agg(
        count_if(~col("_new")).alias("train"), count_if("_new").alias("new")
    )
    cdf_diff = F.abs(
        try_divide("train_so_far", "train_total")
        - try_divide("new_so_far", "new_total")
    )
    ks_df = (
        add_running_totals(counts, ["column_name"], ["value"], ["train", "new"])
        .groupBy("column_name")
        .agg(
            F.sum("train").alias("n_train"),
            F.sum("new").alias("n_new"),
            F.max(cdf_diff).alias("ks_statistic"),
        )
    )
    drift_df = add_missing_keys(ks_df, "column_name", columns).withColumn(
        "drifted", col("ks_statistic") > threshold
    )
    return drift_df.fillna({"n_train": 0, "n_new": 0, "drifted": False})


def monthly_drift(
    df: DataFrame, columns: Sequence[str], threshold: float, num_quantiles: int = 500
) -> DataFrame:
    """Estimate each month's Kolmogorov-Smirnov statistic against all prior months, to within ``2 / num_quantiles``.

    A single pass builds a sketch of evenly spaced quantiles per month, and only the sketches are compared.
    """
    dated_df = df.where(col("date").isNotNull()).withColumn(
        "month_start", trunc("date", "month")
    )
    probabilities = [(index + 0.5) / num_quantiles for index in range(num_quantiles)]

    def build_sketch(name: str) -> dict[str, Column]:
        return {
            "n_month": count(name),
            "quantiles": approx_quantiles(name, probabilities),
        }

    sketches_df = aggregate_per_column(
        dated_df, columns, build_sketch, by=["month_start"]
    ).where(col("n_month") > 0)
    ks_df = sketches_df.groupBy("column_name").applyInPandas(
        _compare_months,
        "column_name string, month_start date, n_month bigint, n_earlier bigint, ks_estimate double",
    )
    return ks_df.withColumn("drifted", col("ks_estimate") > threshold)


def _compare_months(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values("month_start")
    grid = np.unique(np.concatenate(months["quantiles"].to_list()))
    prior_cumulative_counts = np.zeros(len(grid))
    distances = []
    for row_count, quantiles in zip(
        months["n_month"], months["quantiles"], strict=True
    ):
        month_cdf = np.searchsorted(quantiles, grid, side="right") / len(quantiles)
        distances.append(
            np.abs(
                month_cdf
                - prior_cumulative_counts / max(prior_cumulative_counts[-1], 1)
            ).max()
        )
        prior_cumulative_counts += row_count * month_cdf
    months = months.assign(
        n_earlier=months["n_month"].cumsum() - months["n_month"], ks_estimate=distances
    )
    return months.drop(columns="quantiles").iloc[1:]
