"""Exponential smoothing using cumulative sums, with constant cost per row and no Python UDFs.

Smoothing is a recurrence, ``y = (1 - w) * previous + w * x``, which window functions cannot express directly. It can
be unrolled to ``y = exp(-age) * cumsum(w * x * exp(age))``, where ``age`` is the cumulative sum of ``-ln(1 - w)``.
Because ``exp(age)`` would overflow on a long series, ``age`` is bucketed into epochs. The sum restarts in each epoch
and adds the rescaled total of the previous one. Older values have weights below ``exp(-200)``, which is negligible at
double precision.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    lit,
    log,
    max_by,
    row_number,
    when,
)

from tillcast.operators.frames import columns_with_nulls
from tillcast.operators.ordering import BLOCK, POSITION, OrderedTable
from tillcast.operators.series import Series

_RESCALE_INTERVAL = 200.0


def smoothing_alpha(span: float) -> float:
    """Return the smoothing factor for ``span``, which is the weight of the latest observation."""
    if span <= 1:
        raise ValueError("A smoothing span must be greater than 1")
    return 2 / (span + 1)


def smoothing_memory(span: float) -> int:
    """Return the number of observations after which the initial value's weight is negligible."""
    return math.ceil(-_RESCALE_INTERVAL / math.log1p(-smoothing_alpha(span)))


def add_smoothing(df: DataFrame, series: Series, spans: Sequence[int]) -> DataFrame:
    """Add the exponentially weighted mean ``<target>_ewm_<span>``, initialized with the series' first value.

    Null rows repeat the previous result. Its weight keeps decaying across them, so the next observation gets a higher
    weight than usual.
    """
    if not spans:
        return df
    if series.keys:
        return _smooth(df, series, spans, row_number().over(series.window))
    return smooth_ordered(OrderedTable.sort(df, series.order), series, spans).to_frame()


def smooth_ordered(
    table: OrderedTable, series: Series, spans: Sequence[int]
) -> OrderedTable:
    """Apply :func:`add_smoothing` to a table that already has global row positions."""
    lookback_rows = smoothing_memory(max(spans))
    block_series = series.in_blocks()
    if not columns_with_nulls(table.rows, [series.target]):
        return table.looking_back(
            lookback_rows, lambda blocks: add_smoothing(blocks, block_series, spans)
        )
    # A run of nulls can exceed any block overlap, so smooth the non-null rows separately and then forward-fill.
    is_null = col(series.target).isNull()
    non_null_df = table.rows.filter(~is_null).withColumnsRenamed(
        {POSITION: "_step", BLOCK: "_home"}
    )
    smoothed = OrderedTable.sort(non_null_df, ["_step"]).looking_back(
        lookback_rows, lambda blocks: _smooth(blocks, block_series, spans, col("_step"))
    )
    result = smoothed.to_frame().withColumnsRenamed({"_step": POSITION, "_home": BLOCK})
    result = result.unionByName(table.rows.filter(is_null), allowMissingColumns=True)
    return table.with_rows(result).filled(
        [f"{series.target}_ewm_{span}" for span in spans], backward=False
    )


def _smooth(
    df: DataFrame, series: Series, spans: Sequence[int], step: Column
) -> DataFrame:
    observed_step = when(col(series.target).isNotNull(), step)
    previous_step = F.max("_observed").over(
        series.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    result = df.withColumn("_observed", observed_step).withColumn(
        "_gap", col("_observed") - previous_step
    )
    # Compute all ages first, while the rows are still sorted by the series keys and order columns.
    for span in spans:
        result = _add_age(result, series, span)
    for span in spans:
        result = _add_smoothed(result, series, span)
    return result.drop("_observed", "_gap")


def _add_age(df: DataFrame, series: Series, span: int) -> DataFrame:
    """Add each observation's weight and age.

    ``_gap`` is the number of rows since the previous observation, or null if either observation is missing.
    """
    alpha = smoothing_alpha(span)
    log_decay = col("_gap") * math.log1p(-alpha)
    total_weight = exp(log_decay) + alpha
    age = F.sum(log(total_weight) - log_decay).over(
        series.window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumns(
        {
            f"_weight_{span}": coalesce(alpha / total_weight, lit(1.0)),
            f"_age_{span}": coalesce(age, lit(0.0)),
        }
    )


def _add_smoothed(df: DataFrame, series: Series, span: int) -> DataFrame:
    weight_col = f"_weight_{span}"
    age_col = f"_age_{span}"
    epoch_window = replace(series, keys=(*series.keys, "_epoch")).window.rowsBetween(
        Window.unboundedPreceding, 0
    )
    prev_epoch_window = (
        Window.partitionBy(*series.keys).orderBy("_epoch").rangeBetween(-1, -1)
    )
    scale = exp(col(age_col) - col("_epoch") * _RESCALE_INTERVAL)
    carryover = coalesce(
        max_by("_sum", age_col).over(prev_epoch_window), lit(0.0)
    ) * math.exp(-_RESCALE_INTERVAL)
    return (
        df.withColumn("_epoch", floor(col(age_col) / _RESCALE_INTERVAL))
        .withColumn(
            "_sum",
            F.sum(col(weight_col) * col(series.target) * scale).over(epoch_window),
        )
        .withColumn(f"{series.target}_ewm_{span}", (col("_sum") + carryover) / scale)
        .drop(weight_col, age_col, "_epoch", "_sum")
    )
