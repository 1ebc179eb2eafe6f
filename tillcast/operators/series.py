"""Time series window features. All windows are row-based, so missing dates do not count as steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    isnan,
    last,
    nth_value,
    reverse,
    row_number,
    try_divide,
    try_multiply,
)

from tillcast.functions.array_statistics import mean_sql, statistic_sql
from tillcast.operators.ordering import BLOCK, POSITION, OrderedTable, add_position


@dataclass(frozen=True)
class Series:
    """A time series specification: the target column, partition keys and sort columns.

    Keyed series are expected to have one row per date, so their length is bounded by the date range. Without keys,
    the whole table is a single series of arbitrary length and is processed in overlapping blocks.
    """

    target: str = "sales"
    keys: tuple[str, ...] = ("store_id",)
    order: tuple[str, ...] = ("date",)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *(asc_nulls_last(name) for name in self.order)
        )

    def end_to_end(self) -> Series:
        """Concatenate all series into one, so that fills, differences and ratios cross series boundaries."""
        return replace(self, keys=(), order=(*self.keys, *self.order))

    def in_blocks(self) -> Series:
        """Return a copy keyed by block and ordered by position, for use in :meth:`OrderedTable.looking_back`."""
        return replace(self, keys=(BLOCK,), order=(POSITION,))


STORE_SALES = Series()
PRODUCT_SALES = Series(keys=("store_id", "product_id"))


def apply_global_window(
    df: DataFrame,
    series: Series,
    lookback: int,
    transform: Callable[[DataFrame, Series], DataFrame],
) -> DataFrame:
    """Apply a keyed window ``transform`` that reads at most ``lookback`` preceding rows to an unkeyed series."""
    table = OrderedTable.sort(df, series.order)
    return table.looking_back(
        lookback, lambda blocks_df: transform(blocks_df, series.in_blocks())
    ).to_frame()


def add_lags(df: DataFrame, series: Series, lags: Sequence[int]) -> DataFrame:
    """Add ``<target>_lag_<k>``, the value ``k`` rows earlier."""
    if not series.keys:
        return apply_global_window(
            df, series, max(lags, default=0), partial(add_lags, lags=lags)
        )
    window = series.window
    return df.withColumns(
        {
            f"{series.target}_lag_{lag}": F.lag(series.target, lag).over(window)
            for lag in lags
        }
    )


def add_rolling(
    df: DataFrame,
    series: Series,
    windows: Sequence[int],
    statistics: Sequence[str],
    include_current: bool = True,
) -> DataFrame:
    """Add ``<target>_rolling_<n>_<statistic>`` over the non-null values of the current and ``n - 1`` preceding rows.

    If ``include_current`` is false, the columns are ``prior_<n>_<statistic>`` and cover the ``n`` preceding rows.

    Spark would re-aggregate the window frame for every row and statistic, and build a hash table for each median.
    Instead, the largest window is collected once and all statistics are computed from its sorted slices.
    """
    if not windows:
        return df
    if not series.keys:
        transform = partial(
            add_rolling,
            windows=windows,
            statistics=statistics,
            include_current=include_current,
        )
        return apply_global_window(df, series, max(windows), transform)
    frame_end, prefix = (
        (0, f"{series.target}_rolling") if include_current else (-1, "prior")
    )
    frame = series.window.rowsBetween(frame_end - max(windows) + 1, frame_end)
    # collect_list drops nulls, so use NaN as a placeholder. Removing it is slow, so only do so when needed.
    latest_first = reverse(
        collect_list(expr(f"coalesce(double(`{series.target}`), double('NaN'))")).over(
            frame
        )
    )
    sorted_values_sql = "sort_array(if(_has_nulls, array_remove(slice(_recent, 1, {0}), double('NaN')), slice(_recent, 1, {0})))"
    values = {f"_values_{n}": expr(sorted_values_sql.format(n)) for n in windows}
    means = {f"_mean_{n}": expr(mean_sql(f"_values_{n}", n)) for n in windows}
    features = {
        f"{prefix}_{n}_{statistic}": expr(
            statistic_sql(statistic, f"_values_{n}", n, f"_mean_{n}")
        )
        for n in windows
        for statistic in statistics
    }
    return (
        df.withColumn("_recent", latest_first)
        .withColumn("_has_nulls", isnan(array_max("_recent")))
        .withColumns(values)
        .withColumns(means)
        .withColumns(features)
        .drop("_recent", "_has_nulls", *values, *means)
    )


def add_trend(df: DataFrame, series: Series) -> DataFrame:
    """Add ``trend``, the zero-based position in the series, and ``trend_squared``."""
    if series.keys:
        indexed_df = df.withColumn(
            "trend", row_number().over(series.window).cast("bigint") - 1
        )
    else:
        indexed_df = add_position(df, series.order, "trend")
    return indexed_df.withColumn("trend_squared", try_multiply("trend", "trend"))


def add_differences(df: DataFrame, series: Series) -> DataFrame:
    """Add ``<target>_velocity`` and ``<target>_acceleration``, the first and second differences."""
    if not series.keys:
        return apply_global_window(df, series, 2, add_differences)
    lag_1, lag_2 = (F.lag(series.target, lag).over(series.window) for lag in (1, 2))
    velocity = col(series.target) - lag_1
    return df.withColumns(
        {
            f"{series.target}_velocity": velocity,
            f"{series.target}_acceleration": velocity - (lag_1 - lag_2),
        }
    )


def add_ratios(df: DataFrame, series: Series, windows: Sequence[int]) -> DataFrame:
    """Add ``target / (rolling mean + 1)`` as both ``<target>_ratio_to_<n>d_avg`` and ``<target>_ratio_to_<n>d``."""
    if not series.keys:
        return apply_global_window(
            df, series, max(windows, default=0), partial(add_ratios, windows=windows)
        )
    target = series.target
    ratios = {
        n: try_divide(target, avg(target).over(series.window.rowsBetween(1 - n, 0)) + 1)
        for n in windows
    }
    return df.withColumns(
        {
            f"{target}_ratio_to_{n}d{suffix}": ratios[n]
            for suffix in ("_avg", "")
            for n in windows
        }
    )


def fill_from_neighbors(
    df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` within each series, then backfill any leading nulls."""
    if not columns:
        return df
    if not series.keys:
        return OrderedTable.sort(df, series.order).filled(columns).to_frame()
    running_window = series.window.rowsBetween(Window.unboundedPreceding, 0)
    forward_filled_df = df.withColumns(
        {name: last(name, ignorenulls=True).over(running_window) for name in columns}
    )
    return fill_leading_nulls(forward_filled_df, series, columns)


def fill_leading_nulls(
    df: DataFrame, series: Series, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls with each keyed series' first non-null value. This backfills leading nulls without a second sort."""
    full_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_values = {
        name: nth_value(name, 1, ignoreNulls=True).over(full_window) for name in columns
    }
    return df.withColumns(
        {
            name: coalesce(name, first_value)
            for name, first_value in first_values.items()
        }
    )
