"""Calendar features and feature pipelines built from the time series operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, row_number

from tillcast.functions.array_statistics import SINGLE_VALUE_STATISTICS
from tillcast.functions.dates import (
    DATE_PARTS,
    encode_cyclical_parts,
    is_weekend,
    period_position_features,
)
from tillcast.functions.values import to_category_label
from tillcast.operators.encoding import impute_with_means
from tillcast.operators.frames import (
    columns_with_nulls,
    numeric_columns,
    repartition_by_keys,
)
from tillcast.operators.ordering import OrderedTable
from tillcast.operators.rollups import repartition_series
from tillcast.operators.series import (
    Series,
    add_differences,
    add_lags,
    add_ratios,
    add_rolling,
    add_trend,
    fill_from_neighbors,
    fill_leading_nulls,
    apply_global_window,
)
from tillcast.operators.smoothing import add_smoothing, smooth_ordered, smoothing_memory
from tillcast.settings import FeatureSettings

PRIOR_FEATURES = FeatureSettings(
    windows=(7, 30), statistics=("mean", "std", "median"), ewm_spans=(7,)
)


def add_date_parts(
    df: DataFrame, parts: Sequence[str], date_col: str = "date"
) -> DataFrame:
    """Add the given date ``parts``, overwriting columns with the same name."""
    unknown = [part for part in parts if part not in DATE_PARTS]
    if unknown:
        raise ValueError(
            f"Unknown date parts {', '.join(unknown)}; choose from {', '.join(DATE_PARTS)}"
        )
    return df.withColumns(
        {part: DATE_PARTS[part](col(date_col).cast("date")) for part in parts}
    )


def add_cyclical_features(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add sine and cosine encodings of the month, day of month and day of week."""
    return df.withColumns(encode_cyclical_parts(col(date_col).cast("date")))


def add_period_position(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns(period_position_features(col(date_col).cast("date")))


def add_promotion_weekend(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Add ``promotion_weekend``: ``has_promotion`` on weekends, otherwise 0. No-op if ``has_promotion`` is absent."""
    if "has_promotion" not in df.columns:
        return df
    return df.withColumn(
        "promotion_weekend",
        col("has_promotion") * is_weekend(col(date_col)).cast("int"),
    )


def add_interactions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<a>_<b>_interaction`` for each pair of ``columns`` by concatenating their labels with an underscore."""
    labels = {name: to_category_label(df.schema[name]) for name in columns}
    return df.withColumns(
        {
            f"{a}_{b}_interaction": concat_ws("_", labels[a], labels[b])
            for a, b in combinations(columns, 2)
        }
    )


def add_lag_and_rolling_features(
    df: DataFrame, series: Series, settings: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Add the configured lags and rolling statistics using a single shuffle and sort."""

    def add_features(input_df: DataFrame, spec: Series) -> DataFrame:
        return add_rolling(
            add_lags(input_df, spec, settings.lags),
            spec,
            settings.windows,
            settings.statistics,
        )

    if series.keys:
        return add_features(repartition_series(df, series.keys), series)
    return apply_global_window(df, series, _get_max_lookback(settings), add_features)


def add_standard_features(
    df: DataFrame,
    series: Series,
    settings: FeatureSettings = FeatureSettings(),
    categorical_cols: Sequence[str] = (),
    across_series: bool = False,
) -> DataFrame:
    """Add calendar, lag, rolling, cyclical and interaction features, and impute nulls.

    Null lag and rolling features are filled from neighboring rows in the same series or, with ``across_series``, in
    all series concatenated. Nulls in numeric input columns get the column mean. The target is never imputed.
    """
    date_col = series.order[0]
    cols_with_nulls = columns_with_nulls(
        df, numeric_columns(df.drop(*series.keys, *series.order))
    )
    impute_cols = [name for name in cols_with_nulls if name != series.target]
    calendar_df = add_date_parts(
        impute_with_means(df, impute_cols), settings.date_parts, date_col
    )
    features_df = add_lag_and_rolling_features(calendar_df, series, settings)
    fill_cols, scope = _get_added_columns(features_df, calendar_df), (
        series.end_to_end() if across_series else series
    )
    fill_fn = fill_from_neighbors
    if series.target not in cols_with_nulls:
        # If the target has no nulls, only features that need multiple rows are null, and only at the start of a series.
        fill_cols = [
            name for name in fill_cols if not name.endswith(SINGLE_VALUE_STATISTICS)
        ]
        fill_fn = fill_leading_nulls if scope.keys else fill_from_neighbors
    return add_interactions(
        add_cyclical_features(fill_fn(features_df, scope, fill_cols), date_col),
        categorical_cols,
    )


def add_advanced_features(
    df: DataFrame,
    series: Series,
    settings: FeatureSettings = FeatureSettings(),
    across_series: bool = False,
) -> DataFrame:
    """Add smoothing, trend, difference, ratio and period features.

    With ``across_series``, differences and ratios are computed over all series concatenated.
    """
    date_col = series.order[0]
    scope = series.end_to_end() if across_series else series
    features_df = (
        (repartition_by_keys(df, series.keys) if series.keys else df)
        .transform(add_trend, series)
        .transform(add_differences, scope)
        .transform(add_ratios, scope, settings.ratio_windows)
    )
    ewm_df = add_smoothing(features_df, series, settings.ewm_spans)
    reordered_df = ewm_df.select(
        *df.columns,
        *_get_added_columns(ewm_df, features_df),
        *_get_added_columns(features_df, df),
    )
    return add_promotion_weekend(add_period_position(reordered_df, date_col), date_col)


def add_prior_features(
    df: DataFrame, series: Series, settings: FeatureSettings = PRIOR_FEATURES
) -> DataFrame:
    """Add features to keyed series using only preceding rows, and drop rows without a full lookback window.

    This avoids target leakage from rolling windows that include the current row and from backfilling.
    """
    lag_1, lag_2 = (F.lag(series.target, lag).over(series.window) for lag in (1, 2))
    temp_cols = {
        "prior": lag_1,
        "_velocity": lag_1 - lag_2,
        "_row": row_number().over(series.window),
    }
    return (
        repartition_series(df, series.keys)
        .withColumns(temp_cols)
        .transform(add_lags, series, settings.lags)
        .transform(
            add_rolling,
            series,
            settings.windows,
            settings.statistics,
            include_current=False,
        )
        .transform(add_smoothing, replace(series, target="prior"), settings.ewm_spans)
        .filter(col("_row") > _get_max_lookback(settings))
        .withColumn("prior_velocity", col("_velocity"))
        .drop(*temp_cols)
    )


def add_single_series_features(
    df: DataFrame, series: Series, settings: FeatureSettings
) -> DataFrame:
    """Add ``trend``, lags, rolling statistics and smoothing to a single-series DataFrame, sorting it only once."""
    table, block_series, spans = (
        OrderedTable.sort(df, series.order),
        series.in_blocks(),
        settings.ewm_spans,
    )
    if spans and columns_with_nulls(table.rows, [series.target]):
        table, spans = smooth_ordered(table, series, spans), ()
    table = table.looking_back(
        max([_get_max_lookback(settings), *map(smoothing_memory, spans)]),
        lambda blocks: add_smoothing(
            add_lag_and_rolling_features(blocks, block_series, settings),
            block_series,
            spans,
        ),
    )
    return table.to_frame("trend")


def add_cross_series_features(
    df: DataFrame, series: Series, settings: FeatureSettings
) -> DataFrame:
    """Concatenate all series and add ``position``, lags filled across series, and cross-series differences and ratios.

    Intended for models trained on features computed over a single sorted, ungrouped table.
    """
    lagged_df = add_lags(df, series, settings.lags)
    block_series = series.in_blocks()
    table = OrderedTable.sort(lagged_df, series.end_to_end().order).looking_back(
        max(2, *settings.ratio_windows),
        lambda blocks: add_ratios(
            add_differences(blocks, block_series), block_series, settings.ratio_windows
        ),
    )
    return table.filled(_get_added_columns(lagged_df, df)).to_frame("position")


def _get_added_columns(output_df: DataFrame, input_df: DataFrame) -> list[str]:
    return [name for name in output_df.columns if name not in input_df.columns]


def _get_max_lookback(settings: FeatureSettings) -> int:
    return max((*settings.lags, *settings.windows), default=0)
