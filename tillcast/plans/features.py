"""Feature engineering queries for the sales, visitor and order time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.operators.features import (
    add_advanced_features,
    add_cyclical_features,
    add_date_parts,
    add_cross_series_features,
    add_lag_and_rolling_features,
    add_interactions,
    add_period_position,
    add_prior_features,
    add_promotion_weekend,
    add_single_series_features,
    add_standard_features,
)
from tillcast.operators.ordering import add_position
from tillcast.operators.rollups import (
    STORE_DAY,
    aggregate_daily_revenue,
    summarize_traffic,
)
from tillcast.operators.series import (
    PRODUCT_SALES,
    STORE_SALES,
    Series,
    add_differences,
    add_lags,
    add_ratios,
    add_rolling,
    add_trend,
    fill_from_neighbors,
)
from tillcast.operators.smoothing import add_smoothing
from tillcast.plans import SALES_CATEGORIES
from tillcast.plans.sales import store_daily_sales
from tillcast.settings import FeatureSettings
from tillcast.sources.feeds import read_feed

_VISITOR_SERIES = Series(target="customer_count")


def all_features(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return daily store sales with all configured calendar, lag, rolling and cyclical features, filling nulls."""
    return add_standard_features(
        _load_daily_sales(spark, data_dir), STORE_SALES, features
    )


def advanced_features(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return daily store sales with smoothing, trend, difference, ratio and period features."""
    return add_advanced_features(
        _load_sales_with_promotions(spark, data_dir), STORE_SALES, features
    )


def product_series_features(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute all configured lags and rolling statistics per store and product, without filling nulls."""
    return add_lag_and_rolling_features(
        _load_daily_sales(spark, data_dir, PRODUCT_SALES), PRODUCT_SALES, features
    )


def leak_free_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features per store and product from preceding rows only, to prevent target leakage."""
    return add_prior_features(
        _load_daily_sales(spark, data_dir, PRODUCT_SALES), PRODUCT_SALES
    )


def single_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend, lag, rolling and smoothing features, treating all order line quantities as a single series."""
    series = Series(target="quantity", keys=(), order=("ordered_at", "line_id"))
    features = FeatureSettings(
        lags=(1, 7, 30),
        windows=(30,),
        statistics=("mean", "std", "median"),
        ewm_spans=(7,),
    )
    order_lines = read_feed(spark, data_dir, "order_lines").filter(
        col("quantity").isNotNull()
    )
    features_df = add_single_series_features(
        order_lines.select(*series.order, "quantity").distinct(), series, features
    )
    feature_cols = [
        name for name in features_df.columns if name.startswith("quantity_")
    ]
    return features_df.select("line_id", "quantity", "trend", *feature_cols)


def table_scope_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all product series, then fill nulls and compute differences and ratios across series boundaries."""
    sales = _load_daily_sales(spark, data_dir, PRODUCT_SALES)
    features_df = add_cross_series_features(
        sales, PRODUCT_SALES, FeatureSettings(lags=(1, 7, 30))
    )
    sales_cols = [
        name
        for name in features_df.columns
        if name.startswith("sales") and not name.endswith("_avg")
    ]
    return features_df.select(*PRODUCT_SALES.keys, "date", "position", *sales_cols)


def ewm_features(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute exponentially weighted means of each store's visitor counts, carried forward over null counts."""
    return add_smoothing(
        _load_visitor_counts(spark, data_dir), _VISITOR_SERIES, features.ewm_spans
    )


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each store's null visitor counts, then backward-fill any leading nulls."""
    return fill_from_neighbors(
        _load_visitor_counts(spark, data_dir), _VISITOR_SERIES, ["customer_count"]
    )


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store sales with a global row index, ordered by store and date."""
    return add_position(
        _load_daily_sales(spark, data_dir), STORE_SALES.end_to_end().order
    )


def lag_features(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute lags of each store's sales at the configured row offsets."""
    return add_lags(_load_daily_sales(spark, data_dir), STORE_SALES, features.lags)


def rolling_mean(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute rolling means of each store's sales."""
    return add_rolling(
        _load_daily_sales(spark, data_dir), STORE_SALES, features.windows, ["mean"]
    )


def rolling_std(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute rolling sample standard deviations of each store's sales."""
    return add_rolling(
        _load_daily_sales(spark, data_dir), STORE_SALES, features.windows, ["std"]
    )


def rolling_min(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute rolling minimums of each store's sales."""
    return add_rolling(
        _load_daily_sales(spark, data_dir), STORE_SALES, features.windows, ["min"]
    )


def rolling_max(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute rolling maximums of each store's sales."""
    return add_rolling(
        _load_daily_sales(spark, data_dir), STORE_SALES, features.windows, ["max"]
    )


def rolling_median(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute exact rolling medians of each store's sales."""
    return add_rolling(
        _load_daily_sales(spark, data_dir), STORE_SALES, features.windows, ["median"]
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and quadratic trend features from the row index within each store's series."""
    return add_trend(_load_daily_sales(spark, data_dir), STORE_SALES)


def velocity_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first and second differences of each store's sales."""
    return add_differences(_load_daily_sales(spark, data_dir), STORE_SALES)


def ratio_to_rolling_mean(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Compute the ratios of each store's sales to its rolling means."""
    return add_ratios(
        _load_daily_sales(spark, data_dir), STORE_SALES, features.ratio_windows
    )


def date_features(
    spark: SparkSession, data_dir: str, features: FeatureSettings = FeatureSettings()
) -> DataFrame:
    """Return daily store sales with the configured date parts."""
    return add_date_parts(_load_daily_sales(spark, data_dir), features.date_parts)


def holiday_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic feed's store-days with the optional date parts.

    ``is_holiday`` comes from the US federal holiday calendar rather than the feed's own flag.
    """
    store_days = _load_visitor_counts(spark, data_dir).select(*STORE_DAY)
    return add_date_parts(store_days, ("day", "dayofyear", "weekofyear", "is_holiday"))


def cyclical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store sales with sine and cosine encodings of month, day and day of week."""
    return add_cyclical_features(_load_daily_sales(spark, data_dir))


def period_position_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store sales with each date's position within its month and quarter."""
    return add_period_position(_load_daily_sales(spark, data_dir))


def promotion_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily store sales with the interaction between promotion share and the weekend flag."""
    return add_promotion_weekend(_load_sales_with_promotions(spark, data_dir))


def categorical_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise interaction features of store, product and category for each sales row."""
    sales = read_feed(spark, data_dir, "product_sales").select(
        "date", *SALES_CATEGORIES
    )
    return add_interactions(sales, SALES_CATEGORIES)


def _load_daily_sales(
    spark: SparkSession, data_dir: str, series: Series = STORE_SALES
) -> DataFrame:
    return aggregate_daily_revenue(
        read_feed(spark, data_dir, "product_sales"), series.keys
    )


def _load_sales_with_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_daily_sales(spark, data_dir).select(
        *STORE_DAY, "sales", "has_promotion"
    )


def _load_visitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_traffic(read_feed(spark, data_dir, "customer_traffic")).select(
        *STORE_DAY, "customer_count"
    )
