"""Queries that monitor data drift and forecast accuracy to detect model degradation."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillcast.jobs.monitoring import check_new_data, save_training_statistics
from tillcast.models.evaluation import daily_alerts, score_stores
from tillcast.operators.baselines import forecast_seasonal_naive
from tillcast.operators.drift import (
    check_mean_shift,
    kolmogorov_smirnov,
    monthly_drift,
    compute_training_statistics,
)
from tillcast.operators.frames import numeric_columns, union_labeled
from tillcast.operators.rollups import STORE_DAY, aggregate_daily_revenue, all_not_null
from tillcast.operators.series import STORE_SALES
from tillcast.plans import MEASURES, TRAINING_CUTOFF
from tillcast.plans.sales import sales_training_table
from tillcast.session import run_together
from tillcast.settings import MonitoringSettings
from tillcast.sources.feeds import read_feed_with_inferred_schema, read_feed
from tillcast.sources.scratch import create_scratch_dir

_MONITORED_FEEDS = ("product_sales", "customer_traffic")
_SHIFT_COLUMNS = (
    "column_name",
    "n_train",
    "n_new",
    "train_mean",
    "train_std",
    "new_mean",
    "shifted",
)


def prediction_data_check(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = TRAINING_CUTOFF,
    statistics_dir: str | None = None,
) -> DataFrame:
    """Save each monitored feed's training statistics, then validate the new data's schema and flag mean shifts."""
    output_dir = statistics_dir or create_scratch_dir(spark, "training-statistics")

    def check(feed: str) -> DataFrame:
        train_df = read_feed(spark, data_dir, feed).filter(col("date") < cutoff)
        save_training_statistics(train_df, MEASURES[feed], f"{output_dir}/{feed}")
        return check_new_data(
            read_feed_with_inferred_schema(spark, data_dir, feed),
            f"{output_dir}/{feed}",
            col("date") >= cutoff,
        )

    return _check_monitored_feeds(spark, check).drop("n_train", "n_new")


def mean_shift_check(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Check each numeric column of the training table for a mean shift since the cutoff."""
    df = sales_training_table(spark, data_dir)
    return _check_shift_since_cutoff(df, numeric_columns(df), cutoff).select(
        *_SHIFT_COLUMNS
    )


def store_mean_shift(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Check each store's visitor counts and weather impact for mean shifts against its own training statistics."""
    traffic = read_feed(spark, data_dir, "customer_traffic").filter(
        all_not_null(STORE_DAY)
    )
    shifts = _check_shift_since_cutoff(
        traffic, MEASURES["customer_traffic"], cutoff, by=["store_id"]
    )
    return shifts.filter((col("n_train") >= 2) & (col("n_new") >= 1)).select(
        "store_id", *_SHIFT_COLUMNS
    )


def ks_drift(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = TRAINING_CUTOFF,
    monitoring: MonitoringSettings = MonitoringSettings(),
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov statistic for each measure, comparing data before and since the cutoff."""

    def compute_drift(feed: str) -> DataFrame:
        df = read_feed(spark, data_dir, feed)
        return kolmogorov_smirnov(
            df, MEASURES[feed], col("date") >= cutoff, monitoring.drift_threshold
        )

    return _check_monitored_feeds(spark, compute_drift)


def approx_ks_drift(
    spark: SparkSession,
    data_dir: str,
    monitoring: MonitoringSettings = MonitoringSettings(),
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic per sales measure, comparing each month with all earlier months."""
    sales = read_feed(spark, data_dir, "product_sales")
    return monthly_drift(sales, MEASURES["product_sales"], monitoring.drift_threshold)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the weekly seasonal naive forecast, the baseline every model must beat, per store and overall."""
    return score_stores(_build_naive_forecast(spark, data_dir))


def daily_metric_alerts(
    spark: SparkSession,
    data_dir: str,
    monitoring: MonitoringSettings = MonitoringSettings(),
) -> DataFrame:
    """Evaluate the weekly seasonal naive forecast per date and flag metrics that breach their alert thresholds."""
    return daily_alerts(_build_naive_forecast(spark, data_dir), monitoring)


def _build_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_seasonal_naive(
        aggregate_daily_revenue(read_feed(spark, data_dir, "product_sales")),
        STORE_SALES,
    )


def _check_shift_since_cutoff(
    rows: DataFrame,
    columns: Sequence[str],
    cutoff: datetime.date,
    by: Sequence[str] = (),
) -> DataFrame:
    train_stats = compute_training_statistics(
        rows.filter(col("date") < cutoff), columns, by
    )
    return check_mean_shift(
        rows.filter(col("date") >= cutoff), train_stats, columns, by
    )


def _check_monitored_feeds(
    spark: SparkSession, check: Callable[[str], DataFrame]
) -> DataFrame:
    results = run_together(spark, (partial(check, feed) for feed in _MONITORED_FEEDS))
    return union_labeled(
        "table_name", dict(zip(_MONITORED_FEEDS, results, strict=True))
    )
