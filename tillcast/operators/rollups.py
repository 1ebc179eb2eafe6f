"""Roll up raw sales, promotions and customer traffic to product-day and store-day grain.

Duplicate rows are included and strings are compared exactly; deduplication is handled by the validation jobs.
All inputs are aggregated before joining, which avoids join fan-out and the key skew of the raw feeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, lit, min_by

from tillcast.functions.values import sum_or_zero
from tillcast.operators.frames import (
    join_copartitioned,
    get_shuffle_partitions,
    repartition_by_keys,
    repartition_by_size,
    estimate_partition_count,
)

STORE_DAY = ("date", "store_id")
PRODUCT_DAY = ("date", "store_id", "product_id")
SALES_KEY = ("date", "category", "store_id", "product_id")
PROMOTION_DAY = ("date", "product_id")

# Maps source measure names to the column names used downstream.
MODEL_COLUMN_NAMES = {"revenue": "sales", "customer_traffic": "customer_count"}


def all_not_null(columns: Sequence[str]) -> Column:
    """Build a predicate requiring all ``columns`` to be non-null, which can be pushed down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def rename_to_model_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(MODEL_COLUMN_NAMES)


def repartition_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition for per-series windows, like :func:`repartition_by_keys`.

    Series already partitioned by :func:`aggregate_daily_revenue` are not reshuffled.

    A task holds its product series three times: for the partial aggregation, the final aggregation and the sort.
    Partitions therefore get a quarter of the usual rows, which also leaves headroom for series of uneven length.
    """
    if _has_store_and_product_keys(keys) and (
        num_partitions := 4 * estimate_partition_count(df)
    ) > get_shuffle_partitions(df):
        return df.repartition(num_partitions, *keys)
    return repartition_by_keys(df, keys)


def aggregate_daily_revenue(
    sales_df: DataFrame, keys: Sequence[str] = ("store_id",), for_windows: bool = True
) -> DataFrame:
    """Sum revenue as ``sales`` per date and key, so that series length is bounded by the date range.

    Aggregating by store and product barely reduces the row count. In that case ``for_windows`` repartitions by series
    first, so the aggregation and subsequent windows share one shuffle. Coarser grains shrink before the shuffle.
    """
    valid_df = sales_df.filter(all_not_null(SALES_KEY))
    if for_windows and _has_store_and_product_keys(keys):
        valid_df = repartition_series(valid_df, keys)
    return valid_df.groupBy("date", *keys).agg(sum_or_zero("revenue").alias("sales"))


def aggregate_daily_units(sales_df: DataFrame) -> DataFrame:
    """Sum units sold per date, store and product, ignoring category."""
    valid_df = repartition_by_size(
        sales_df.filter(all_not_null(PRODUCT_DAY)), PRODUCT_DAY
    )
    return valid_df.groupBy(*PRODUCT_DAY).agg(
        sum_or_zero("quantity_sold").alias("quantity_sold")
    )


def roll_up_product_days(
    sales_df: DataFrame, partition_keys: Sequence[str] = SALES_KEY
) -> DataFrame:
    """Compute totals and unweighted mean prices per date, category, store and product.

    ``partition_keys`` is the subset of the grouping key used by the next join, so both steps share one shuffle.
    """
    return (
        repartition_by_size(sales_df.filter(all_not_null(SALES_KEY)), partition_keys)
        .groupBy(*SALES_KEY)
        .agg(
            sum_or_zero("quantity_sold").alias("quantity_sold"),
            sum_or_zero("revenue").alias("sales"),
            sum_or_zero("cost").alias("cost"),
            sum_or_zero("profit").alias("profit"),
            avg("discount_percent").alias("discount_percent"),
            avg("unit_price").alias("unit_price"),
        )
    )


def summarize_promotions(promotions_df: DataFrame) -> DataFrame:
    """Return the promotion count, first promotion by ID and maximum discount per product and date."""
    return (
        _truncate_promotion_dates(promotions_df)
        .groupBy(*PROMOTION_DAY)
        .agg(
            count("*").alias("promotion_count"),
            F.min("promotion_id").alias("promotion_id"),
            min_by("discount_percent", "promotion_id").alias("first_discount_percent"),
            F.max("discount_percent").alias("max_discount_percent"),
        )
        .withColumn("has_promotion", lit(1).cast("bigint"))
    )


def summarize_traffic(traffic_df: DataFrame) -> DataFrame:
    """Return the customer count, holiday flag and maximum weather impact per store-day.

    The count is summed over all entrances, and is null if none reported one.
    """
    return (
        traffic_df.filter(all_not_null(STORE_DAY))
        .groupBy(*STORE_DAY)
        .agg(
            F.sum("customer_traffic").alias("customer_count"),
            bool_or("is_holiday").alias("is_holiday"),
            F.max("weather_impact").alias("weather_impact"),
        )
    )


def add_promotion_flag(
    product_days_df: DataFrame, promotions_df: DataFrame
) -> DataFrame:
    """Add ``has_promotion``: 1 if the product had any promotion that day, else 0."""
    promotion_days_df = (
        _truncate_promotion_dates(promotions_df).select(*PROMOTION_DAY).distinct()
    )
    flags_df = promotion_days_df.withColumn("has_promotion", lit(1).cast("bigint"))
    return join_copartitioned(product_days_df, flags_df, PROMOTION_DAY).fillna(
        {"has_promotion": 0}
    )


def add_traffic(daily_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Add the store-day's ``customer_count`` (0 if unknown) and ``is_holiday`` (null if unknown)."""
    partitioned_df = traffic_df.repartition(
        estimate_partition_count(daily_df, traffic_df), *STORE_DAY
    )
    daily_traffic_df = summarize_traffic(partitioned_df).drop("weather_impact")
    return join_copartitioned(daily_df, daily_traffic_df, STORE_DAY).fillna(
        {"customer_count": 0}
    )


def roll_up_store_days(product_days_df: DataFrame) -> DataFrame:
    """Compute totals per date and store. ``has_promotion`` becomes the fraction of sold products on promotion."""
    return (
        repartition_by_size(product_days_df, STORE_DAY)
        .groupBy(*STORE_DAY)
        .agg(
            sum_or_zero("sales").alias("sales"),
            sum_or_zero("quantity_sold").alias("quantity_sold"),
            sum_or_zero("profit").alias("profit"),
            avg("has_promotion").alias("has_promotion"),
        )
    )


def build_training_table(
    sales_df: DataFrame, promotions_df: DataFrame, traffic_df: DataFrame
) -> DataFrame:
    """Build the store-day training table. Traffic is joined last to minimize the join input."""
    store_days_df = roll_up_store_days(
        add_promotion_flag(roll_up_product_days(sales_df, PROMOTION_DAY), promotions_df)
    )
    return add_traffic(store_days_df, traffic_df).select(
        *STORE_DAY,
        "sales",
        "quantity_sold",
        "profit",
        "customer_count",
        "is_holiday",
        "has_promotion",
    )


def _has_store_and_product_keys(keys: Sequence[str]) -> bool:
    return {"store_id", "product_id"} <= set(keys)


def _truncate_promotion_dates(promotions_df: DataFrame) -> DataFrame:
    """Cast ``date`` to a date and drop null keys. Flash promotions have a time of day that would not join to sales."""
    return promotions_df.withColumn("date", col("date").cast("date")).filter(
        all_not_null(PROMOTION_DAY)
    )
