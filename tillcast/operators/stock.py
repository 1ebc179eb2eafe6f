"""Inventory metrics and joins between stock counts and sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    lit,
    struct,
)

from tillcast.operators.frames import join_lookup, union_by_name
from tillcast.operators.rollups import PRODUCT_DAY, aggregate_daily_units, all_not_null
from tillcast.operators.series import PRODUCT_SALES


def add_days_of_supply(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Add same-day ``quantity_sold`` and ``days_of_supply`` to each stock count.

    Days of supply assumes a sales rate of at least one unit per day.
    """
    counts = join_lookup(inventory, aggregate_daily_units(sales), PRODUCT_DAY).fillna(
        {"quantity_sold": 0}
    )
    return counts.withColumn(
        "days_of_supply", col("inventory_level") / greatest("quantity_sold", lit(1))
    )


def join_opening_stock_asof(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Join each product-day's units sold to the latest stock count both taken and received before that day.

    The as-of join uses a union and a window instead of matching row pairs. Each count is keyed by the first date it
    is available and unioned with the sales, then a running maximum forward-fills the highest-priority count.
    """
    available_date = date_add(greatest("date", col("received_at").cast("date")), 1)
    counts = _filter_valid_counts(inventory).select(
        available_date.alias("date"),
        *PRODUCT_SALES.keys,
        _stock_count_priority().alias("count"),
    )
    counts = counts.groupBy(*PRODUCT_DAY).agg(F.max("count").alias("count"))
    latest_count = F.max("count").over(PRODUCT_SALES.window)
    timeline = union_by_name([aggregate_daily_units(sales), counts]).withColumn(
        "count", latest_count
    )
    return timeline.filter(col("quantity_sold").isNotNull()).select(
        *PRODUCT_DAY,
        "quantity_sold",
        col("count.date").alias("count_date"),
        bitwise_not("count.inverted_level").alias("inventory_level"),
        datediff("date", "count.date").alias("count_age_days"),
    )


def get_latest_stock_counts(inventory: DataFrame) -> DataFrame:
    """Return the latest stock count for each store and product, with a ``needs_reorder`` flag."""
    latest_counts = (
        _filter_valid_counts(inventory)
        .groupBy(*PRODUCT_SALES.keys)
        .agg(F.max(_stock_count_priority("reorder_point")).alias("count"))
    )
    level = bitwise_not("count.inverted_level")
    return latest_counts.select(
        *PRODUCT_SALES.keys,
        "count.date",
        "count.received_at",
        level.alias("inventory_level"),
        "count.reorder_point",
        coalesce(level <= col("count.reorder_point"), lit(False)).alias(
            "needs_reorder"
        ),
    )


def _filter_valid_counts(inventory: DataFrame) -> DataFrame:
    return inventory.filter(all_not_null([*PRODUCT_DAY, "inventory_level"]))


def _stock_count_priority(*tie_breakers: str) -> Column:
    """Build a sort key whose maximum selects the latest date, then the latest arrival, then the lowest stock level."""
    return struct(
        "date",
        "received_at",
        bitwise_not("inventory_level").alias("inverted_level"),
        *tie_breakers,
    )
