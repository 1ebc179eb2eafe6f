"""Plans for promotions, store events, inventory, and actuals versus planning baselines."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillcast.models.traffic_factors import estimate_traffic_factors
from tillcast.operators import baselines, events, promotions, stock
from tillcast.operators.rollups import (
    PROMOTION_DAY,
    PRODUCT_DAY,
    STORE_DAY,
    aggregate_daily_revenue,
    aggregate_daily_units,
    all_not_null,
    summarize_traffic,
)
from tillcast.plans import PERIOD_END, PERIOD_START
from tillcast.sources.feeds import read_feed


def line_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price online order lines using the product catalog and the promotion active on the order date."""
    return promotions.price_order_lines(
        *_read_feeds(spark, data_dir, "order_lines", "products", "promotions")
    )


def first_promotion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first listed discount, maximum discount and demand factor for each product-day with sales."""
    sales_df, promotions_df = _read_feeds(
        spark, data_dir, "product_sales", "promotions"
    )
    return promotions.add_first_promotion(
        _distinct_keys(sales_df, PRODUCT_DAY), promotions_df
    )


def expand_promotion_calendar(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = PERIOD_START,
    end: datetime.date = PERIOD_END,
) -> DataFrame:
    """Expand the yearly campaign rules into a daily promotion calendar per product."""
    return promotions.promotion_calendar(
        *_read_feeds(spark, data_dir, "campaigns", "campaign_products"), start, end
    )


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's sales on promoted and regular days, reporting observed and assumed lift."""
    return promotions.measure_lift(
        *_read_feeds(spark, data_dir, "product_sales", "promotions")
    )


def expand_store_events(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = PERIOD_START,
    end: datetime.date = PERIOD_END,
) -> DataFrame:
    """Explode each store event into one row per active day within the period."""
    event_days = events.explode_event_days(
        read_feed(spark, data_dir, "store_event_spans"), lit(start), lit(end)
    )
    return event_days.select(
        "event_id", "store_id", "date", "day_number", "event_type", "impact"
    )


def first_store_event_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first listed active event for each store-day in the traffic feed."""
    traffic, event_spans = _read_feeds(
        spark, data_dir, "customer_traffic", "store_event_spans"
    )
    return events.add_first_event(_distinct_keys(traffic, STORE_DAY), event_spans)


def store_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's observed impact on store sales with its declared impact."""
    event_spans, sales = _read_feeds(
        spark, data_dir, "store_event_spans", "product_sales"
    )
    return events.measure_event_impact(event_spans, aggregate_daily_revenue(sales))


def days_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of supply for each inventory snapshot at that day's sales rate."""
    inventory, sales = _read_feeds(spark, data_dir, "inventory", "product_sales")
    return stock.add_days_of_supply(inventory.drop("received_at"), sales)


def last_known_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each product-day with sales to the latest inventory snapshot received before that day."""
    return stock.join_opening_stock_asof(
        *_read_feeds(spark, data_dir, "product_sales", "inventory")
    )


def calendar_grid(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = PERIOD_START,
    end: datetime.date = PERIOD_END,
) -> DataFrame:
    """Densify each store-product series over the period, zero-filling dates without sales."""
    return baselines.densify_calendar(
        read_feed(spark, data_dir, "product_sales"), start, end
    )


def weekday_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store with the weekday planning multiplier."""
    return baselines.add_weekday_index(
        aggregate_daily_revenue(read_feed(spark, data_dir, "product_sales"))
    )


def seasonality_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal and weekday planning multipliers for each product and date with sales."""
    sales, products = _read_feeds(spark, data_dir, "product_sales", "products")
    return baselines.add_weekday_index(
        baselines.add_seasonality_index(_distinct_keys(sales, PROMOTION_DAY), products)
    )


def expected_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare traffic per store-day with a baseline from weekday, holiday, weather and store event factors."""
    return baselines.compare_traffic_to_plan(
        *_read_feeds(spark, data_dir, "customer_traffic", "stores", "store_event_spans")
    )


def expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare units sold per product-day with a baseline from traffic, store size, price, season and promotion."""
    sales, *other_feeds = _read_feeds(
        spark,
        data_dir,
        "product_sales",
        "customer_traffic",
        "stores",
        "products",
        "promotions",
    )
    return baselines.add_planned_demand(aggregate_daily_units(sales), *other_feeds)


def fit_traffic_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit store, weekday and holiday factors to observed traffic, to replace the planning assumptions."""
    fit_result = estimate_traffic_factors(
        summarize_traffic(read_feed(spark, data_dir, "customer_traffic"))
    )
    if not fit_result.converged:
        raise ArithmeticError("The traffic factors did not converge")
    return fit_result.factors


def _read_feeds(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_feed(spark, data_dir, name) for name in names]


def _distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.filter(all_not_null(keys)).select(*keys).distinct()
