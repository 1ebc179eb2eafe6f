"""Baselines that need no trained model: rule-based plans, naive forecasts and calendar densification."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tillcast.functions.demand import (
    planned_demand,
    planned_visitors,
    season_factor,
    weekday_factor,
)
from tillcast.functions.values import array_sum, sum_or_zero
from tillcast.operators.events import add_first_event
from tillcast.operators.frames import join_lookup, repartition_by_size
from tillcast.operators.promotions import add_first_promotion
from tillcast.operators.rollups import (
    PRODUCT_DAY,
    STORE_DAY,
    all_not_null,
    repartition_series,
    summarize_traffic,
)
from tillcast.operators.series import PRODUCT_SALES, Series


def densify_calendar(
    sales: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return one row per date in the range for every store-product pair in ``sales``, zero-filling missing dates.

    Each sales date is exploded into the missing dates after it, which avoids joining or shuffling the large output.
    """
    date, start_date = col("date"), lit(start)
    in_range = date.between(start, end)
    # Map out-of-range sales to a zero row on the start date so their series still appears in the output.
    daily_df = (
        repartition_by_size(sales.filter(all_not_null(PRODUCT_DAY)), PRODUCT_SALES.keys)
        .groupBy(
            when(in_range, date).otherwise(start_date).alias("date"),
            *PRODUCT_SALES.keys,
        )
        .agg(
            sum_or_zero(when(in_range, col("quantity_sold"))).alias("quantity_sold"),
            sum_or_zero(when(in_range, col("revenue"))).alias("sales"),
            bool_or(in_range).alias("observed"),
        )
    )
    fill_bounds = {
        "first": when(
            lag(date).over(PRODUCT_SALES.window).isNull(), start_date
        ).otherwise(date),
        "last": coalesce(date_sub(lead(date).over(PRODUCT_SALES.window), 1), lit(end)),
    }
    ranges_df = daily_df.withColumns(fill_bounds)
    dense_df = ranges_df.withColumn("day", explode(sequence("first", "last")))
    is_source_date = col("day") == date
    return dense_df.select(
        col("day").alias("date"),
        *PRODUCT_SALES.keys,
        *(
            when(is_source_date, col(name)).otherwise(0).alias(name)
            for name in ("quantity_sold", "sales")
        ),
        (is_source_date & col("observed")).alias("observed"),
    )


def add_weekday_index(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday_index", weekday_factor(col("date")))


def add_seasonality_index(product_days: DataFrame, products: DataFrame) -> DataFrame:
    """Add the seasonal multiplier for each row's product, defaulting to 1 for unknown products."""
    joined_df = join_lookup(
        product_days, products.select("product_id", "seasonality"), ["product_id"]
    )
    index = season_factor(col("date"), col("seasonality"))
    return joined_df.withColumn("seasonality_index", index).drop("seasonality")


def compare_traffic_to_plan(
    traffic: DataFrame, stores: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ``customer_count`` and ``expected_traffic`` per store-day. The latter is null for stores with no plan."""
    daily_df = add_first_event(summarize_traffic(traffic), events)
    daily_df = join_lookup(
        daily_df, stores.select("store_id", "base_traffic"), ["store_id"]
    )
    expected = planned_visitors(
        col("base_traffic"), col("date"), col("weather_impact"), col("event_factor")
    )
    return daily_df.select(
        *STORE_DAY, "customer_count", expected.alias("expected_traffic")
    ).fillna({"customer_count": 0})


def add_planned_demand(
    product_days: DataFrame,
    traffic: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    promotions: DataFrame,
) -> DataFrame:
    """Add ``demand_rate`` and integer ``expected_quantity``, both null if traffic, store size or price is missing."""
    store_traffic_df = join_lookup(
        summarize_traffic(traffic), stores.select("store_id", "size"), ["store_id"]
    )
    joined_df = join_lookup(
        product_days,
        store_traffic_df.select(*STORE_DAY, "customer_count", "size"),
        STORE_DAY,
    )
    joined_df = join_lookup(
        joined_df, products.select("product_id", "price", "seasonality"), ["product_id"]
    )
    season = season_factor(col("date"), col("seasonality"))
    rate = planned_demand(
        col("customer_count"),
        col("size"),
        col("price"),
        season,
        col("promotion_factor"),
    )
    demand_df = add_first_promotion(joined_df, promotions).select(
        *product_days.columns, rate.alias("demand_rate")
    )
    expected_quantity = when(col("demand_rate") < 0, 0).otherwise(
        col("demand_rate").try_cast("bigint")
    )
    return demand_df.withColumn("expected_quantity", expected_quantity)


def forecast_seasonal_naive(df: DataFrame, series: Series) -> DataFrame:
    """Use the target from exactly seven calendar days earlier as the ``prediction``, dropping rows without one."""
    week_ago_window = (
        Window.partitionBy(*series.keys).orderBy(unix_date("date")).rangeBetween(-7, -7)
    )
    return df.withColumn(
        "prediction", F.max(series.target).over(week_ago_window)
    ).dropna(subset=["prediction"])


def forecast_rolling_mean(
    df: DataFrame, series: Series, steps: int, window: int = 7
) -> DataFrame:
    """Forecast each series ``steps`` days ahead with a recursive rolling mean that includes earlier forecasts."""
    recency_rank = row_number().over(
        Window.partitionBy(*series.keys).orderBy(desc("date"))
    )
    latest_df = (
        repartition_series(df, series.keys)
        .withColumn("_age", recency_rank)
        .filter(col("_age") <= window)
    )
    recent = sort_array(
        collect_list(struct("date", col(series.target).cast("double").alias("value")))
    )["value"]
    history_df = latest_df.groupBy(*series.keys).agg(
        F.max("date").alias("last_date"), recent.alias("recent")
    )

    def append_forecast(values: Column, _step: Column) -> Column:
        size = least(F.size(values), lit(window))
        mean = array_sum(F.slice(values, -size, size)) / size
        # Clamp the mean so floating-point error cannot push it outside the range of the input values.
        return array_append(
            values, least(greatest(mean, array_min("recent")), array_max("recent"))
        )

    extended = aggregate(sequence(lit(1), lit(steps)), col("recent"), append_forecast)
    forecasts_df = history_df.select(
        "*", posexplode(F.slice(extended, -steps, steps)).alias("index", "forecast")
    )
    step = col("index") + 1
    forecast_date = date_add("last_date", step).alias("forecast_date")
    return forecasts_df.select(
        *series.keys, step.alias("step"), forecast_date, "forecast"
    )
