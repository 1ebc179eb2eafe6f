"""Operators for store events, such as closures and renovations, that cover a date range.

Date ranges are exploded into daily rows to allow an equi-join. A range join would compare every event with every
date for the same store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tillcast.functions.dates import dates_between, to_epoch_day
from tillcast.functions.metrics import ZERO_AMOUNT
from tillcast.functions.values import sum_or_zero
from tillcast.operators.frames import join_lookup
from tillcast.operators.rollups import STORE_DAY
from tillcast.sources.scratch import materialize


def explode_event_days(
    events: DataFrame, start: Column, end: Column, lookback_days: int = 0
) -> DataFrame:
    """Return one row per event and ``date``, clipped to ``start`` and ``end``. ``day_number`` is 1 on ``start_date``.

    ``lookback_days`` includes that many days before each event, with a ``day_number`` of 0 or less.
    """
    event_start = to_epoch_day("start_date")
    first_day = greatest(event_start - lookback_days, to_epoch_day(start))
    last_day = least(event_start + col("duration") - 1, to_epoch_day(end))
    exploded_df = _filter_valid_spans(events).withColumn(
        "date", explode(dates_between(first_day, last_day))
    )
    return exploded_df.withColumn("day_number", datediff("date", "start_date") + 1)


def add_first_event(store_days: DataFrame, events: DataFrame) -> DataFrame:
    """Add each store-day's ``event_count``, and the ID, type and traffic ``event_factor`` of its lowest-ID event."""
    daily_events_df = (
        _explode_within_store_dates(events, store_days)
        .groupBy(*STORE_DAY)
        .agg(
            count("*").alias("event_count"),
            F.min(struct("event_id", "event_type", "impact")).alias("first"),
        )
    )
    return store_days.join(daily_events_df, list(STORE_DAY), "left").select(
        *store_days.columns,
        coalesce("event_count", lit(0)).alias("event_count"),
        "first.event_id",
        "first.event_type",
        (1 + coalesce("first.impact", lit(0.0))).alias("event_factor"),
    )


def measure_event_impact(
    events: DataFrame, store_days: DataFrame, baseline_days: int = 28
) -> DataFrame:
    """Return the store's mean daily ``sales`` during and before each event, with the declared and observed impact."""
    store_days = materialize(store_days.select(*STORE_DAY, "sales"), "store-days")
    exploded_df = _explode_within_store_dates(events, store_days, baseline_days).select(
        "event_id", *STORE_DAY, "day_number"
    )
    in_event = col("day_number") > 0
    sales = col("sales")
    totals_df = (
        join_lookup(exploded_df, store_days, STORE_DAY, "inner")
        .groupBy("event_id")
        .agg(
            sum_or_zero(when(in_event, sales)).alias("during"),
            sum_or_zero(when(~in_event, sales)).alias("before"),
        )
    )
    event_mean = coalesce("during", lit(0.0)) / col("duration")
    baseline_mean = coalesce("before", lit(0.0)) / baseline_days
    return (
        _filter_valid_spans(events)
        .join(totals_df, "event_id", "left")
        .select(
            "event_id",
            "store_id",
            "event_type",
            col("impact").alias("declared_impact"),
            event_mean.alias("sales_during"),
            baseline_mean.alias("sales_before"),
            when(baseline_mean >= ZERO_AMOUNT, event_mean / baseline_mean - 1).alias(
                "observed_impact"
            ),
        )
    )


def _filter_valid_spans(events: DataFrame) -> DataFrame:
    return events.filter(col("start_date").isNotNull() & (col("duration") > 0))


def _explode_within_store_dates(
    events: DataFrame, store_days: DataFrame, lookback_days: int = 0
) -> DataFrame:
    """Explode events within each store's date range, so an extreme duration cannot generate millions of rows."""
    bounds_df = store_days.groupBy("store_id").agg(
        F.min("date").alias("opened"), F.max("date").alias("closed")
    )
    return explode_event_days(
        join_lookup(events, bounds_df, ["store_id"], "inner"),
        col("opened"),
        col("closed"),
        lookback_days,
    )
