"""Date coverage and gap detection for a table or its individual series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lit,
    timestamp_diff,
    when,
)
from pyspark.sql.types import DateType

from tillcast.operators.rollups import all_not_null

_MICROSECONDS_PER_DAY = 86_400_000_000


def date_span(df: DataFrame, date: str = "date") -> DataFrame:
    """Return a single row with ``start_date``, ``end_date`` and the number of full ``days`` between them."""
    return df.agg(*_span_columns(df, date, F.min(date), F.max(date)))


def find_gaps(df: DataFrame, keys: Sequence[str] = (), date: str = "date") -> DataFrame:
    """Return one row per gap longer than a day, with ``last_date_before``, ``gap_end`` and integer ``gap_days``."""
    gaps_df = _daily_intervals(df, keys, date).filter(col("step") > 1)
    return gaps_df.select(
        *keys,
        col("previous").cast("date").alias("last_date_before"),
        col("day").alias("gap_end"),
        col("step").cast("int").alias("gap_days"),
    )


def summarize_gaps(
    df: DataFrame, keys: Sequence[str] = (), date: str = "date"
) -> DataFrame:
    """Return the ``gap_count``, ``max_gap_days`` (0 if there are no gaps) and date range of each series."""
    gap_days = when(col("step") > 1, col("step").cast("int"))
    return (
        _daily_intervals(df, keys, date)
        .groupBy(*keys)
        .agg(
            count(gap_days).alias("gap_count"),
            coalesce(F.max(gap_days), lit(0)).alias("max_gap_days"),
            *_span_columns(df, date, F.min("first"), F.max("last")),
        )
    )


def _daily_intervals(df: DataFrame, keys: Sequence[str], date: str) -> DataFrame:
    """Return one row per series and day, with the days elapsed since the previous record in the series.

    Gaps are longer than a day, so only each day's min and max timestamps are needed. This limits each window
    partition to one row per calendar day.
    """
    daily = df.filter(all_not_null([*keys, date])).groupBy(
        *keys, col(date).cast("date").alias("day")
    )
    daily = daily.agg(F.min(date).alias("first"), F.max(date).alias("last"))
    previous = lag("last").over(Window.partitionBy(*keys).orderBy("day"))
    return daily.withColumns(
        {"previous": previous, "step": _days_between(df, date, previous, col("first"))}
    )


def _span_columns(df: DataFrame, date: str, start: Column, end: Column) -> list[Column]:
    days = _days_between(df, date, start, end).cast("int")
    return [
        start.cast("date").alias("start_date"),
        end.cast("date").alias("end_date"),
        days.alias("days"),
    ]


def _days_between(df: DataFrame, date: str, start: Column, end: Column) -> Column:
    if isinstance(df.schema[date].dataType, DateType):
        return datediff(end, start)
    return timestamp_diff("MICROSECOND", start, end) / _MICROSECONDS_PER_DAY
