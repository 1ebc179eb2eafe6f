"""Streaming jobs that maintain the latest features and forecasts per series from out-of-order sales.

Each series retains only its tail: a fixed number of its most recent days. The input is append-only, so an evicted day
can never re-enter the tail, and late data older than the tail affects only the day count.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_size,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    element_at,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    size,
    sort_array,
    struct,
    try_element_at,
)
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.values import array_sum
from tillcast.models.forecaster import Forecaster
from tillcast.models.inputs import HISTORY_ROWS, add_model_inputs
from tillcast.operators.rollups import SALES_KEY, aggregate_daily_revenue, all_not_null
from tillcast.operators.series import PRODUCT_SALES, STORE_SALES
from tillcast.operators.smoothing import smoothing_alpha
from tillcast.settings import StreamSettings
from tillcast.sources.feeds import create_empty_feed
from tillcast.sources.versioned import KeyedTable, VersionedTable, shard_by_month
from tillcast.streaming.batches import marking_new, start_foreach_batch


class SeriesTailStream(ABC):
    """Base class for streams that maintain per-series state in ``tails`` and derived output in ``table``.

    The state consists of ``day_count`` and ``tail``, an array of the most recent dates and their sales.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, keys: Sequence[str], tail_rows: int
    ):
        self.output_dir = output_dir
        self.keys = list(keys)
        self.tail_rows = tail_rows
        self.tails = KeyedTable(spark, f"{output_dir}/tails", keys)
        self.table = KeyedTable(spark, f"{output_dir}/latest", keys)
        self.seen = VersionedTable(spark, f"{output_dir}/seen_days", shard_by_month())

    def start(
        self, sales_df: DataFrame, settings: StreamSettings = StreamSettings()
    ) -> StreamingQuery:
        valid_df = sales_df.filter(all_not_null(SALES_KEY)).select(
            *SALES_KEY, "revenue"
        )
        return start_foreach_batch(
            valid_df, self.apply_batch, self.output_dir, settings
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = aggregate_daily_revenue(batch_df, self.keys, for_windows=False)
        with marking_new(
            totals_df, ("date", *self.keys), self.seen, batch_id
        ) as daily_df:
            updates_df = daily_df.groupBy(*self.keys).agg(
                count_if("is_new").alias("day_count"),
                _array_tail(
                    sort_array(collect_list(struct("date", "sales"))), self.tail_rows
                ).alias("tail"),
            )
            self.tails.merge(batch_id, updates_df, self._extend)
            self.table.upsert(
                batch_id,
                self.describe(
                    self.tails.read_keys(daily_df.select(*self.keys).distinct())
                ),
            )

    @abstractmethod
    def describe(self, tails_df: DataFrame) -> DataFrame:
        """Compute the row to write to ``table`` for each series in ``tails_df``."""

    def _extend(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        joined_df = existing_df.alias("old").join(
            updates_df.alias("new"), self.keys, "full"
        )
        old_sales, new_sales = (
            map_from_entries(f"{side}.tail") for side in ("old", "new")
        )
        sales_by_date = map_zip_with(
            old_sales, new_sales, lambda _, left, right: _null_safe_add(left, right)
        )
        merged_tail = sort_array(
            map_entries(sales_by_date).cast("array<struct<date: date, sales: double>>")
        )
        return joined_df.select(
            *self.keys,
            _null_safe_add(col("old.day_count"), col("new.day_count")).alias(
                "day_count"
            ),
            coalesce(
                _array_tail(merged_tail, self.tail_rows), "old.tail", "new.tail"
            ).alias("tail"),
        )


class SeriesFeatureStream(SeriesTailStream):
    """Maintains the latest features for each store and product in ``table``."""

    # Older rows have a combined weight below 1e-31 in the exponentially weighted moving average.
    _TAIL_ROWS = 256

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir, PRODUCT_SALES.keys, self._TAIL_ROWS)

    def describe(self, tails_df: DataFrame) -> DataFrame:
        sales = col("tail.sales")
        alpha = smoothing_alpha(7)
        ewma = aggregate(sales, sales[0], lambda acc, x: (1 - alpha) * acc + alpha * x)
        rolling_means = {
            n: array_sum(_array_tail(sales, n)) / least(size(sales), lit(n))
            for n in (7, 30)
        }
        return tails_df.select(
            *self.keys,
            "day_count",
            element_at("tail.date", -1).alias("last_date"),
            element_at(sales, -1).alias("last_sales"),
            try_element_at(sales, lit(-8)).alias("sales_lag_7"),
            *(
                mean.alias(f"sales_rolling_{n}_mean")
                for n, mean in rolling_means.items()
            ),
            ewma.alias("sales_ewm_7"),
        )


class ForecastStream(SeriesTailStream):
    """Maintains each store's sales forecast for the day after its latest sales date in ``table``, using a saved model.

    The model must have been trained on sales alone, since the stream retains no other measure.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model_path: str):
        super().__init__(spark, output_dir, STORE_SALES.keys, HISTORY_ROWS)
        self.forecaster = Forecaster.load(spark, model_path)
        empty_df = add_model_inputs(
            aggregate_daily_revenue(create_empty_feed(spark, "product_sales")),
            STORE_SALES,
        )
        missing_cols = [
            name for name in self.forecaster.input_types if name not in empty_df.columns
        ]
        if missing_cols:
            raise ValueError(
                f"A stream needs a model of sales alone, but this one also uses {', '.join(missing_cols)}"
            )

    def describe(self, tails_df: DataFrame) -> DataFrame:
        """Forecast next-day sales for each store.

        The tail and a placeholder row for the next day go through the same feature code as in training, which prevents
        training-serving skew.
        """
        latest = element_at("tail", -1)
        next_day = struct(
            date_add(latest["date"], 1).alias("date"),
            lit(None).cast("double").alias("sales"),
        )
        daily_df = tails_df.select(
            *self.keys,
            col("day_count").alias("history_days"),
            latest["date"].alias("last_date"),
            latest["sales"].alias("last_sales"),
            inline(array_append("tail", next_day)),
        )
        scored_df = self.forecaster.predict(
            add_model_inputs(daily_df, STORE_SALES).filter(
                col("date") > col("last_date")
            )
        )
        return scored_df.select(
            *self.keys,
            "history_days",
            "last_date",
            "last_sales",
            col("date").alias("forecast_date"),
            "prediction",
        )


def _array_tail(array_col: Column, length: int) -> Column:
    return F.slice(
        array_col, greatest(array_size(array_col) - length + 1, lit(1)), length
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)
