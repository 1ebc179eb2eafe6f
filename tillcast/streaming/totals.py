"""Streaming jobs that maintain tables of running totals and latest values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    isnull,
    sequence,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillcast.functions.values import sum_or_zero
from tillcast.operators.frames import repartition_by_size, union_by_name
from tillcast.operators.rollups import (
    SALES_KEY,
    STORE_DAY,
    add_promotion_flag,
    all_not_null,
    rename_to_model_columns,
)
from tillcast.operators.series import PRODUCT_SALES
from tillcast.operators.stock import get_latest_stock_counts
from tillcast.settings import StreamSettings
from tillcast.sources.versioned import KeyedTable, VersionedTable, shard_by_month
from tillcast.streaming.batches import marking_new, start_foreach_batch


class StoreSalesStream:
    """Maintains the totals, product count and share of promoted products for each store-day in ``table``."""

    _MEASURES = ("sales", "quantity_sold", "profit")

    def __init__(self, spark: SparkSession, output_dir: str, promotions: DataFrame):
        self.output_dir = output_dir
        self.promotions = promotions
        self.table = VersionedTable(spark, f"{output_dir}/store_days", shard_by_month())
        self.seen = VersionedTable(
            spark, f"{output_dir}/seen_products", shard_by_month()
        )

    def start(
        self, sales_df: DataFrame, settings: StreamSettings = StreamSettings()
    ) -> StreamingQuery:
        valid_df = rename_to_model_columns(
            sales_df.filter(all_not_null(SALES_KEY))
        ).select(*SALES_KEY, *self._MEASURES)
        return start_foreach_batch(
            valid_df.fillna(0, self._MEASURES),
            self.apply_batch,
            self.output_dir,
            settings,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the store-day totals.

        A product counts toward a store-day only in the first batch that contains it, which keeps the counts additive.
        """
        product_totals_df = _union_and_sum(
            [repartition_by_size(batch_df, STORE_DAY)], SALES_KEY, self._MEASURES
        )
        with marking_new(
            product_totals_df, SALES_KEY, self.seen, batch_id
        ) as flagged_df:
            is_new = col("is_new").cast("bigint")
            counts_df = add_promotion_flag(flagged_df, self.promotions).withColumns(
                {
                    "product_count": is_new,
                    "promoted_count": is_new * col("has_promotion"),
                }
            )
            self.table.merge(
                batch_id,
                self._store_days(repartition_by_size(counts_df, STORE_DAY)),
                self._store_days,
            )

    def _store_days(self, *dfs: DataFrame) -> DataFrame:
        totals_df = _union_and_sum(
            dfs, STORE_DAY, (*self._MEASURES, "product_count", "promoted_count")
        )
        return totals_df.withColumn(
            "has_promotion", try_divide("promoted_count", "product_count")
        )


class SalesPerVisitorStream:
    """Maintains sales and visitor counts per store-day in ``table``, regardless of feed arrival order or delay."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.table = VersionedTable(spark, f"{output_dir}/store_days", shard_by_month())

    def start(
        self,
        sales_df: DataFrame,
        traffic_df: DataFrame,
        settings: StreamSettings = StreamSettings(),
    ) -> StreamingQuery:
        streams = [
            rename_to_model_columns(sales_df.filter(all_not_null(SALES_KEY)))
            .select(*STORE_DAY, "sales")
            .fillna(0),
            rename_to_model_columns(traffic_df.filter(all_not_null(STORE_DAY)))
            .select(*STORE_DAY, "customer_count")
            .fillna(0),
        ]
        return start_foreach_batch(
            union_by_name(streams), self.apply_batch, self.output_dir, settings
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_id, self._match(batch_df), self._match)

    @staticmethod
    def _match(*dfs: DataFrame) -> DataFrame:
        status = when(isnull("sales"), "traffic_only").when(
            isnull("customer_count"), "sales_only"
        )
        return _union_and_sum(dfs, STORE_DAY, ("sales", "customer_count")).withColumns(
            {
                "sales_per_customer": try_divide("sales", "customer_count"),
                "status": status.otherwise("matched"),
            }
        )


class OrderDemandStream:
    """Maintains online demand per category over whole-day sliding windows in ``table``, deduplicating order lines."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        products: DataFrame,
        window_days: int = 7,
    ):
        self.output_dir = output_dir
        self.products = products
        self.window_days = window_days
        self.table = VersionedTable(
            spark, f"{output_dir}/windows", shard_by_month("window_start")
        )
        self.seen = VersionedTable(spark, f"{output_dir}/seen_lines", shard_by_month())

    def start(
        self, order_lines_df: DataFrame, settings: StreamSettings = StreamSettings()
    ) -> StreamingQuery:
        order_date = col("ordered_at").cast("date").alias("date")
        valid_df = order_lines_df.filter(col("quantity") > 0).select(
            "line_id", order_date, "product_id", "quantity"
        )
        return start_foreach_batch(
            valid_df, self.apply_batch, self.output_dir, settings
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge new order lines into the window totals.

        Lines are pre-aggregated by day so that only the daily totals are exploded across windows.
        """
        with marking_new(
            batch_df.distinct(), ("line_id", "date"), self.seen, batch_id
        ) as flagged_df:
            daily_df = (
                flagged_df.filter("is_new")
                .join(self.products, "product_id")
                .groupBy("date", "category")
                .agg(
                    count("*").alias("line_count"),
                    F.sum("quantity").alias("quantity"),
                    sum_or_zero(col("quantity") * col("price")).alias("list_revenue"),
                )
            )
            window_start = explode(
                sequence(date_sub("date", self.window_days - 1), "date")
            )
            self.table.merge(
                batch_id,
                self._windows(daily_df.withColumn("window_start", window_start)),
                self._windows,
            )

    @staticmethod
    def _windows(*dfs: DataFrame) -> DataFrame:
        return _union_and_sum(
            dfs,
            ("window_start", "category"),
            ("line_count", "quantity", "list_revenue"),
        )


class StockLevelStream:
    """Maintains the latest stock count per store and product in ``table``, flagging when a reorder point is reached."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.table = KeyedTable(spark, f"{output_dir}/stock", PRODUCT_SALES.keys)

    def start(
        self, inventory_df: DataFrame, settings: StreamSettings = StreamSettings()
    ) -> StreamingQuery:
        return start_foreach_batch(
            inventory_df, self.apply_batch, self.output_dir, settings
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            batch_id,
            get_latest_stock_counts(batch_df),
            lambda existing, new: get_latest_stock_counts(existing.unionByName(new)),
        )


def _union_and_sum(
    dfs: Sequence[DataFrame], keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return (
        union_by_name(dfs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
