"""Streaming jobs that each run until all available files in their feed have been processed."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, date_format, lit, trunc

from tillcast.functions.values import sum_or_zero
from tillcast.jobs.training import fit_before, store_inputs
from tillcast.operators.rollups import aggregate_daily_revenue
from tillcast.operators.series import STORE_SALES
from tillcast.plans import TRAINING_CUTOFF
from tillcast.settings import Settings
from tillcast.sources.feeds import read_feed
from tillcast.sources.scratch import materialize, create_scratch_dir
from tillcast.streaming.batches import stream_feed
from tillcast.streaming.ingest import SalesIngest
from tillcast.streaming.series import ForecastStream, SeriesFeatureStream
from tillcast.streaming.totals import (
    OrderDemandStream,
    SalesPerVisitorStream,
    StockLevelStream,
    StoreSalesStream,
)


def stream_sales_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the sales files and aggregate accepted and quarantined rows by month and validation status."""
    job = SalesIngest(spark, create_scratch_dir(spark, "stream"))
    job.start(stream_feed(spark, data_dir, "product_sales")).awaitTermination()
    ingested_df = (
        job.accepted.read()
        .unionByName(job.quarantine.read())
        .withColumn("month", trunc("date", "month"))
    )
    monthly_df = ingested_df.groupBy("month", "status").agg(
        count("*").alias("row_count"), sum_or_zero("revenue").alias("revenue")
    )
    sale_month = coalesce(date_format("month", "yyyy-MM"), lit("none"))
    return monthly_df.select(
        sale_month.alias("sale_month"), "status", "row_count", "revenue"
    )


def stream_store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate the sales stream into daily store totals and the share of products on promotion."""
    job = StoreSalesStream(
        spark,
        create_scratch_dir(spark, "stream"),
        read_feed(spark, data_dir, "promotions"),
    )
    job.start(stream_feed(spark, data_dir, "product_sales")).awaitTermination()
    return job.table.read().drop("promoted_count")


def stream_sales_traffic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales per visitor by store and date as a full outer join of the sales and traffic streams."""
    job = SalesPerVisitorStream(spark, create_scratch_dir(spark, "stream"))
    sales_df, traffic_df = (
        stream_feed(spark, data_dir, name)
        for name in ("product_sales", "customer_traffic")
    )
    job.start(sales_df, traffic_df).awaitTermination()
    return job.table.read()


def stream_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the order line stream and aggregate online demand per category over seven-day windows."""
    job = OrderDemandStream(
        spark,
        create_scratch_dir(spark, "stream"),
        read_feed(spark, data_dir, "products"),
    )
    job.start(stream_feed(spark, data_dir, "order_lines")).awaitTermination()
    return job.table.read()


def stream_latest_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest inventory per store and product, flagging levels at or below the reorder point."""
    job = StockLevelStream(spark, create_scratch_dir(spark, "stream"))
    job.start(stream_feed(spark, data_dir, "inventory")).awaitTermination()
    return job.table.read()


def stream_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest features per store and product, precomputed for on-demand forecasts."""
    job = SeriesFeatureStream(spark, create_scratch_dir(spark, "stream"))
    job.start(stream_feed(spark, data_dir, "product_sales")).awaitTermination()
    return job.table.read()


def stream_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime.date = TRAINING_CUTOFF,
    settings: Settings = Settings(),
) -> DataFrame:
    """Train and save a model on sales before ``cutoff``, then score the stream for each store's next-day forecast."""
    history_df = read_feed(spark, data_dir, "product_sales").filter(
        col("date") < cutoff
    )
    training_df = materialize(
        store_inputs(aggregate_daily_revenue(history_df)), "inputs"
    )
    model_path = create_scratch_dir(spark, "model")
    fit_before(training_df, STORE_SALES, cutoff, settings).save(spark, model_path)
    job = ForecastStream(spark, create_scratch_dir(spark, "stream"), model_path)
    job.start(stream_feed(spark, data_dir, "product_sales")).awaitTermination()
    return job.table.read()
