"""Queries that read the feeds and write them as a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from tillcast.functions.values import sum_or_zero
from tillcast.jobs.incremental import update_catalog
from tillcast.jobs.landing import land_feeds, write_file_inventory, write_manifest
from tillcast.jobs.weekly import run_weekly
from tillcast.operators.catalog import get_latest_entries
from tillcast.operators.frames import union_labeled
from tillcast.operators.ordering import take_first_rows_per_group
from tillcast.sources.feeds import read_feed, read_first_days, read_raw_feed
from tillcast.sources.layout import publish_table, stored_files, write_weekly
from tillcast.sources.scratch import create_scratch_dir


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales feed as all jobs do, applying its declared schema and converting NaN to null."""
    return read_feed(spark, data_dir, "product_sales")


def preview_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` sales records for each date, ordered by arrival time."""
    sales = read_feed(spark, data_dir, "product_sales").filter(col("date").isNotNull())
    return take_first_rows_per_group(
        sales,
        ["date"],
        ["received_at", *sales.drop("date", "received_at").columns],
        rows,
    )


def scan_first_partitions(
    spark: SparkSession, data_dir: str, sales_days: int = 50, traffic_days: int = 10
) -> DataFrame:
    """Return daily row counts and totals for the earliest sales and traffic dates, as loaded by a quick trial run."""

    def load_daily_totals(feed: str, measure: str, days: int) -> DataFrame:
        df = read_first_days(spark, data_dir, feed, days)
        return df.groupBy("date").agg(
            count("*").alias("row_count"),
            sum_or_zero(measure).cast("double").alias("total"),
        )

    daily_totals = {
        "sales": load_daily_totals("product_sales", "revenue", sales_days),
        "customer_traffic": load_daily_totals(
            "customer_traffic", "customer_traffic", traffic_days
        ),
    }
    file_number = (
        row_number()
        .over(Window.partitionBy("dataset").orderBy("date"))
        .alias("file_number")
    )
    return union_labeled("dataset", daily_totals).select(
        "dataset", "date", file_number, "row_count", "total"
    )


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the promotions as an unpartitioned table and read it back."""
    return publish_table(
        read_feed(spark, data_dir, "promotions"),
        f"{create_scratch_dir(spark, 'dataset')}/promotions",
    )


def weekly_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Sunday inventory snapshots partitioned by ISO week and return the row count per partition."""
    path = f"{create_scratch_dir(spark, 'dataset')}/inventory"
    write_weekly(read_raw_feed(spark, data_dir, "inventory"), path)
    return (
        stored_files(spark, path)
        .groupBy("folder")
        .agg(F.sum("row_count").alias("row_count"))
    )


def land_retail_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all five feeds and return the row count per output directory."""
    dataset_dir = create_scratch_dir(spark, "dataset")
    land_feeds(spark, data_dir, dataset_dir)
    return (
        write_file_inventory(spark, dataset_dir)
        .groupBy("dataset", "folder")
        .agg(F.sum("row_count").alias("row_count"))
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a single-row manifest of the dataset produced by landing the feeds."""
    return write_manifest(spark, data_dir, create_scratch_dir(spark, "dataset"))


def weekly_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the weekly job, and return the training table it publishes for the days that passed validation."""
    return run_weekly(spark, data_dir, create_scratch_dir(spark, "weekly"))


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested category messages and return the latest catalog entry for each product."""
    return get_latest_entries(read_feed(spark, data_dir, "catalog_updates"))


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all catalog updates into the stored product table and return the result."""
    products, updates = (
        read_feed(spark, data_dir, name) for name in ("products", "catalog_updates")
    )
    return (
        update_catalog(products, updates, create_scratch_dir(spark, "catalog"))
        .read()
        .drop("given_at")
    )
