"""Build the training table directly from daily source files, without landing or modifying them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col

from tillcast.operators.frames import join_lookup, nan_to_null
from tillcast.operators.rollups import build_training_table
from tillcast.sources.delivery import Delivery
from tillcast.sources.feeds import get_feed_path, get_feed_schema, read_optional_feed
from tillcast.sources.file_gate import validate_source_files


def build_from_delivered_files(
    spark: SparkSession, data_dir: str, report_dir: str
) -> DataFrame:
    """Validate every sales file, write the report, and build the training table, including files that failed.

    ``file_rows`` and ``file_passed`` summarize the sales files for each row's date, so consumers can filter on data
    quality. Files may store dates in nanoseconds and numbers in any type. An unreadable file fails the job.
    """
    source_files = Delivery.inspect(spark, get_feed_path(data_dir, "product_sales"))
    validation = validate_source_files(source_files, report_dir)
    validation.raise_if_unreadable()
    daily_status = validation.report.groupBy(col("file_date").alias("date"))
    daily_status = daily_status.agg(
        F.sum("row_count").alias("file_rows"), bool_and("passed").alias("file_passed")
    )
    sales_df = nan_to_null(source_files.read(get_feed_schema("product_sales")))
    promotions_df, traffic_df = (
        read_optional_feed(spark, data_dir, name)
        for name in ("promotions", "customer_traffic")
    )
    return join_lookup(
        build_training_table(sales_df, promotions_df, traffic_df),
        daily_status,
        ["date"],
    )
