"""Schemas and readers for the raw retail feeds, each a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillcast.operators.frames import nan_to_null, require_columns, union_by_name
from tillcast.operators.ordering import filter_earliest_dates
from tillcast.sources import files
from tillcast.sources.delivery import read_with_schema

SCHEMAS = {
    "product_sales": """
        date date, store_id string, product_id string, category string, quantity_sold bigint, unit_price double,
        discount_percent double, revenue double, cost double, profit double, received_at timestamp_ntz""",
    "customer_traffic": """
        date date, store_id string, customer_traffic bigint, weather_impact double, is_holiday boolean,
        received_at timestamp_ntz""",
    "inventory": """
        date date, store_id string, product_id string, inventory_level bigint, reorder_point bigint,
        received_at timestamp_ntz""",
    "promotions": """
        promotion_id bigint, date timestamp_ntz, product_id string, promotion_type string, discount_percent double""",
    "store_event_spans": """
        event_id bigint, store_id string, start_date date, duration int, event_type string, impact double""",
    "order_lines": "line_id bigint, ordered_at timestamp_ntz, store_id string, product_id string, quantity bigint",
    "sales_uploads": """
        row_id bigint, upload_id bigint, date string, store_id string, product_id string, item_id string,
        sales string, note string""",
    "stores": "store_id string, location string, size string, base_traffic bigint",
    "products": "product_id string, category string, name string, price double, margin double, seasonality string",
    "catalog_updates": """
        update_id bigint, published_at timestamp_ntz, category string,
        entries array<struct<product_id: string, name: string, price: double, margin: double, seasonality: string>>""",
    "campaigns": "campaign_id bigint, name string, month int, day int, weekday int, duration int, discount double",
    "campaign_products": "campaign_id bigint, product_id string",
    "partner_sales": "report_id bigint, date date, store_id string, revenue double",
}

# Columns that every sales file must contain.
REQUIRED_SALES_COLUMNS = (
    "date",
    "store_id",
    "product_id",
    "cost",
    "quantity_sold",
    "revenue",
)


def get_feed_schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def get_feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_raw_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed and cast it to its declared schema without cleaning the values."""
    return read_with_schema(spark, get_feed_path(data_dir, name), get_feed_schema(name))


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed and replace NaN with null, since the operators expect missing values to be null."""
    return nan_to_null(read_raw_feed(spark, data_dir, name))


def create_empty_feed(spark: SparkSession, name: str) -> DataFrame:
    return spark.range(0).select(
        [
            lit(None).cast(field.dataType).alias(field.name)
            for field in get_feed_schema(name)
        ]
    )


def has_feed(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, get_feed_path(data_dir, name))


def read_optional_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_feed`, but return an empty DataFrame if the feed does not exist."""
    return (
        read_feed(spark, data_dir, name)
        if has_feed(spark, data_dir, name)
        else create_empty_feed(spark, name)
    )


def read_feed_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a feed with its inferred schema. Validation needs this because a declared schema masks missing columns."""
    return nan_to_null(spark.read.parquet(get_feed_path(data_dir, name)))


def require_sales_columns(spark: SparkSession, data_dir: str) -> None:
    require_columns(
        read_feed_with_inferred_schema(spark, data_dir, "product_sales"),
        REQUIRED_SALES_COLUMNS,
    )


def read_first_days(
    spark: SparkSession, data_dir: str, name: str, num_days: int
) -> DataFrame:
    """Read a feed's earliest ``num_days`` dates for a quick trial run, pruning any later daily partitions."""
    path = get_feed_path(data_dir, name)
    partitions = (
        []
        if files.is_file(spark, path)
        else files.list_matching_paths(spark, path, "year=*/month=*/day=*")[:num_days]
    )
    if not partitions:
        return filter_earliest_dates(read_feed(spark, data_dir, name), num_days)
    return nan_to_null(read_with_schema(spark, path, get_feed_schema(name), partitions))


def read_batches(spark: SparkSession, paths: Mapping[int, str]) -> DataFrame:
    """Read and union numbered batches with evolving schemas, filling missing columns with null."""
    batch_dfs = (
        spark.read.parquet(path).select(lit(batch_id).alias("batch"), "*")
        for batch_id, path in paths.items()
    )
    return nan_to_null(union_by_name(batch_dfs))
