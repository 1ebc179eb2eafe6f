"""Plans for each stage of building the sales training table from the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillcast.operators import rollups
from tillcast.operators.validation import audit_join_coverage, compare_traffic_totals
from tillcast.sources.feeds import read_feed, read_optional_feed, require_sales_columns


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sales keys, quantity and revenue, and rename them to the model column names."""
    sales = read_feed(spark, data_dir, "product_sales")
    return rollups.rename_to_model_columns(
        sales.select(*rollups.SALES_KEY, "quantity_sold", "revenue")
    )


def daily_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales totals and mean prices by date, category, store and product."""
    return rollups.roll_up_product_days(read_feed(spark, data_dir, "product_sales"))


def promotion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the promotion count, first promotion and maximum discount per promoted product and date."""
    return rollups.summarize_promotions(read_feed(spark, data_dir, "promotions"))


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count, holiday flag and weather impact per store-day."""
    return rollups.summarize_traffic(
        read_feed(spark, data_dir, "customer_traffic")
    ).fillna({"customer_count": 0})


def promotion_flag_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to product-days and flag those with an active promotion."""
    promotions = read_optional_feed(spark, data_dir, "promotions")
    product_days = rollups.roll_up_product_days(
        read_feed(spark, data_dir, "product_sales"), rollups.PROMOTION_DAY
    )
    return rollups.add_promotion_flag(product_days, promotions)


def traffic_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to product-days and join the store's customer count and holiday flag."""
    traffic = read_optional_feed(spark, data_dir, "customer_traffic")
    product_days = rollups.roll_up_product_days(
        read_feed(spark, data_dir, "product_sales"), rollups.STORE_DAY
    )
    return rollups.add_traffic(product_days, traffic)


def enriched_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich product-days from the optional promotion and traffic feeds. Fail if required sales columns are missing."""
    require_sales_columns(spark, data_dir)
    traffic = read_optional_feed(spark, data_dir, "customer_traffic")
    return rollups.add_traffic(promotion_flag_join(spark, data_dir), traffic)


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute store-day totals and the fraction of products sold that were on promotion."""
    return rollups.roll_up_store_days(promotion_flag_join(spark, data_dir))


def sales_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: sales, units, profit, customer count and share of promoted products per store-day."""
    return rollups.build_training_table(
        read_feed(spark, data_dir, "product_sales"),
        read_optional_feed(spark, data_dir, "promotions"),
        read_optional_feed(spark, data_dir, "customer_traffic"),
    )


def daily_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily traffic before and after the product-day join, whose fan-out makes product-level sums invalid."""
    return compare_traffic_totals(
        *(
            read_feed(spark, data_dir, name)
            for name in ("product_sales", "customer_traffic")
        )
    )


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales rows dropped or unmatched when building the training table, per arrival date."""
    feeds = ("product_sales", "stores", "products", "customer_traffic")
    return audit_join_coverage(*(read_feed(spark, data_dir, name) for name in feeds))
