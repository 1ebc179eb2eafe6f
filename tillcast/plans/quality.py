"""Plans for validating and profiling the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tillcast.jobs.uploads import convert_sheets, enforce_rules
from tillcast.operators import continuity, outliers, profiling, sketches
from tillcast.operators.frames import union_labeled
from tillcast.operators.rollups import PRODUCT_DAY, rename_to_model_columns
from tillcast.operators.schema_checks import report_required_columns
from tillcast.operators.series import PRODUCT_SALES
from tillcast.operators.validation import validate_table
from tillcast.plans import MEASURES
from tillcast.settings import SALES_SHEET_RULES, TableRules
from tillcast.sources.feeds import read_feed_with_inferred_schema, read_feed
from tillcast.sources.scratch import create_scratch_dir

_REVENUE_RANGE = {"revenue": SALES_SHEET_RULES.ranges["sales"]}


def validation_report(
    spark: SparkSession, data_dir: str, rules: TableRules = SALES_SHEET_RULES
) -> DataFrame:
    """Validate the shape, schema, data quality and date continuity of the sales feed against ``rules``."""
    return validate_table(
        rename_to_model_columns(
            read_feed_with_inferred_schema(spark, data_dir, "product_sales")
        ),
        rules,
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact data quality profile for each sales column."""
    return profiling.profile_quality(
        read_feed(spark, data_dir, "product_sales"), _REVENUE_RANGE
    )


def required_columns_check(
    spark: SparkSession, data_dir: str, rules: TableRules = SALES_SHEET_RULES
) -> DataFrame:
    """Report whether each required column is present in the sales feed, with its non-null count."""
    return report_required_columns(
        rename_to_model_columns(
            read_feed_with_inferred_schema(spark, data_dir, "product_sales")
        ),
        rules,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and exact distinct counts for each sales column."""
    return profiling.profile_columns(read_feed(spark, data_dir, "product_sales"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for each sales column in a single pass."""
    return sketches.estimate_column_profile(read_feed(spark, data_dir, "product_sales"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max of each numeric sales column."""
    return profiling.profile_numeric_columns(
        read_feed(spark, data_dir, "product_sales")
    )


def range_check(
    spark: SparkSession, data_dir: str, rules: TableRules = SALES_SHEET_RULES
) -> DataFrame:
    """Report the min and max of each sales column with a range constraint, and flag violations."""
    constrained_df = rename_to_model_columns(
        read_feed(spark, data_dir, "product_sales")
    ).select(*rules.ranges)
    return profiling.add_range_flags(
        profiling.profile_numeric_columns(constrained_df).drop("mean", "std"),
        rules.ranges,
    )


def coerce_types(
    spark: SparkSession, data_dir: str, rules: TableRules = SALES_SHEET_RULES
) -> DataFrame:
    """Cast the uploaded sheets to the expected types and report the outcome per sheet and column."""
    return convert_sheets(
        read_feed(spark, data_dir, "sales_uploads"),
        rules,
        create_scratch_dir(spark, "uploads"),
    )


def row_constraints(
    spark: SparkSession, data_dir: str, rules: TableRules = SALES_SHEET_RULES
) -> DataFrame:
    """Split uploaded rows into valid and quarantined sets, and return one row per cell that violates a rule."""
    uploads = read_feed_with_inferred_schema(spark, data_dir, "sales_uploads")
    quarantine = enforce_rules(uploads, rules, create_scratch_dir(spark, "uploads"))
    return quarantine.select("row_id", "upload_id", inline("violations"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate sales rows and compute the revenue added by the extra copies."""
    duplicates = profiling.find_duplicate_rows(
        read_feed(spark, data_dir, "product_sales"), placed_by=PRODUCT_DAY
    )
    return duplicates.withColumn("extra_revenue", col("extra_copies") * col("revenue"))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and count IQR outliers for each sales measure."""
    outlier_counts = outliers.count_iqr_outliers(
        read_feed(spark, data_dir, "product_sales"), MEASURES["product_sales"]
    )
    return outlier_counts.select("column_name", "n", "q1", "q3", "outliers")


def approx_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and count IQR outliers for each sales measure."""
    return outliers.count_approx_iqr_outliers(
        read_feed(spark, data_dir, "product_sales"), MEASURES["product_sales"]
    )


def product_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count low and high IQR outliers in quantity sold, using per-product quartiles."""
    sales = read_feed(spark, data_dir, "product_sales").filter(
        col("product_id").isNotNull()
    )
    outlier_counts = outliers.count_iqr_outliers_by_group(
        sales, ["product_id"], "quantity_sold"
    )
    return outlier_counts.select(
        "product_id", "n", "q1", "q3", "low_outliers", "high_outliers"
    )


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values more than three standard deviations from the mean, per feed and measure."""
    counts_by_feed = {
        feed: outliers.count_zscore_outliers(
            read_feed(spark, data_dir, feed), MEASURES[feed]
        )
        for feed in MEASURES
    }
    return union_labeled("table_name", counts_by_feed)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last sales dates and the number of days between them."""
    return continuity.date_span(read_feed(spark, data_dir, "product_sales"))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap count and longest gap for each store-product series with missing dates."""
    summary = continuity.summarize_gaps(
        read_feed(spark, data_dir, "product_sales"), PRODUCT_SALES.keys
    )
    return summary.filter(col("gap_count") > 0)


def table_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which an entire feed has no rows."""
    feeds = (*MEASURES, "promotions")
    dates_by_feed = {
        feed: read_feed(spark, data_dir, feed).select(col("date").cast("date"))
        for feed in feeds
    }
    return continuity.find_gaps(
        union_labeled("table_name", dates_by_feed), ["table_name"]
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each promotion type, traffic value and product, ranked by descending frequency."""
    feed_by_column = {
        "promotion_type": "promotions",
        "customer_traffic": "customer_traffic",
        "product_id": "product_sales",
    }
    return profiling.rank_values_by_frequency(
        {
            column: read_feed(spark, data_dir, feed)
            for column, feed in feed_by_column.items()
        }
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent products in the sales feed without keeping a counter for every product."""
    frequent_products = sketches.frequent_values(
        read_feed(spark, data_dir, "product_sales"), "product_id", min_share
    )
    return frequent_products.withColumnRenamed("rows", "approx_rows")


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per date how many series had sales in the last 1, 7 and 30 days and therefore need a forecast."""
    return sketches.estimate_active_series(
        read_feed(spark, data_dir, "product_sales"), PRODUCT_SALES.keys, (1, 7, 30)
    )
