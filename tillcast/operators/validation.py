"""Table validation reports, and audits of data loss and fan-out in the training table's joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, unix_date, when

from tillcast.functions.values import sum_or_zero
from tillcast.operators.continuity import summarize_gaps
from tillcast.operators.frames import (
    join_lookup,
    numeric_columns,
    create_small_dataframe,
    union_by_name,
)
from tillcast.operators.profiling import profile_quality
from tillcast.operators.rollups import (
    SALES_KEY,
    STORE_DAY,
    add_traffic,
    all_not_null,
    roll_up_product_days,
)
from tillcast.operators.schema_checks import SchemaCheck, check_schema
from tillcast.settings import TableRules
from tillcast.sources.scratch import materialize

WHOLE_TABLE = ""


def validate_table(
    df: DataFrame, rules: TableRules, date_col: str = "date"
) -> DataFrame:
    """Build a validation report with one ``value`` per ``section``, ``column_name`` and ``metric``.

    The sections are ``dataset``, ``schema``, ``quality`` and, if ``date_col`` is a date or timestamp, ``time_series``.
    The last two are computed after type conversion. Flags are encoded as 1 or 0 and dates as days since the Unix
    epoch. ``is_valid`` reflects only the schema check.
    """
    check = check_schema(df, rules)
    sections = [
        _build_schema_sections(check, rules),
        *_build_quality_sections(check.table, rules),
    ]
    if dict(check.table.dtypes).get(date_col, "").startswith(("date", "timestamp")):
        gap_summary = summarize_gaps(check.table, date=date_col).withColumns(
            {
                "column_name": lit(date_col),
                "start": unix_date("start_date"),
                "end": unix_date("end_date"),
            }
        )
        sections.append(
            _unpivot_section(
                "time_series",
                gap_summary,
                ["start", "end", "days", "gap_count", "max_gap_days"],
            )
        )
    return union_by_name(sections)


def compare_traffic_totals(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compare daily visitor totals before and after the join to product-days duplicates them for each product."""
    before = traffic.filter(col("date").isNotNull()).select(
        "date", col("customer_traffic").alias("before")
    )
    product_counts = roll_up_product_days(sales, STORE_DAY).groupBy(*STORE_DAY).count()
    joined = add_traffic(product_counts, traffic)
    after = joined.select("date", (col("count") * col("customer_count")).alias("after"))
    totals = [
        sum_or_zero(stage).alias(f"customers_{stage}") for stage in ("before", "after")
    ]
    return union_by_name([before, after]).groupBy("date").agg(*totals)


def audit_join_coverage(
    sales: DataFrame, stores: DataFrame, products: DataFrame, traffic: DataFrame
) -> DataFrame:
    """Count sales rows per arrival date that are dropped, late, or have no matching store, product or traffic record.

    Rows are pre-aggregated by key before joining to avoid shuffling the full sales feed.
    """
    arrivals = sales.withColumns(
        {
            "arrival_date": col("received_at").cast("date"),
            "usable": all_not_null(SALES_KEY),
        }
    )
    by_store = arrivals.groupBy("arrival_date", "usable", *STORE_DAY)
    by_store = by_store.agg(count("*").alias("rows"), F.sum("revenue").alias("revenue"))
    by_store = join_lookup(
        by_store, stores.select("store_id", lit(True).alias("store")), ["store_id"]
    )
    by_store = join_lookup(
        by_store,
        traffic.select(*STORE_DAY, lit(True).alias("traffic")).distinct(),
        STORE_DAY,
    )
    by_product = (
        arrivals.filter("usable")
        .groupBy("arrival_date", "product_id")
        .agg(count("*").alias("unlisted"))
    )
    unmatched_products = by_product.join(products, "product_id", "left_anti")

    row_count = col("rows")
    has_valid_key = col("usable")
    return (
        union_by_name([by_store, unmatched_products])
        .groupBy("arrival_date")
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(when(~has_valid_key, row_count)).alias("dropped_rows"),
            sum_or_zero(when(~has_valid_key, col("revenue"))).alias("dropped_revenue"),
            sum_or_zero(when(has_valid_key & col("store").isNull(), row_count)).alias(
                "unknown_store_rows"
            ),
            sum_or_zero("unlisted").alias("unknown_product_rows"),
            sum_or_zero(when(has_valid_key & col("traffic").isNull(), row_count)).alias(
                "no_traffic_rows"
            ),
            sum_or_zero(
                when(has_valid_key & (datediff("arrival_date", "date") > 1), row_count)
            ).alias("late_rows"),
        )
    )


def _build_schema_sections(check: SchemaCheck, rules: TableRules) -> DataFrame:
    columns = check.table.columns
    metrics = [
        ("dataset", WHOLE_TABLE, "columns", len(columns)),
        ("schema", WHOLE_TABLE, "is_valid", check.is_valid),
        *(
            ("schema", name, "missing", name in check.missing)
            for name in rules.required
        ),
        *(
            ("schema", name, "unconvertible", name in check.unconvertible)
            for name in rules.types
            if name in columns
        ),
    ]
    rows = [(*labels, float(value)) for *labels, value in metrics]
    schema = "section string, column_name string, metric string, value double"
    return create_small_dataframe(check.table.sparkSession, rows, schema)


def _build_quality_sections(df: DataFrame, rules: TableRules) -> list[DataFrame]:
    profile = materialize(profile_quality(df, rules.ranges), "profile")
    table_stats = profile.agg(
        F.max("total_rows").alias("rows"),
        F.max("duplicate_rows").alias("duplicate_rows"),
    )
    table_stats = table_stats.withColumn("column_name", lit(WHOLE_TABLE))
    numeric_stats = profile.filter(col("column_name").isin(numeric_columns(df)))
    return [
        _unpivot_section("dataset", table_stats, ["rows"]),
        _unpivot_section("quality", table_stats, ["duplicate_rows"]),
        _unpivot_section(
            "quality", profile, ["null_count", "null_percentage", "unique_values"]
        ),
        _unpivot_section(
            "quality", numeric_stats, ["mean", "std", "min", "max", "outliers"]
        ),
        _unpivot_section(
            "quality",
            numeric_stats.filter(col("column_name").isin(list(rules.ranges))),
            ["below_min", "above_max"],
        ),
    ]


def _unpivot_section(
    section: str, wide_df: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    values = wide_df.withColumns(
        {
            "section": lit(section),
            **{name: col(name).cast("double") for name in metrics},
        }
    )
    return values.unpivot(["section", "column_name"], list(metrics), "metric", "value")
