"""Incremental table updates from numbered loads. Loads are idempotent: reapplying one is a no-op."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, row_number, struct, when

from tillcast.functions.values import sum_or_zero
from tillcast.operators.catalog import get_latest_attributes, patch_products
from tillcast.operators.features import add_lag_and_rolling_features
from tillcast.operators.frames import join_lookup, union_by_name
from tillcast.operators.rollups import (
    SALES_KEY,
    STORE_DAY,
    aggregate_daily_revenue,
    all_not_null,
    rename_to_model_columns,
)
from tillcast.operators.series import STORE_SALES
from tillcast.settings import FeatureSettings
from tillcast.sources.scratch import materialize
from tillcast.sources.versioned import KeyedTable, VersionedTable, shard_by_month

STORED_FEATURES = FeatureSettings(
    lags=(1, 7, 30), windows=(7, 30), statistics=("mean",)
)
_CHANGE_TOLERANCE = 1e-6


def merge_store_sales(arrivals: DataFrame, path: str, load: int) -> VersionedTable:
    """Merge new sales rows into the store-day totals, rewriting only the affected months."""
    sum_aggs = [
        sum_or_zero(name).alias(name)
        for name in ("sales", "quantity_sold", "profit", "row_count")
    ]
    load_aggs = [
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ]
    sales_df = rename_to_model_columns(arrivals.filter(all_not_null(SALES_KEY)))
    sales_df = sales_df.withColumns(
        {"row_count": lit(1), "first_load": lit(load), "last_load": lit(load)}
    )

    def aggregate_totals(*dfs: DataFrame) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, dfs)
            .groupBy(*STORE_DAY)
            .agg(*sum_aggs, *load_aggs)
        )

    table = VersionedTable(arrivals.sparkSession, path, shard_by_month())
    table.merge(load, aggregate_totals(sales_df), aggregate_totals)
    return table


def refresh_features(
    arrivals: DataFrame,
    path: str,
    load: int,
    settings: FeatureSettings = STORED_FEATURES,
) -> None:
    """Incrementally update the store-day feature table with new sales rows.

    Late-arriving data changes the lags and rolling windows of later rows. Each affected store is therefore recomputed
    from its stored totals, starting at its earliest changed date, and only new or changed rows are upserted.
    """
    table = VersionedTable(arrivals.sparkSession, path, shard_by_month())
    if table.has_load(load):
        return
    if table.latest_load() is None:
        changes_df = add_lag_and_rolling_features(
            aggregate_daily_revenue(arrivals), STORE_SALES, settings
        ).withColumn("status", lit("inserted"))
    else:
        changes_df = _recompute_features(
            table.read(),
            materialize(aggregate_daily_revenue(arrivals), "additions"),
            settings,
        )
    table.upsert(load, changes_df.withColumn("changed_by", lit(load)), STORE_DAY)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature table. ``status`` marks each row as inserted, updated or unchanged by the latest load."""
    table = VersionedTable(spark, path, shard_by_month())
    features_df = table.read()
    status = when(col("changed_by") == table.latest_load(), col("status")).otherwise(
        "unchanged"
    )
    return features_df.withColumn("status", status).drop("changed_by")


def update_catalog(
    products_df: DataFrame, updates_df: DataFrame, path: str, load: int = 1
) -> KeyedTable:
    """Apply catalog updates to the product table, which is initialized from ``products_df`` as load 0.

    The table tracks when each attribute was last set, so updates may arrive out of order across loads.
    """
    if load < 1:
        raise ValueError("Catalog loads are numbered from 1")
    table = KeyedTable(products_df.sparkSession, path, ["product_id"])
    patches_df = get_latest_attributes(updates_df)
    null_given_at = lit(None).cast(patches_df.schema["given_at"].dataType)
    table.upsert(
        0,
        products_df.withColumns(
            {"status": lit("untouched"), "given_at": null_given_at}
        ),
    )
    table.merge(load, patches_df, patch_products)
    return table


def _recompute_features(
    existing_df: DataFrame, new_sales_df: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Recompute features from each store's first changed date, limiting lookback to the longest lag or window."""
    first_change_df = new_sales_df.groupBy("store_id").agg(
        F.min("date").alias("first_change")
    )
    history_df = join_lookup(existing_df, first_change_df, ["store_id"], "inner")
    is_affected = col("date") >= col("first_change")
    recency_rank = row_number().over(
        Window.partitionBy("store_id").orderBy(desc("date"))
    )
    max_lookback = max((*settings.lags, *settings.windows), default=0)
    lookback_df = (
        history_df.filter(~is_affected)
        .withColumn("age", recency_rank)
        .filter(col("age") <= max_lookback)
    )
    dfs = [
        lookback_df,
        history_df.filter(is_affected),
        join_lookup(new_sales_df, first_change_df, ["store_id"]),
    ]
    daily_df = (
        union_by_name(dfs)
        .groupBy(*STORE_DAY, "first_change")
        .agg(sum_or_zero("sales").alias("sales"))
    )
    recomputed_df = (
        add_lag_and_rolling_features(daily_df, STORE_SALES, settings)
        .filter(is_affected)
        .drop("first_change")
    )
    return _detect_changes(recomputed_df, history_df.filter(is_affected))


def _detect_changes(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    value_columns = [name for name in new_df.columns if name not in STORE_DAY]
    joined_df = new_df.join(
        old_df.select(*STORE_DAY, struct(*value_columns).alias("old")),
        list(STORE_DAY),
        "left",
    )
    change_flags = (
        (F.abs(col(name) - col("old")[name]) > _CHANGE_TOLERANCE)
        | (isnull(name) != col("old")[name].isNull())
        for name in value_columns
    )
    status = (
        when(col("old").isNull(), "inserted")
        .when(reduce(or_, change_flags), "updated")
        .otherwise("unchanged")
    )
    return (
        joined_df.filter(~col("old").eqNullSafe(struct(*value_columns)))
        .withColumn("status", status)
        .drop("old")
    )
