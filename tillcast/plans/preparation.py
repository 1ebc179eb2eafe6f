"""Plans for preparing training data: splitting, imputation, encoding and scaling."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.models.preprocessing import Preprocessor
from tillcast.operators.encoding import (
    TargetEncoder,
    impute_with_means,
    fit_label_codes,
)
from tillcast.operators.frames import numeric_columns, repartition_by_size
from tillcast.operators.rollups import PRODUCT_DAY, SALES_KEY, STORE_DAY, all_not_null
from tillcast.operators.series import STORE_SALES
from tillcast.operators.splitting import (
    TRAIN,
    add_split,
    drop_unlabeled,
    feature_columns,
    featured_splits,
    in_split,
)
from tillcast.plans import MEASURES, SALES_CATEGORIES, TRAINING_CUTOFF
from tillcast.plans.sales import sales_training_table
from tillcast.settings import FeatureSettings, SplitSettings
from tillcast.sources.feeds import read_feed
from tillcast.sources.scratch import materialize, create_scratch_dir


def chronological_split(
    spark: SparkSession, data_dir: str, split: SplitSettings = SplitSettings()
) -> DataFrame:
    """Split product-days chronologically into train, validation and test sets, then drop rows with null sales."""
    return drop_unlabeled(
        add_split(
            _load_product_days(spark, data_dir), PRODUCT_DAY, split, position="position"
        ),
        "sales",
    )


def drop_null_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product-days with a non-null sales target."""
    return drop_unlabeled(_load_product_days(spark, data_dir), "sales")


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSettings = FeatureSettings(),
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Add all standard features to the training table and split it into train, validation and test sets."""
    return featured_splits(
        sales_training_table(spark, data_dir), STORE_SALES, features, split
    )


def feature_label_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the training table's feature columns, excluding the date, and its sales as ``label``."""
    training_df = sales_training_table(spark, data_dir)
    return training_df.select(
        *feature_columns(training_df, "sales", exclude=["date"]),
        col("sales").alias("label"),
    )


def preprocess_features(
    spark: SparkSession,
    data_dir: str,
    features: FeatureSettings = FeatureSettings(),
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Fit a preprocessor on the train split, save it, then encode and standardize the features of all splits."""
    prepared_df = materialize(
        prepare_training_data(spark, data_dir, features, split), "prepared"
    )
    columns = feature_columns(prepared_df, "sales", exclude=["date", "split"])
    preprocessor = Preprocessor.fit(prepared_df.filter(in_split(TRAIN)), columns)
    preprocessor.save(spark, create_scratch_dir(spark, "preprocessor"))
    return preprocessor.transform(prepared_df).select(
        *STORE_DAY, "split", "sales", *preprocessor.outputs
    )


def standard_scale(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Standardize the training table's numeric columns using statistics from dates before ``cutoff``."""
    training_df = materialize(sales_training_table(spark, data_dir), "store-days")
    preprocessor = Preprocessor.fit(
        training_df.filter(col("date") < cutoff), numeric_columns(training_df)
    )
    return preprocessor.transform(training_df).select(*STORE_DAY, *preprocessor.outputs)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing sales measures with the column mean."""
    sales = read_feed(spark, data_dir, "product_sales").drop("received_at")
    return impute_with_means(sales, MEASURES["product_sales"], count_as="filled_count")


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the store, product and category of each sales row using smoothed mean revenue."""
    sales = read_feed(spark, data_dir, "product_sales").select(
        "date", *SALES_CATEGORIES, "revenue"
    )
    return TargetEncoder.fit(
        sales, "revenue", SALES_CATEGORIES, create_scratch_dir(spark, "encoder")
    ).transform(sales)


def label_encode(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the integer code for each store, product and category, identifying labels unseen before ``cutoff``."""
    sales = read_feed(spark, data_dir, "product_sales").filter(col("date").isNotNull())
    return fit_label_codes(sales, SALES_CATEGORIES, col("date") < cutoff)


def _load_product_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per product-day. The total is null rather than 0 when all revenue values are null."""
    sales = read_feed(spark, data_dir, "product_sales").filter(all_not_null(SALES_KEY))
    return (
        repartition_by_size(sales, PRODUCT_DAY)
        .groupBy(*PRODUCT_DAY)
        .agg(F.sum("revenue").alias("sales"))
    )
