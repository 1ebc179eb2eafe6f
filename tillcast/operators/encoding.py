"""Mean imputation, label encoding and target encoding.

The cardinality of categories such as products grows over time, so encodings are stored in DataFrames and applied
with joins rather than collected into a dictionary on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    lit,
    raise_error,
    when,
)

from tillcast.functions.values import to_category_label
from tillcast.operators.frames import join_lookup, global_aggregates
from tillcast.operators.ordering import add_running_totals
from tillcast.sources import files


def impute_with_means(
    df: DataFrame,
    columns: Sequence[str],
    reference_df: DataFrame | None = None,
    count_as: str | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` with the column means of ``reference_df``, which defaults to ``df``.

    If ``count_as`` is set, add a column with that name holding the number of imputed values in each row.
    """
    if not columns:
        return df
    means = global_aggregates(
        df if reference_df is None else reference_df,
        {name: avg(name) for name in columns},
    )
    exprs = {name: coalesce(name, col("_means")[name]) for name in columns}
    if count_as:
        exprs[count_as] = sum(
            (col(name).isNull() & exprs[name].isNotNull()).cast("int")
            for name in columns
        )
    return df.withColumn("_means", means).withColumns(exprs).drop("_means")


def fit_label_codes(
    df: DataFrame, columns: Sequence[str], is_training: Column
) -> DataFrame:
    """Return the ``code``, ``train_rows`` and ``later_rows`` for each ``column_name`` and ``label``.

    Training labels are indexed from 0 in code-point order. All unseen labels share the next code.
    """
    labels_df = df.select(
        is_training.alias("_training"),
        *(to_category_label(df.schema[name]).alias(name) for name in columns),
    )
    counts_df = (
        labels_df.unpivot("_training", list(columns), "column_name", "label")
        .groupBy("column_name", "label")
        .agg(
            count_if("_training").alias("train_rows"),
            count_if(~col("_training")).alias("later_rows"),
        )
        .withColumn("known", (col("train_rows") > 0).cast("bigint"))
    )
    code = when(col("known") == 1, col("known_so_far") - 1).otherwise(
        col("known_total")
    )
    ranked_df = add_running_totals(counts_df, ["column_name"], ["label"], ["known"])
    return ranked_df.select(
        "column_name", "label", code.alias("code"), "train_rows", "later_rows"
    )


def apply_label_codes(
    df: DataFrame, column: str, codes: DataFrame, unseen_code: int | None = None
) -> DataFrame:
    """Add ``<column>_code``. Labels missing from ``codes`` get ``unseen_code``, or fail the job if it is None."""
    lookup_df = (
        codes.filter(col("column_name") == column)
        .select("label", "code")
        .toDF("_label", "_code")
    )
    unseen_label_error = raise_error(
        concat(lit(f"Unseen label in {column}: "), "_label")
    )
    code = coalesce(
        "_code", unseen_label_error if unseen_code is None else lit(unseen_code)
    )
    labeled_df = df.withColumn("_label", to_category_label(df.schema[column]))
    return (
        join_lookup(labeled_df, lookup_df, ["_label"])
        .withColumn(f"{column}_code", code)
        .drop("_label", "_code")
    )


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each category as its target mean, smoothing rare categories toward the overall mean."""

    columns: Sequence[str]
    overall_mean: float | None
    encodings: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        columns: Sequence[str],
        path: str,
        smoothing: float = 1.0,
    ) -> TargetEncoder:
        """Fit the encodings and save them to a new directory. ``smoothing`` is the overall mean's weight, in rows."""
        overall_mean = df.agg(avg(col(target).cast("double"))).first()[0]
        labels_df = df.select(
            col(target).alias("_target"),
            *(col(name).cast("string") for name in columns),
        )
        count = F.count("*")
        encoded = (
            count * avg("_target") + lit(overall_mean).cast("double") * smoothing
        ) / (count + smoothing)
        encodings = (
            labels_df.unpivot("_target", list(columns), "column_name", "label")
            .filter(col("label").isNotNull())
            .groupBy("column_name", "label")
            .agg(encoded.alias("encoded"))
        )
        encodings.write.partitionBy("column_name").parquet(f"{path}/encodings")
        files.write_json(
            df.sparkSession,
            f"{path}/encoder.json",
            {"columns": columns, "overall_mean": overall_mean},
        )
        return cls.load(df.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TargetEncoder:
        encodings = spark.read.schema(
            "label string, encoded double, column_name string"
        ).parquet(f"{path}/encodings")
        return cls(
            encodings=encodings, **files.read_json(spark, f"{path}/encoder.json")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_target_encoded``. Null and unseen categories get the overall mean."""
        for column in self.columns:
            name = f"{column}_target_encoded"
            lookup_df = self.encodings.filter(col("column_name") == column)
            lookup_df = lookup_df.select(
                col("label").alias(column), col("encoded").alias(name)
            )
            df = join_lookup(df, lookup_df, [column]).withColumn(
                name, coalesce(name, lit(self.overall_mean))
            )
        return df
