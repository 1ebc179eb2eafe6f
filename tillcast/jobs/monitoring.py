"""Persist a training data baseline so that later sessions can check new data for drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillcast.operators.drift import check_mean_shift, compute_training_statistics
from tillcast.operators.schema_checks import check_schema
from tillcast.settings import TableRules
from tillcast.sources import files
from tillcast.sources.layout import publish_table


def save_training_statistics(
    training_df: DataFrame, measures: Sequence[str], path: str
) -> None:
    """Save each measure's mean and standard deviation, and the expected types of the date and measure columns."""
    publish_table(
        compute_training_statistics(training_df, measures), f"{path}/statistics"
    )
    files.write_json(
        training_df.sparkSession,
        f"{path}/types.json",
        dict(training_df.select("date", *measures).dtypes),
    )


def check_new_data(
    df: DataFrame, path: str, row_filter: Column | None = None
) -> DataFrame:
    """Flag measures whose mean has shifted, raising an error if ``df`` lacks the saved columns and types.

    Reads only the baseline at ``path``, never the training data. ``row_filter`` optionally selects the rows to compare.
    """
    spark = df.sparkSession
    dtypes = files.read_json(spark, f"{path}/types.json")
    valid_df = check_schema(df, TableRules(tuple(dtypes), dtypes)).valid_table()
    new_df = valid_df.filter(lit(True) if row_filter is None else row_filter)
    measures = [name for name in dtypes if name != "date"]
    return check_mean_shift(new_df, spark.read.parquet(f"{path}/statistics"), measures)
