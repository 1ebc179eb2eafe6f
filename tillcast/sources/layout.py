"""Partition layout of the landed dataset: ``year=/month=/day=`` for daily feeds, ``year=/week=`` for snapshots."""

from __future__ import annotations

import datetime
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_part,
    lit,
    lpad,
    make_date,
    month,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    unix_date,
    url_decode,
    weekday,
    weekofyear,
    year,
)
from pyspark.sql.types import StructType

from tillcast.functions.dates import SUNDAY
from tillcast.operators.frames import repartition_by_period, nan_to_null
from tillcast.sources import files

_URI_SCHEME_PATTERN = r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+"
_EPOCH = datetime.date(1970, 1, 1)

# Row counts by date. Passing these to a writer avoids an extra count before the write.
DailyRowCounts = Mapping[datetime.date, int]


def publish_table(rows: DataFrame, path: str) -> DataFrame:
    """Replace the unpartitioned table at ``path`` by renaming a staging directory, and return the published table.

    The previous table stays readable during the write and is then retained with a ``.superseded`` suffix.
    """
    spark = rows.sparkSession
    path_prefix = f"{path}.{uuid.uuid4().hex}"
    rows.write.parquet(f"{path_prefix}.draft")
    try:
        if files.exists(spark, path):
            files.rename(spark, path, f"{path_prefix}.superseded")
        files.rename(spark, f"{path_prefix}.draft", path)
    finally:
        if not files.exists(spark, path) and files.exists(
            spark, f"{path_prefix}.superseded"
        ):
            files.rename(spark, f"{path_prefix}.superseded", path)
    return spark.read.schema(rows.schema).parquet(path)


def write_daily(
    rows: DataFrame, path: str, day_rows: DailyRowCounts | None = None
) -> None:
    """Write rows with a non-null date to daily partitions using dynamic overwrite. ``date`` stays in the data files."""
    partition_columns = {
        "year": _zero_pad(year("date"), 4),
        "month": _zero_pad(month("date")),
        "day": _zero_pad(F.day("date")),
    }
    _overwrite_partitions(
        rows.filter(col("date").isNotNull()), path, partition_columns, day_rows
    )


def write_weekly(
    rows: DataFrame, path: str, day_rows: DailyRowCounts | None = None
) -> None:
    """Write Sunday rows to ISO week partitions using dynamic overwrite.

    Uses the ISO week-year because 2023-01-01 and 2023-12-31 would overwrite each other if partitioned by calendar year.
    """
    partition_columns = {
        "year": _zero_pad(date_part(lit("YEAROFWEEK"), "date"), 4),
        "week": _zero_pad(weekofyear("date")),
    }
    _overwrite_partitions(
        rows.filter(weekday("date") == SUNDAY), path, partition_columns, day_rows
    )


def read_daily(
    spark: SparkSession,
    path: str,
    schema: StructType,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> DataFrame:
    """Read daily partitions, optionally from ``start`` to ``end`` inclusive, and replace NaN with null.

    File listing skips months outside the range. ``date`` is derived from the partition values, so filters on it prune
    partitions and the files may store it as either a date or a nanosecond timestamp.
    """
    min_date = start or datetime.date.min
    max_date = end or datetime.date.max
    month_paths = [
        f"{path}/{partition}"
        for partition in files.list_matching_paths(spark, path, "year=*/month=*")
        if (min_date.year, min_date.month)
        <= _parse_partition_values(partition)
        <= (max_date.year, max_date.month)
    ]
    read_schema = StructType([field for field in schema if field.name != "date"])
    read_schema = (
        read_schema.add("year", "integer").add("month", "integer").add("day", "integer")
    )
    df = spark.read.schema(read_schema).option("basePath", path).parquet(*month_paths)
    df = df.withColumn("date", make_date("year", "month", "day")).select(schema.names)
    if start:
        df = df.filter(col("date") >= start)
    if end:
        df = df.filter(col("date") <= end)
    return nan_to_null(df)


def relative_file_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Convert a ``_metadata.file_path`` URI to a decoded path relative to ``root``."""
    prefix = re.sub(_URI_SCHEME_PATTERN, "", files.qualify_path(spark, root))
    decoded_uri = url_decode(replace(uri, lit("+"), lit("%2B")))
    return substr(
        regexp_replace(decoded_uri, _URI_SCHEME_PATTERN, ""), lit(len(prefix) + 2)
    )


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``folder``, ``file_name`` and ``row_count`` of each non-empty file under ``path``."""
    df = (
        spark.read.schema(StructType())
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    counts_df = df.groupBy(col("_metadata.file_path").alias("uri")).agg(
        F.count("*").alias("row_count")
    )
    relative_path = relative_file_path(spark, path, col("uri"))
    return counts_df.select(
        regexp_extract(relative_path, "^(.*)/", 1).alias("folder"),
        substring_index(relative_path, "/", -1).alias("file_name"),
        "row_count",
    )


def _overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_columns: dict[str, Column],
    day_rows: DailyRowCounts | None,
) -> None:
    counts_by_epoch_day = (
        None
        if day_rows is None
        else {(day - _EPOCH).days: count for day, count in day_rows.items()}
    )
    # Repartition so that low-volume dates produce one file and high-volume dates are split across tasks.
    (
        repartition_by_period(rows, unix_date("date"), counts_by_epoch_day)
        .withColumns(partition_columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def _zero_pad(number: Column, width: int = 2) -> Column:
    return lpad(number.cast("string"), width, "0")


def _parse_partition_values(partition_path: str) -> tuple[int, ...]:
    return tuple(
        int(segment.partition("=")[2]) for segment in partition_path.split("/")
    )
