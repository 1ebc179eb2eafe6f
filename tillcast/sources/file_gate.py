"""Validate every file in a daily sales directory before training."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    regexp_extract,
    size,
    split,
    when,
)
from pyspark.sql.types import DateType, StructField, StructType

from tillcast.sources import files
from tillcast.sources.delivery import Delivery
from tillcast.sources.feeds import REQUIRED_SALES_COLUMNS
from tillcast.sources.layout import publish_table

logger = logging.getLogger(__name__)

_PATH_DATE_PATTERN = r"(\d{4})(?:/month=|-)(\d{2})(?:/day=|-)(\d{2})"
_SCAN_COUNT_COLUMNS = (
    "scanned_rows",
    "negative_quantity_rows",
    "negative_revenue_rows",
)


class ValidationFailed(Exception):
    """Non-retryable error raised when the training data fails validation."""


@dataclass(frozen=True)
class FileValidationResult:
    """The saved per-file validation report and its summary counts."""

    report: DataFrame
    file_count: int
    row_count: int
    issue_count: int

    @property
    def passed(self) -> bool:
        return self.issue_count == 0

    def raise_if_failed(self) -> None:
        if not self.passed:
            raise ValidationFailed(
                f"Found {self.issue_count} issues in checking {self.file_count} sales files"
            )

    def raise_if_unreadable(self) -> None:
        """Raise if any file is unreadable. Its rows cannot be processed or quarantined and would be silently lost."""
        unreadable = self.report.filter(col("issues").contains("unreadable")).first()
        if unreadable:
            raise OSError(f"Cannot read the sales file {unreadable['file']}")


def run_file_validation(
    spark: SparkSession, sales_dir: str, report_dir: str
) -> FileValidationResult:
    """Validate the files under ``sales_dir`` and write the per-file report and summary to ``report_dir``."""
    return validate_source_files(Delivery.inspect(spark, sales_dir), report_dir)


def validate_source_files(
    source_files: Delivery, report_dir: str, file_days: DataFrame | None = None
) -> FileValidationResult:
    """Like :func:`run_file_validation`, but for files that have already been inspected.

    Pass the output of :func:`scan_counts_by_file_and_date` as ``file_days`` to avoid rescanning the files.
    """
    report_df = publish_table(
        check_sales_files(source_files, file_days=file_days), f"{report_dir}/files"
    )
    issue_count = when(col("passed"), 0).otherwise(size(split("issues", ",")))
    totals = report_df.agg(
        count("*").alias("file_count"),
        F.sum("row_count").alias("row_count"),
        F.sum(issue_count).alias("issue_count"),
    ).first()
    files.write_json(
        report_df.sparkSession, f"{report_dir}/summary.json", totals.asDict()
    )
    result = FileValidationResult(report_df, **totals.asDict())
    logger.log(
        logging.INFO if result.passed else logging.WARNING,
        "Checked sales files: %s",
        totals.asDict(),
    )
    return result


def check_sales_files(
    source_files: Delivery,
    required_columns: Sequence[str] = REQUIRED_SALES_COLUMNS,
    file_days: DataFrame | None = None,
) -> DataFrame:
    """Return one row per file with its date, counts and comma-separated ``issues``. Fail fast if there are no files.

    A scan alone is insufficient because Spark skips zero-byte files and reads missing columns as null. Sizes therefore
    come from the file listing, columns from the Parquet footers, and value checks from a scan or ``file_days`` if given.
    """
    if source_files.footers.isEmpty():
        raise ValidationFailed(f"No sales files in {source_files.root}")
    row_count, negative_quantity_count, negative_revenue_count = (
        coalesce(name, lit(0))
        for name in ("row_count", "negative_quantity_rows", "negative_revenue_rows")
    )
    issue_conditions = {
        "zero_bytes": col("bytes") == 0,
        "unreadable": (col("bytes") > 0)
        & ~col("row_count").eqNullSafe(coalesce("scanned_rows", lit(0))),
        "no_rows": col("row_count") == 0,
        "missing_columns": array_size(
            array_except(lit(list(required_columns)), "columns")
        )
        > 0,
        "negative_quantity": negative_quantity_count > 0,
        "negative_revenue": negative_revenue_count > 0,
    }
    issues = concat_ws(
        ",", *(when(condition, issue) for issue, condition in issue_conditions.items())
    )
    file_date = concat_ws(
        "-", *(regexp_extract("file", _PATH_DATE_PATTERN, group) for group in (1, 2, 3))
    )
    return (
        source_files.footers.drop("layout")
        .join(_get_counts_by_file(source_files, file_days), "file", "left")
        .select(
            "file",
            file_date.try_cast("date").alias("file_date"),
            row_count.alias("row_count"),
            negative_quantity_count.alias("negative_quantity_rows"),
            negative_revenue_count.alias("negative_revenue_rows"),
            issues.alias("issues"),
            (issues == "").alias("passed"),
        )
    )


def scan_counts_by_file_and_date(source_files: Delivery) -> DataFrame:
    """Compute validation counts and ``least_quantity`` per ``file`` and ``date``, so one scan can validate both."""
    return _scan_counts(source_files, [StructField("date", DateType())])


def _get_counts_by_file(
    source_files: Delivery, file_days: DataFrame | None
) -> DataFrame:
    if file_days is None:
        return _scan_counts(source_files)
    return file_days.groupBy("file").agg(
        *(F.sum(name).alias(name) for name in _SCAN_COUNT_COLUMNS)
    )


def _scan_counts(
    source_files: Delivery, group_fields: Sequence[StructField] = ()
) -> DataFrame:
    schema = StructType(
        [*group_fields, *StructType.fromDDL("quantity_sold double, revenue double")]
    )
    # A corrupt file must not abort validation. It is detected by a scanned row count below the footer's row count.
    sales_df = source_files.read(schema, skip_unreadable=True)
    return sales_df.groupBy("file", *(field.name for field in group_fields)).agg(
        count("*").alias("scanned_rows"),
        count_if(col("quantity_sold") < 0).alias("negative_quantity_rows"),
        count_if(col("revenue") < 0).alias("negative_revenue_rows"),
        F.min("quantity_sold").alias("least_quantity"),
    )
