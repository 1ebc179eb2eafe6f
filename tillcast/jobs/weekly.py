"""Weekly pipeline: validate and land the feeds, quarantine days that fail, and publish the training table."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, bool_or, col, concat_ws, lit, when, xxhash64

from tillcast.jobs.landing import DATASETS, land_feeds, undated_path
from tillcast.operators.frames import (
    join_lookup,
    nan_to_null,
    create_small_dataframe,
    union_by_name,
)
from tillcast.operators.rollups import build_training_table
from tillcast.settings import RunSettings
from tillcast.sources import files
from tillcast.sources.delivery import Delivery
from tillcast.sources.feeds import (
    get_feed_path,
    get_feed_schema,
    has_feed,
    read_optional_feed,
)
from tillcast.sources.file_gate import (
    ValidationFailed,
    validate_source_files,
    scan_counts_by_file_and_date,
)
from tillcast.sources.layout import DailyRowCounts, publish_table, read_daily
from tillcast.sources.scratch import materialized

logger = logging.getLogger(__name__)

_INPUTS = ("sales", "customer_traffic", "promotions")


def run_weekly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Run the pending stages for these inputs and return the published training table."""
    return WeeklyRun(spark, data_dir, output_dir, settings).run()


@dataclass(frozen=True)
class WeeklyRun:
    """A resumable pipeline run. Stages are idempotent: each reads persisted upstream output and overwrites its own.

    Stages write ``validation``, ``dataset``, ``quarantine`` and ``training_table`` under ``output_dir``. The feeds are
    treated as a snapshot: dates landed only by an earlier run remain in the dataset but are not published.
    """

    spark: SparkSession
    data_dir: str
    output_dir: str
    settings: RunSettings

    def run(self) -> DataFrame:
        """Run the pipeline, skipping completed stages if the input files and ``strict`` setting are unchanged."""
        inputs = self._describe_inputs()
        progress = self._read_progress()
        completed_stages = progress["done"] if progress.get("inputs") == inputs else []
        for stage in (self.validate, self.land, self.quarantine, self.publish):
            if stage.__name__ not in completed_stages:
                files.write_json(
                    self.spark,
                    self._progress_path,
                    {"inputs": inputs, "done": completed_stages},
                )
                self._attempt(stage)
                completed_stages.append(stage.__name__)
        files.write_json(
            self.spark,
            self._progress_path,
            {"inputs": inputs, "done": completed_stages},
        )
        return self.spark.read.parquet(f"{self.output_dir}/training_table")

    def validate(self) -> None:
        """Validate the raw source files, since landed copies would hide missing columns and empty files.

        Daily row counts computed during validation are saved so that later stages need not rescan the feeds for them.
        """
        source_files = Delivery.inspect(
            self.spark, get_feed_path(self.data_dir, "product_sales")
        )
        with materialized(
            scan_counts_by_file_and_date(source_files), "file-days"
        ) as file_stats_df:
            validation = validate_source_files(
                source_files, f"{self.output_dir}/validation", file_stats_df
            )
            if self.settings.strict:
                validation.raise_if_failed()
            validation.raise_if_unreadable()
            publish_table(
                _issues_by_day(file_stats_df, validation.report),
                f"{self.output_dir}/validation/days",
            )
            daily_counts = {
                "sales": _collect_daily_counts(file_stats_df, F.sum("scanned_rows"))
            }
        for feed in ("promotions", "customer_traffic"):
            feed_df = read_optional_feed(self.spark, self.data_dir, feed)
            if feed == "customer_traffic":
                daily_counts[feed] = _collect_daily_counts(feed_df, F.count("*"))
            row_count = (
                sum(daily_counts[feed].values())
                if feed in daily_counts
                else feed_df.count()
            )
            logger.info(
                "%s has %d rows of %d columns", feed, row_count, len(feed_df.columns)
            )
        payload = {
            name: {str(day): count for day, count in counts.items() if day}
            for name, counts in daily_counts.items()
        }
        files.write_json(self.spark, self._day_rows_path, payload)

    def land(self) -> None:
        land_feeds(
            self.spark, self.data_dir, self._dataset_dir, _INPUTS, self._day_rows()
        )

    def quarantine(self) -> None:
        failed_dates = {
            day: issues for day, issues in self._delivered_days().items() if issues
        }
        reasons_df = create_small_dataframe(
            self.spark, failed_dates.items(), "date date, reason string"
        )
        failed_df = (
            self._read_daily("sales")
            .filter(col("date").isin(list(failed_dates)))
            .join(reasons_df, "date")
        )
        undated_df = self._read_whole("sales", undated_path(self._dataset_dir, "sales"))
        rejected_df = failed_df.unionByName(
            undated_df.withColumn("reason", lit("missing_date"))
        )
        publish_table(rejected_df, f"{self.output_dir}/quarantine")

    def publish(self) -> None:
        valid_dates = [
            day for day, issues in self._delivered_days().items() if not issues
        ]
        traffic_dates = list(self._day_rows()["customer_traffic"])
        sales_df = self._read_daily("sales").filter(col("date").isin(valid_dates))
        traffic_df = self._read_daily("customer_traffic").filter(
            col("date").isin(traffic_dates)
        )
        promotions_df = self._read_whole(
            "promotions", f"{self._dataset_dir}/promotions"
        )
        publish_table(
            build_training_table(sales_df, promotions_df, traffic_df),
            f"{self.output_dir}/training_table",
        )

    @property
    def _dataset_dir(self) -> str:
        return f"{self.output_dir}/dataset"

    @property
    def _progress_path(self) -> str:
        return f"{self.output_dir}/progress.json"

    @property
    def _day_rows_path(self) -> str:
        return f"{self.output_dir}/validation/day_rows.json"

    def _attempt(self, stage: Callable[[], None]) -> None:
        for retries_left in range(self.settings.retries, -1, -1):
            try:
                logger.info("Stage %s", stage.__name__)
                stage()
                return
            except Exception as error:
                if not retries_left or isinstance(error, ValidationFailed):
                    raise
                logger.warning(
                    "Stage %s failed and is tried again: %s", stage.__name__, error
                )

    def _read_progress(self) -> dict:
        """Read saved progress, ignoring it if it is corrupt or the daily counts are missing; reruns are always safe."""
        if not all(
            files.exists(self.spark, path)
            for path in (self._progress_path, self._day_rows_path)
        ):
            return {}
        try:
            return files.read_json(self.spark, self._progress_path)
        except ValueError:
            return {}

    def _describe_inputs(self) -> dict:
        feeds = [
            DATASETS[name]
            for name in _INPUTS
            if name == "sales" or has_feed(self.spark, self.data_dir, name)
        ]
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([get_feed_path(self.data_dir, feed) for feed in feeds])
        fingerprint = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        # The binaryFile source skips zero-byte files, so count files too in order to detect them as an input change.
        fs, sales_path = files.resolve_hadoop_path(
            self.spark, get_feed_path(self.data_dir, "product_sales")
        )
        sales_file_count = fs.getContentSummary(sales_path).getFileCount()
        return {
            "files": fingerprint,
            "sales_files": sales_file_count,
            "strict": self.settings.strict,
        }

    def _delivered_days(self) -> dict[datetime.date, str]:
        """Return the validation issues for each source date. Collects at most one row per calendar day."""
        return dict(
            self.spark.read.parquet(f"{self.output_dir}/validation/days").collect()
        )

    def _day_rows(self) -> dict[str, DailyRowCounts]:
        """Return the saved daily row counts for the sales and customer traffic datasets."""
        return {
            dataset: {
                datetime.date.fromisoformat(day): count for day, count in counts.items()
            }
            for dataset, counts in files.read_json(
                self.spark, self._day_rows_path
            ).items()
        }

    def _read_daily(self, dataset: str) -> DataFrame:
        return read_daily(
            self.spark,
            f"{self._dataset_dir}/{dataset}",
            get_feed_schema(DATASETS[dataset]),
        )

    def _read_whole(self, dataset: str, path: str) -> DataFrame:
        return nan_to_null(
            self.spark.read.schema(get_feed_schema(DATASETS[dataset])).parquet(path)
        )


def _collect_daily_counts(
    df: DataFrame, count_expr: Column
) -> dict[datetime.date | None, int]:
    return dict(df.groupBy("date").agg(count_expr).collect())


def _issues_by_day(file_stats_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Aggregate validation issues by date.

    A date fails if its own rows have a negative quantity or revenue, or if it appears in the name or rows of a file
    that has zero bytes or missing columns.
    """
    joined_df = join_lookup(file_stats_df, report_df.select("file", "issues"), ["file"])
    dated_df = union_by_name(
        [joined_df, report_df.select(col("file_date").alias("date"), "issues")]
    ).dropna(subset="date")
    checks = {
        **{
            issue: col("issues").contains(issue)
            for issue in ("zero_bytes", "missing_columns")
        },
        # Quantities are cast to integers on landing, which truncates values between -1 and 0 to 0.
        "negative_quantity": col("least_quantity") <= -1,
        "negative_revenue": col("negative_revenue_rows") > 0,
    }
    issues = concat_ws(
        ",", *(when(bool_or(condition), issue) for issue, condition in checks.items())
    )
    return dated_df.groupBy("date").agg(issues.alias("issues"))
