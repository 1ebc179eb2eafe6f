"""Land the raw feeds as a partitioned dataset for downstream jobs."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, localtimestamp, weekday

from tillcast.functions.dates import SUNDAY
from tillcast.operators.frames import union_labeled
from tillcast.session import run_together
from tillcast.sources.feeds import create_empty_feed, has_feed, read_raw_feed
from tillcast.sources.layout import (
    DailyRowCounts,
    publish_table,
    stored_files,
    write_daily,
    write_weekly,
)

# Dataset name -> source feed.
DATASETS = {
    "sales": "product_sales",
    "customer_traffic": "customer_traffic",
    "inventory": "inventory",
    "promotions": "promotions",
    "store_events": "store_event_spans",
}
_DATED_WRITERS = {
    "sales": write_daily,
    "customer_traffic": write_daily,
    "inventory": write_weekly,
}


def undated_path(dataset_dir: str, dataset: str) -> str:
    """Return the path for rows that cannot be partitioned because their date is null."""
    return f"{dataset_dir}/undated/{dataset}"


def land_feeds(
    spark: SparkSession,
    data_dir: str,
    dataset_dir: str,
    datasets: Sequence[str] = tuple(DATASETS),
    daily_counts: Mapping[str, DailyRowCounts] | None = None,
) -> None:
    """Write feed rows unchanged, overwriting their daily or weekly partitions and the two unpartitioned tables.

    Missing feeds other than sales are treated as empty. Datasets in ``daily_counts`` are not recounted.
    """

    def land_dataset(dataset: str) -> None:
        feed = DATASETS[dataset]
        should_read = dataset == "sales" or has_feed(spark, data_dir, feed)
        df = (
            read_raw_feed(spark, data_dir, feed)
            if should_read
            else create_empty_feed(spark, feed)
        )
        if dataset in _DATED_WRITERS:
            _DATED_WRITERS[dataset](
                df, f"{dataset_dir}/{dataset}", (daily_counts or {}).get(dataset)
            )
            _write_undated_rows(df, dataset_dir, dataset)
        else:
            publish_table(df, f"{dataset_dir}/{dataset}")

    run_together(spark, (partial(land_dataset, dataset) for dataset in datasets))


def write_file_inventory(
    spark: SparkSession, dataset_dir: str, datasets: Sequence[str] = tuple(DATASETS)
) -> DataFrame:
    """Write an inventory of each dataset's files and their row counts to ``metadata/files``."""
    listings = run_together(
        spark,
        (partial(stored_files, spark, f"{dataset_dir}/{name}") for name in datasets),
    )
    files_df = union_labeled("dataset", dict(zip(datasets, listings, strict=True)))
    return publish_table(files_df, f"{dataset_dir}/metadata/files")


def backfill_days(
    df: DataFrame,
    dataset_dir: str,
    dataset: str,
    arrived_since: datetime.datetime | None,
) -> None:
    """Fully rewrite each daily partition that received a row at or after ``arrived_since``.

    Other partitions are left untouched. If ``arrived_since`` is None, every date in ``df`` is written.
    """
    _write_undated_rows(df, dataset_dir, dataset)
    if arrived_since is not None:
        late_df = df.filter(
            col("received_at") >= lit(arrived_since.isoformat()).cast("timestamp_ntz")
        )
        # Distinct dates are few enough to collect, and a literal filter lets the scan skip the other dates.
        affected_dates = [
            day for (day,) in late_df.select("date").dropna().distinct().collect()
        ]
        df = df.filter(col("date").isin(affected_dates))
    write_daily(df, f"{dataset_dir}/{dataset}")


def write_manifest(spark: SparkSession, data_dir: str, dataset_dir: str) -> DataFrame:
    """Overwrite ``metadata/manifest`` with one row: the date range, entity counts and file counts per table."""
    date_dfs = {
        name: read_raw_feed(spark, data_dir, DATASETS[name]).select("date")
        for name in _DATED_WRITERS
    }
    dates_df = union_labeled("dataset", date_dfs).dropna().distinct()
    dataset_col = col("dataset")
    entity_counts = {
        f"n_{feed}": read_raw_feed(spark, data_dir, feed).agg(count("*")).scalar()
        for feed in ("stores", "products")
    }
    file_counts = {
        "sales_files": count_if(dataset_col == "sales"),
        "traffic_files": count_if(dataset_col == "customer_traffic"),
        "inventory_files": count_if(
            (dataset_col == "inventory") & (weekday("date") == SUNDAY)
        ),
        "promotion_files": lit(1).cast("bigint"),
        "store_event_files": lit(1).cast("bigint"),
    }
    columns = {
        "written_at": localtimestamp(),
        "start_date": F.min("date"),
        "end_date": F.max("date"),
        **entity_counts,
        **file_counts,
        "total_files": sum(file_counts.values()),
    }
    manifest_df = dates_df.agg(*(expr.alias(name) for name, expr in columns.items()))
    return publish_table(manifest_df, f"{dataset_dir}/metadata/manifest")


def _write_undated_rows(df: DataFrame, dataset_dir: str, dataset: str) -> None:
    publish_table(df.filter(col("date").isNull()), undated_path(dataset_dir, dataset))
