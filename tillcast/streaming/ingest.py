"""Streaming validation and deduplication of sales records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.frames import join_lookup
from tillcast.operators.rollups import SALES_KEY, all_not_null
from tillcast.settings import StreamSettings
from tillcast.sources.scratch import materialized
from tillcast.sources.versioned import VersionedTable, shard_by_month
from tillcast.streaming.batches import start_foreach_batch

# Ingestion metadata: arrival time and source position. Rows that differ only in these columns are duplicates.
_ARRIVAL_ORDER_COLUMNS = ("received_at", "source_file", "source_row")


class SalesIngest:
    """Appends sales to ``accepted``, or to ``quarantine`` with a ``status`` of missing_key, negative or duplicate."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.output_dir = output_dir
        self.accepted = VersionedTable(
            spark, f"{output_dir}/accepted", shard_by_month()
        )
        self.quarantine = VersionedTable(
            spark, f"{output_dir}/quarantine", shard_by_month(), repeats=True
        )

    def start(
        self, sales_df: DataFrame, settings: StreamSettings = StreamSettings()
    ) -> StreamingQuery:
        is_negative = (col("quantity_sold") < 0) | (col("revenue") < 0)
        validated_df = sales_df.withColumns(
            {
                "source_file": col("_metadata.file_path"),
                "source_row": col("_metadata.row_index"),
                "fingerprint": xxhash64(
                    *sales_df.drop(*_ARRIVAL_ORDER_COLUMNS).columns
                ),
                "status": when(~all_not_null(SALES_KEY), "missing_key")
                .when(is_negative, "negative")
                .otherwise("accepted"),
            }
        )
        return start_foreach_batch(
            validated_df, self.apply_batch, self.output_dir, settings
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and route its rows to ``accepted`` or ``quarantine``.

        Duplicate candidates are found by counting fingerprints, so only the few rows that share one are compared in
        full. Accepted rows are committed last, so a replay before that commit classifies the rows the same way.
        """
        is_accepted = col("status") == "accepted"
        valid_df = batch_df.filter(is_accepted)
        batch_hashes_df = valid_df.select("fingerprint").distinct()
        existing_df = self.accepted.read_days(valid_df).join(
            batch_hashes_df, "fingerprint", "left_semi"
        )
        combined_df = existing_df.withColumn("in_batch", lit(False)).unionByName(
            valid_df.withColumn("in_batch", lit(True))
        )
        duplicate_hashes_df = (
            combined_df.groupBy("fingerprint")
            .count()
            .filter(col("count") > 1)
            .select("fingerprint")
        )
        with (
            materialized(duplicate_hashes_df, "fingerprints") as duplicate_hashes_df,
            materialized(
                combined_df.join(duplicate_hashes_df, "fingerprint", "left_semi"),
                "suspects",
            ) as candidates_df,
        ):
            classified_df = _mark_duplicates(candidates_df)
            self.quarantine.append(
                batch_id, batch_df.unionByName(classified_df).filter(~is_accepted)
            )
            unique_df = valid_df.join(
                duplicate_hashes_df, "fingerprint", "left_anti"
            ).select(batch_df.columns)
            self.accepted.append(
                batch_id, unique_df.unionByName(classified_df.filter(is_accepted))
            )


def _mark_duplicates(candidates_df: DataFrame) -> DataFrame:
    """Return the current batch's duplicate candidates with ``status`` set to accepted or duplicate.

    Only the first occurrence of a sale that is not already stored is accepted.
    """
    dedup_cols = candidates_df.drop("in_batch", *_ARRIVAL_ORDER_COLUMNS).columns
    arrival_order = struct("in_batch", *_ARRIVAL_ORDER_COLUMNS)
    first_arrivals_df = candidates_df.groupBy(*dedup_cols).agg(
        F.min(arrival_order).alias("first_copy")
    )
    joined_df = join_lookup(
        candidates_df.filter("in_batch"),
        first_arrivals_df,
        dedup_cols,
        match_nulls=True,
    )
    status = when(arrival_order == col("first_copy"), "accepted").otherwise("duplicate")
    return joined_df.withColumn("status", status).drop("in_batch", "first_copy")
