"""Helpers for reading a feed as a stream and processing its micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tillcast.operators.frames import nan_to_null
from tillcast.settings import StreamSettings
from tillcast.sources import files
from tillcast.sources.feeds import SCHEMAS, get_feed_path
from tillcast.sources.scratch import materialized
from tillcast.sources.versioned import VersionedTable


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    name: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Read a feed as a file stream with its declared schema, converting NaN to null."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if settings.max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", settings.max_files_per_batch)
    # The file source requires a directory or a glob, so a single-file feed uses a glob that matches only that file.
    is_single_file = files.is_file(spark, get_feed_path(data_dir, name))
    return nan_to_null(
        reader.parquet(
            get_feed_path(data_dir, f"{{{name}}}" if is_single_file else name)
        )
    )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Call ``batch_fn(batch_df, batch_id)`` for every micro-batch, resuming from the checkpoint in ``output_dir``."""
    writer = stream_df.writeStream.foreachBatch(batch_fn).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    return writer.trigger(**trigger).start()


@contextmanager
def marking_new(
    rows: DataFrame, keys: Sequence[str], seen: VersionedTable, batch: int
) -> Iterator[DataFrame]:
    """Yield ``rows`` with an ``is_new`` flag for keys not seen in any earlier batch.

    ``rows`` must be unique by ``keys``. New keys are appended to ``seen`` only after the ``with`` block has written its
    results, so a batch that fails partway through flags the same keys as new when it is replayed.
    """
    with materialized(rows, "batch") as staged_df:
        seen_df = seen.read_days(staged_df.select(*keys)).withColumn(
            "is_new", lit(False)
        )
        flagged_df = staged_df.join(seen_df, list(keys), "left").fillna(
            {"is_new": True}
        )
        yield flagged_df
        seen.append(batch, flagged_df.filter("is_new").select(*keys))
