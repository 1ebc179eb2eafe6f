"""Scratch space in the shared folder named by ``spark.checkpoint.dir``.

Intermediate tables written here survive the loss of any executor. Every scratch folder has a fresh random name, and
only those folders are ever removed.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import files


def ensure_shared_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors, and use it as the checkpoint directory if none is set.

    The root must be configured except in local mode, where it defaults to a subdirectory of the Spark warehouse.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    path = f"{ensure_shared_root(spark)}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, avoiding recomputation and giving the optimizer its actual size."""
    return _materialize_to_parquet(df, create_scratch_dir(df.sparkSession, label))


@contextmanager
def materialized(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on context exit so long-running streams do not leak storage."""
    scratch_dir = create_scratch_dir(df.sparkSession, label)
    try:
        yield _materialize_to_parquet(df, scratch_dir)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(df.sparkSession, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` to executor-local disk for reuse within the context. No-op if it is already cached."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist(StorageLevel.DISK_ONLY)
    finally:
        df.unpersist()


def _materialize_to_parquet(df: DataFrame, empty_dir: str) -> DataFrame:
    df.write.mode("append").parquet(empty_dir)
    return df.sparkSession.read.schema(df.schema).parquet(empty_dir)
