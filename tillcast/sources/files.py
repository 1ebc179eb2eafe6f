"""File and metadata helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_paths(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted paths that match the glob ``pattern``, relative to ``directory``."""
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in _glob(spark, directory, pattern))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(content, indent=2).encode())
    finally:
        stream.close()


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create ``path`` by writing and renaming a staging file, so readers never see a partial write."""
    staging_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, staging_path, content)
    rename(spark, staging_path, path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"Could not move {source} to {target}")


def _glob(spark: SparkSession, directory: str, pattern: str) -> Sequence[Any]:
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    fs, glob_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(glob_path) or ()
