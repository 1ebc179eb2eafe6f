"""Save and load small fitted models on any storage Spark can write to, so later jobs can reuse them."""

from __future__ import annotations

import io
import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import SparkSession

from tillcast.operators.frames import create_small_dataframe

_SCHEMA = "description string, arrays binary"


def save_model(
    spark: SparkSession, path: str, metadata: dict, arrays: Sequence[np.ndarray]
) -> None:
    """Write JSON metadata and NumPy arrays as one Parquet row in a new directory. Never overwrites an existing model."""
    archive = io.BytesIO()
    np.savez(archive, *arrays)
    create_small_dataframe(
        spark, [(json.dumps(metadata), archive.getvalue())], _SCHEMA
    ).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[dict, list[np.ndarray]]:
    """Return the model's metadata and its arrays, in the order they were saved."""
    metadata_json, archive = spark.read.schema(_SCHEMA).parquet(path).first()
    return json.loads(metadata_json), list(np.load(io.BytesIO(archive)).values())
