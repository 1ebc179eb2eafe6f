"""Helpers for applying vectorized functions to text or list columns in slices of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

State = TypeVar("State")


def map_slices(
    column: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = 1 << 20,
) -> Column:
    """Apply ``func`` to slices of about ``slice_size`` bytes or list elements. It must return one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch, slice_size))

    # The UDF is pure. Marking it nondeterministic stops the optimizer from re-evaluating it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(column)


def iter_slices(values: pa.Array, max_size: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_size`` bytes or list elements. A larger value gets its own slice."""
    offsets = sizes_to_offsets(value_sizes(values))
    start = 0
    while start < len(values):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield values[start:stop]
        start = stop


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing existing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    temp_df = df.withColumn(temp_col, struct)
    return temp_df.withColumns(
        {name: col(temp_col)[name] for name in temp_df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], State]
) -> Callable[[], State]:
    """Return a getter that calls ``factory`` once per Python worker, so tasks reuse the result and its caches.

    This relies on workers retaining broadcast values between tasks. If a worker is lost, the result is rebuilt.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_state() -> State:
        if "built" not in broadcast.value:
            broadcast.value["built"] = cloudpickle.loads(broadcast.value["recipe"])()
        return broadcast.value["built"]

    return get_state


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating nulls as empty strings."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given ``sizes``, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with zero for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets into that buffer."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at the byte ``offsets`` into an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def strided_positions(offsets: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and absolute position of every ``step``-th element in each segment of ``offsets``."""
    counts = -(-np.diff(offsets) // step)
    segments = np.repeat(np.arange(len(counts)), counts)
    return (
        segments,
        offsets[segments]
        + (np.arange(len(segments)) - sizes_to_offsets(counts)[segments]) * step,
    )
