"""Common DataFrame utilities shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    nanvl,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, FloatType, NumericType, StructType

ROWS_PER_WRITER = 500_000
# Compressed Parquet expands roughly 15x in a hash table or a sort.
STORED_BYTES_PER_TASK = 8 << 20


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any ``columns`` missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def find_matching_conditions(
    df: DataFrame, conditions: Mapping[str, Column]
) -> list[str]:
    """Return the names of the ``conditions`` that match at least one row, evaluated in a single pass."""
    results = df.agg(*map(bool_or, conditions.values())).first() if conditions else ()
    return [name for name, matched in zip(conditions, results, strict=True) if matched]


def columns_with_nulls(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that contain nulls. Skips the scan if none of them is nullable."""
    return find_matching_conditions(
        df, {name: isnull(name) for name in columns if df.schema[name].nullable}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null. Spark treats NaN as a value, so it would propagate through sums, means and maximums."""
    float_fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {
            field.name: nanvl(field.name, lit(None).cast(field.dataType))
            for field in float_fields
        }
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Uses Arrow to avoid starting Python workers when it is read."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labeled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def add_missing_keys(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Left join ``keys`` to ``df`` on ``column``, so that each missing key gets a row of nulls."""
    keys_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(keys))).alias(column)
    )
    return keys_df.join(df, column, "left")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` to the full shuffle partition count, before a step that multiplies rows or columns.

    Adaptive query execution (AQE) sizes partitions by their input and would give such a step too little parallelism.
    """
    return df.repartition(get_shuffle_partitions(df), *keys)


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate a partition count from the largest source of ``dfs``, rounded up to a multiple of the core count.

    Uses planner statistics, so no data is scanned. Sources of unknown size fall back to the shuffle partition count.
    """
    spark = dfs[0].sparkSession
    unknown_size = spark._jconf.defaultSizeInBytes()
    cores = spark.sparkContext.defaultParallelism
    plan_leaves = [df._jdf.queryExecution().analyzed().collectLeaves() for df in dfs]
    sizes = [
        int(str(leaves.apply(i).stats().sizeInBytes()))
        for leaves in plan_leaves
        for i in range(leaves.size())
    ]
    min_partitions = max(
        (
            size / STORED_BYTES_PER_TASK
            if size < unknown_size
            else get_shuffle_partitions(dfs[0])
        )
        for size in sizes
    )
    return cores * max(math.ceil(min_partitions / cores), 1)


def repartition_by_size(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into partitions of bounded size, before a high-cardinality aggregation.

    By default, Spark partially aggregates each input split, which here fills memory and spills while barely reducing
    the row count. It also never exceeds the configured shuffle partition count, regardless of table size.
    """
    return df.repartition(estimate_partition_count(df), *keys)


def join_copartitioned(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join like :func:`join_lookup`, using a shuffle hash join for an aggregated ``df`` without key skew.

    ``df`` is never sorted, and is not reshuffled if :func:`repartition_by_size` partitioned it by the same ``keys``.
    """
    num_partitions = estimate_partition_count(df, lookup_df)
    lookup_columns = lookup_df.drop(*keys).columns
    typed_lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType) for key in keys}
    )
    joined_df = df.repartition(num_partitions, *keys).join(
        typed_lookup_df.repartition(num_partitions, *keys).hint("shuffle_hash"),
        [*keys],
        "left",
    )
    return joined_df.select(*df.columns, *lookup_columns)


def repartition_by_period(
    df: DataFrame, period: Column, row_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Repartition by ``period``, an integer day or month key, salting large periods across several partitions.

    AQE splits by compressed size, so it can leave any number of identical rows in one partition. This function counts
    rows per period instead and salts by row position. Pass ``row_counts`` to skip the counting pass; the counts only
    affect partition sizing, not the resulting rows.
    """
    if row_counts is None:
        row_counts = dict(df.groupBy(period).count().collect())
    splits = [
        f"{key}, {math.ceil(n / ROWS_PER_WRITER)}"
        for key, n in row_counts.items()
        if n > ROWS_PER_WRITER
    ]
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(sum(row_counts.values()) / ROWS_PER_WRITER),
    )
    if not splits:
        return df.repartition(num_partitions, period)
    salt_buckets = coalesce(
        try_element_at(F.expr(f"map({', '.join(splits)})"), period), lit(1)
    )
    # Sort first so that the salt is deterministic when a task is retried after executor loss.
    return df.sortWithinPartitions(*df.columns).repartition(
        num_partitions, period, monotonically_increasing_id() % salt_buckets
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to ``lookup_df``, which has one row per key.

    Spark broadcasts the lookup if it is small enough. Otherwise it splits skewed partitions across several tasks, but
    only when both sides come directly from a shuffle. Adding the key hash to the join condition forces that shuffle,
    even for a lookup already partitioned by an aggregation, and gives the join a cheap leading sort key.
    """
    left_keys = [col(key) for key in keys]
    lookup_keys = {
        f"_lookup_{key}": col(key).cast(df.schema[key].dataType) for key in keys
    }
    right_keys = [col(name) for name in lookup_keys]
    key_conditions = (
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in zip(left_keys, right_keys, strict=True)
    )
    join_conditions = [xxhash64(*left_keys) == xxhash64(*right_keys), *key_conditions]
    return df.join(
        lookup_df.withColumns(lookup_keys).drop(*keys), join_conditions, how
    ).drop(*lookup_keys)


def global_aggregates(df: DataFrame, aggregates: Mapping[str, Column]) -> Column:
    """Return whole-table ``aggregates`` as a struct-valued scalar subquery, usable on any row without a join."""
    return df.agg(
        F.struct(*(expr.alias(name) for name, expr in aggregates.items()))
    ).scalar()


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``aggregates(name)`` for all ``columns`` in one pass, returning one row per group and ``column_name``."""
    structs = [
        F.struct(
            lit(column).alias("column_name"),
            *(expr.alias(name) for name, expr in aggregates(column).items()),
        )
        for column in columns
    ]
    return (
        df.groupBy(*by)
        .agg(array(*structs).alias("_columns"))
        .select(*by, inline("_columns"))
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to ``column_name`` and a double ``value``, dropping nulls. ``keep`` lists the ID columns."""
    doubles_df = df.select(
        *keep, *(col(name).cast("double").alias(name) for name in columns)
    )
    return doubles_df.unpivot(list(keep), list(columns), "column_name", "value").where(
        col("value").isNotNull()
    )
