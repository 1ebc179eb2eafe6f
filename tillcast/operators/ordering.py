"""Distributed operations that depend on a global row order.

A window without partition keys runs in a single task. These operators range-partition the rows instead, process each
partition in its own task, and exchange only a few summary values per partition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillcast.operators.frames import (
    join_lookup,
    get_shuffle_partitions,
    repartition_by_keys,
    estimate_partition_count,
)
from tillcast.sources.scratch import materialize

POSITION = "_position"
BLOCK = "_block"

_RANGE = "_range"
_BLOCKS_PER_PARTITION = 8
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class OrderedTable:
    """A table with a zero-based global row index, ``_position``, and a ``_block`` ID that groups consecutive rows.

    There are at most eight blocks per shuffle partition, regardless of table size.
    """

    rows: DataFrame
    row_count: int
    block_rows: int

    @classmethod
    def sort(
        cls, df: DataFrame, order_by: Sequence[str], measures: Sequence[str] = ()
    ) -> OrderedTable:
        """Number the rows in ascending order of the ``order_by`` columns, nulls last.

        Numeric ``measures`` that contain no nulls are marked non-nullable, so later steps can skip null checks.
        """
        sort_keys = [asc_nulls_last(name) for name in order_by]
        # AQE coalesces small range partitions, but never exceeds the configured shuffle partition count.
        partition_args = (
            [num_partitions]
            if (num_partitions := estimate_partition_count(df))
            > get_shuffle_partitions(df)
            else []
        )
        partitioned_df = df.repartitionByRange(
            *partition_args, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        local_index = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        # Range boundaries are sampled, so materialize to ensure counting and numbering see the same partitions.
        partitioned_df = materialize(
            partitioned_df.withColumns(
                {_RANGE: spark_partition_id(), POSITION: local_index}
            ),
            "ordered",
        )
        counts, null_columns = _collect_range_stats(
            partitioned_df, [name for name in measures if df.schema[name].nullable]
        )
        partitioned_df = _mark_non_nullable(
            partitioned_df, [name for name in measures if name not in null_columns]
        )
        offsets = list(
            accumulate(
                (counts.get(index, 0) for index in range(max(counts, default=0) + 1)),
                initial=0,
            )
        )
        block_rows = max(
            math.ceil(
                offsets[-1] / (_BLOCKS_PER_PARTITION * get_shuffle_partitions(df))
            ),
            1,
        )
        position = expr(
            f"array({', '.join(f'{offset}L' for offset in offsets)})[{_RANGE}] + {POSITION}"
        )
        indexed_df = partitioned_df.withColumn(POSITION, position).withColumn(
            BLOCK, expr(f"{POSITION} div {block_rows}")
        )
        return cls(indexed_df.drop(_RANGE), offsets[-1], block_rows)

    def with_rows(self, rows: DataFrame) -> OrderedTable:
        return replace(self, rows=rows)

    def to_frame(self, position_column: str | None = None) -> DataFrame:
        """Return the DataFrame without helper columns, keeping the row index as ``position_column`` if given."""
        df = (
            self.rows.withColumn(position_column, col(POSITION))
            if position_column
            else self.rows
        )
        return df.drop(POSITION, BLOCK)

    def looking_back(
        self, lookback: int, transform: Callable[[DataFrame], DataFrame]
    ) -> OrderedTable:
        """Apply windows partitioned by ``_block`` and ordered by ``_position``, with up to ``lookback`` preceding rows.

        Each block is padded with copies of the preceding rows, so the result matches a single global window.
        """
        target_blocks = expr(
            f"sequence({BLOCK}, ({POSITION} + {lookback}) div {self.block_rows})"
        )
        padded_df = repartition_by_keys(
            self.rows.withColumn(BLOCK, explode(target_blocks)), [BLOCK]
        )
        return self.with_rows(
            transform(padded_df).filter(f"{BLOCK} = {POSITION} div {self.block_rows}")
        )

    def filled(self, columns: Sequence[str], backward: bool = True) -> OrderedTable:
        """Forward-fill nulls in ``columns``, and backfill leading nulls if ``backward`` is set."""
        running_window = (
            Window.partitionBy(BLOCK)
            .orderBy(asc_nulls_last(POSITION))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        fill_exprs = {
            name: coalesce(last(name, True).over(running_window), f"_carried_{name}")
            for name in columns
        }
        carryover_df = broadcast(self._carried_into_blocks(columns, backward))
        filled_df = self.rows.join(carryover_df, BLOCK, "left").withColumns(fill_exprs)
        return self.with_rows(filled_df.select(self.rows.columns))

    def _carried_into_blocks(self, columns: Sequence[str], backward: bool) -> DataFrame:
        """Return the fill values for each block's leading nulls. The block count is bounded, so the result is small."""
        boundary_aggs = []
        for name in columns:
            position = when(col(name).isNotNull(), col(POSITION))
            boundary_aggs += [
                min_by(name, position).alias(f"first_{name}"),
                max_by(name, position).alias(f"last_{name}"),
            ]
        boundaries = (
            self.rows.groupBy(BLOCK).agg(*boundary_aggs).toArrow().sort_by(BLOCK)
        )
        carryover = {BLOCK: boundaries[BLOCK]}
        for name in columns:
            first_values = boundaries[f"first_{name}"].drop_null()
            last_values = boundaries[f"last_{name}"]
            initial_fill = (
                first_values[:1].chunks
                if backward and len(first_values)
                else [pa.nulls(1, last_values.type)]
            )
            carryover[f"_carried_{name}"] = pc.fill_null_forward(
                pa.concat_arrays(initial_fill + last_values.chunks)
            )[: len(last_values)]
        ddl_fields = (
            f"`_carried_{name}` {self.rows.schema[name].dataType.simpleString()}"
            for name in columns
        )
        return self.rows.sparkSession.createDataFrame(
            pa.table(carryover), f"{BLOCK} bigint, {', '.join(ddl_fields)}"
        )


def _collect_range_stats(
    partitioned_df: DataFrame, columns: Sequence[str]
) -> tuple[dict[int, int], set[str]]:
    """Collect the row count per range partition and the ``columns`` that contain nulls, in a single pass."""
    has_null = (bool_or(isnull(name)).alias(name) for name in columns)
    stats = (
        partitioned_df.groupBy(_RANGE)
        .agg(count("*").alias("_rows"), *has_null)
        .collect()
    )
    return {row[_RANGE]: row["_rows"] for row in stats}, {
        name for row in stats for name in columns if row[name]
    }


def _mark_non_nullable(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mark null-free numeric ``columns`` as non-nullable in the schema. The ``coalesce`` default is never used."""
    return df.withColumns(
        {
            name: coalesce(name, lit(0).cast(df.schema[name].dataType))
            for name in columns
        }
    )


def add_position(
    df: DataFrame, order_by: Sequence[str], position_column: str = "position"
) -> DataFrame:
    """Add a zero-based global row index in ascending order of the ``order_by`` columns, nulls last."""
    return OrderedTable.sort(df, order_by).to_frame(position_column)


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group total ``<column>_total`` per ``by`` group.

    Supports groups of any size, up to the whole table.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(_RANGE, spark_partition_id()),
        "ranges",
    )
    partition_window = Window.partitionBy(*by, _RANGE).orderBy(*order_by)
    running_window = partition_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name in columns:
        totals[f"{name}_so_far"] = coalesce(f"_before_{name}", lit(0)) + F.sum(
            name
        ).over(running_window)
        totals[f"{name}_total"] = coalesce(
            f"_total_{name}", F.sum(name).over(full_window)
        )
    offsets_df = broadcast(_compute_cross_range_totals(partitioned_df, by, columns))
    joined_df = join_lookup(partitioned_df, offsets_df, [*by, _RANGE], match_nulls=True)
    return joined_df.withColumns(totals).select(*df.columns, *totals)


def _compute_cross_range_totals(
    partitioned_df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return preceding and total sums for groups that span range partitions, at most two rows per partition."""
    group_window = Window.partitionBy(*by).orderBy(_RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    subtotals_df = partitioned_df.groupBy(*by, _RANGE).agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return subtotals_df.select(
        *by,
        _RANGE,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in columns
        ),
        *(F.sum(name).over(full_window).alias(f"_total_{name}") for name in columns),
        count("*").over(full_window).alias("_pieces"),
    ).filter(col("_pieces") > 1)


def take_first_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group with a one-based ``position``. Tasks trim groups before the shuffle."""
    position = row_number().over(
        Window.partitionBy(*by).orderBy(*(asc_nulls_last(name) for name in order_by))
    )
    return df.withColumn("position", position).filter(col("position") <= limit)


def filter_earliest_dates(df: DataFrame, num_dates: int) -> DataFrame:
    """Keep the rows of the earliest ``num_dates`` distinct dates. A literal cutoff allows predicate pushdown."""
    dates_df = df.select("date").dropna().distinct().orderBy("date").limit(num_dates)
    return df.filter(col("date") <= lit(dates_df.agg(F.max("date")).first()[0]))
