"""Expressions for sums, approximate quantiles and category labels, including their null handling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    initcap,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    when,
)
from pyspark.sql.types import BooleanType, StructField

MISSING_LABEL = "nan"

# A KLL sketch of this size has a rank error of about 0.02%.
_SKETCH_SIZE = 16384


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def array_sum(array_col: Column | str) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(array_col, lit(0.0), lambda acc, x: acc + x)


def approx_quantiles(column: str, probabilities: Sequence[float]) -> Column:
    """Return a fixed-memory aggregate of approximate quantiles, which is null for empty or all-null input."""
    sketch = kll_sketch_agg_double(col(column).cast("double"), _SKETCH_SIZE)
    ranks = expr(
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    return when(count(column) > 0, kll_sketch_get_quantile_double(sketch, ranks))


def to_category_label(field: StructField) -> Column:
    """Cast a categorical column to string labels, using ``True``/``False`` for booleans and ``nan`` for null."""
    label = col(field.name).cast("string")
    return coalesce(
        initcap(label) if isinstance(field.dataType, BooleanType) else label,
        lit(MISSING_LABEL),
    )
