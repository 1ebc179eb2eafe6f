"""Statistics over a sorted array of non-null doubles.

Expressions are generated as SQL strings: a set of rolling features has thousands of expression nodes, which are far
cheaper to parse than to build through individual Column API calls.
"""

from __future__ import annotations

_UNROLLED_TERMS = 32

# SQL templates for the supported rolling-window statistics. All except count return null for an empty array.
STATISTICS = {
    "count": "double(size({values}))",
    "sum": "if(size({values}) > 0, {sum}, null)",
    "mean": "{mean}",
    "var": "if(size({values}) > 1, {squared_deviations} / (size({values}) - 1), null)",
    "std": "if(size({values}) > 1, sqrt({squared_deviations} / (size({values}) - 1)), null)",
    "min": "get({values}, 0)",
    "max": "get({values}, size({values}) - 1)",
    "median": "(get({values}, shiftright(size({values}) - 1, 1)) + get({values}, shiftright(size({values}), 1))) / 2",
}
SINGLE_VALUE_STATISTICS = ("count", "sum", "mean", "min", "max", "median")


def mean_sql(array_col: str, max_length: int) -> str:
    """Return SQL for the mean of ``array_col``, which holds at most ``max_length`` elements."""
    return f"try_divide({_sum_sql(array_col, max_length, '{}')}, size({array_col}))"


def statistic_sql(
    statistic: str, array_col: str, max_length: int, mean_col: str
) -> str:
    """Return SQL for one of :data:`STATISTICS`. ``mean_col`` must hold the array's :func:`mean_sql` result."""
    if statistic not in STATISTICS:
        raise ValueError(
            f"Unknown statistic {statistic!r}; choose from {', '.join(STATISTICS)}"
        )
    return STATISTICS[statistic].format(
        values=array_col,
        mean=mean_col,
        sum=_sum_sql(array_col, max_length, "{}"),
        squared_deviations=_sum_sql(
            array_col, max_length, f"pow({{}} - {mean_col}, 2)"
        ),
    )


def _sum_sql(array_col: str, max_length: int, template: str) -> str:
    # Unrolled terms are compiled, whereas ``aggregate`` is interpreted, so it only handles the tail of a long array.
    # It is included for short arrays too, to keep the projection out of whole-stage code generation: the single
    # generated method would exceed the JIT compiler's size limit and run three times slower.
    num_unrolled = min(max_length, _UNROLLED_TERMS)
    terms = [
        f"coalesce({template.format(f'get({array_col}, {index})')}, 0D)"
        for index in range(num_unrolled)
    ]
    tail_sum = f"aggregate(slice({array_col}, {num_unrolled + 1}, {max_length}), 0D, (_sum, _item) -> _sum + {template.format('_item')})"
    return f"({' + '.join(terms)} + {tail_sum})"
