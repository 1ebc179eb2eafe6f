"""Calendar expressions. Weekdays are numbered from Monday = 0."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    cos,
    date_add,
    date_from_unix_date,
    dayofmonth,
    dayofyear,
    quarter,
    sequence,
    sin,
    unix_date,
    weekofyear,
    when,
    year,
)

MONDAY = 0
THURSDAY = 3
FRIDAY = 4
SATURDAY = 5
SUNDAY = 6

# Fixed-date US federal holidays: (month, day, optional first year observed).
FIXED_HOLIDAYS = {
    "New Year's Day": (1, 1, None),
    "Juneteenth": (6, 19, 2021),
    "Independence Day": (7, 4, None),
    "Veterans Day": (11, 11, None),
    "Christmas Day": (12, 25, None),
}

# Floating US federal holidays: (month, earliest possible day of month, weekday).
FLOATING_HOLIDAYS = {
    "Martin Luther King Jr. Day": (1, 15, MONDAY),
    "Washington's Birthday": (2, 15, MONDAY),
    "Memorial Day": (5, 25, MONDAY),
    "Labor Day": (9, 1, MONDAY),
    "Columbus Day": (10, 8, MONDAY),
    "Thanksgiving Day": (11, 22, THURSDAY),
}


def is_weekend(date: Column) -> Column:
    return F.weekday(date) >= SATURDAY


def is_us_holiday(date: Column) -> Column:
    """Return true for US federal holidays, including the Friday or Monday on which a weekend holiday is observed."""
    weekday = F.weekday(date)
    month_day = _month_day(date)
    floating_conditions = (
        (weekday == holiday_weekday)
        & (month_day - (month * 100 + earliest_day)).isin(*range(7))
        for month, earliest_day, holiday_weekday in FLOATING_HOLIDAYS.values()
    )
    adjacent_weekend_day = date_add(
        date, when(weekday == FRIDAY, 1).when(weekday == MONDAY, -1).otherwise(0)
    )
    return (
        reduce(or_, floating_conditions)
        | _is_fixed_holiday(date)
        | _is_fixed_holiday(adjacent_weekend_day)
    )


DATE_PARTS: dict[str, Callable[[Column], Column]] = {
    "year": year,
    "month": F.month,
    "day": dayofmonth,
    "dayofweek": F.weekday,
    "dayofyear": dayofyear,
    "quarter": quarter,
    "weekofyear": weekofyear,
    "is_weekend": lambda date: is_weekend(date).cast("int"),
    "is_holiday": lambda date: is_us_holiday(date).cast("int"),
}

# Period of each cyclical date part. Every month is treated as 31 days long.
CYCLE_LENGTHS = {"month": 12, "day": 31, "dayofweek": 7}


def encode_cyclical_parts(date: Column) -> dict[str, Column]:
    """Encode cyclical date parts as sine/cosine pairs, so that December is adjacent to January."""
    columns = {}
    for part, period in CYCLE_LENGTHS.items():
        angle = DATE_PARTS[part](date) * math.tau / period
        columns |= {f"{part}_sin": sin(angle), f"{part}_cos": cos(angle)}
    return columns


def period_position_features(date: Column) -> dict[str, Column]:
    """Return features describing a date's position within its month and quarter."""
    day = dayofmonth(date)
    month_of_quarter = F.month(date) - (quarter(date) - 1) * 3
    return {
        "day_of_month": day,
        "days_since_month_start": day,
        "is_month_start": (day <= 5).cast("int"),
        "is_month_end": (day >= 25).cast("int"),
        "week_of_month": ceil(day / 7).cast("int"),
        "quarter_progress": month_of_quarter,
        "is_quarter_end": (month_of_quarter == 3).cast("int"),
    }


def to_epoch_day(date: Column | str) -> Column:
    """Return days since 1970-01-01, as a long to avoid overflow when adding a duration."""
    return unix_date(date).cast("bigint")


def dates_between(start: Column, end: Column) -> Column:
    """Return the dates between two :func:`to_epoch_day` values, inclusive, or null if ``end`` precedes ``start``."""
    return when(
        start <= end,
        sequence(*(date_from_unix_date(day.cast("int")) for day in (start, end))),
    )


def _month_day(date: Column) -> Column:
    return F.month(date) * 100 + dayofmonth(date)


def _is_fixed_holiday(date: Column) -> Column:
    month_day = _month_day(date)
    unconditional_days = [
        month * 100 + day
        for month, day, start_year in FIXED_HOLIDAYS.values()
        if not start_year
    ]
    year_dependent_conditions = (
        (month_day == month * 100 + day) & (year(date) >= start_year)
        for month, day, start_year in FIXED_HOLIDAYS.values()
        if start_year
    )
    return reduce(or_, year_dependent_conditions, month_day.isin(unconditional_days))
