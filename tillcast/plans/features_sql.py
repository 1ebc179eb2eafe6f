"""DuckDB reference queries for :mod:`tillcast.plans.features`."""

from __future__ import annotations

from collections.abc import Mapping

from tillcast.plans.sales_sql import SALES_TRAINING_TABLE
from tillcast.plans.shared_sql import (
    PRODUCT_SALES,
    STORE_SALES,
    STORE_TRAFFIC,
    US_HOLIDAYS,
)

_STORE_WINDOW = "WINDOW w AS (PARTITION BY store_id ORDER BY date)"
_PRODUCT_WINDOW = "WINDOW w AS (PARTITION BY store_id, product_id ORDER BY date)"
_AGGREGATES = {
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
    "median": "median",
}
_LAGS = {
    f"sales_lag_{lag}": f"lag(sales, {lag}) OVER w" for lag in (1, 2, 3, 7, 14, 21, 30)
}
_SALES_WITH_PROMOTIONS = (
    f"(SELECT date, store_id, sales, has_promotion FROM ({SALES_TRAINING_TABLE}))"
)


def _select_list(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{expression} AS {name}" for name, expression in columns.items())


def _rolling_exprs(*statistics: str) -> dict[str, str]:
    return {
        f"sales_rolling_{window_size}_{stat}": f"{_AGGREGATES[stat]}(sales) OVER (w ROWS {window_size - 1} PRECEDING)"
        for window_size in (3, 6, 7, 14, 21, 30)
        for stat in statistics
    }


def _forward_backward_fill_expr(column: str) -> str:
    return f"""coalesce(last_value({column} IGNORE NULLS) OVER (w ROWS UNBOUNDED PRECEDING),
        first_value({column} IGNORE NULLS) OVER (w ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))"""


def _ewm_expr(values: str, span: int) -> str:
    return f"list_reduce({values}, lambda y, x: (1 - 2 / {span + 1}) * y + 2 / {span + 1} * x)"


def _ratio_exprs(*suffixes: str) -> str:
    return _select_list(
        {
            f"sales_ratio_to_{window_size}d{suffix}": f"sales / nullif(avg(sales) OVER (w ROWS {window_size - 1} PRECEDING) + 1, 0)"
            for suffix in suffixes
            for window_size in (7, 30)
        }
    )


_LAG_AND_ROLLING_FEATURES = _LAGS | _rolling_exprs(*_AGGREGATES)
_DATE_PARTS = """
    year(date)::INT AS year, month(date)::INT AS month, (isodow(date) - 1)::INT AS dayofweek,
    quarter(date)::INT AS quarter, (isodow(date) >= 6)::INT AS is_weekend"""
_CYCLE_FRACTIONS = {
    "month": "month(date) / 12",
    "day": "day(date) / 31",
    "dayofweek": "(isodow(date) - 1) / 7",
}
_CYCLICAL_COLUMNS = _select_list(
    {
        f"{part}_{trig_fn}": f"{trig_fn}(2 * pi() * {fraction})"
        for part, fraction in _CYCLE_FRACTIONS.items()
        for trig_fn in ("sin", "cos")
    }
)
_TREND = "row_number() OVER w - 1 AS trend, trend * trend AS trend_squared"
_DIFFERENCES = """
    sales - lag(sales) OVER w AS sales_velocity,
    sales - 2 * lag(sales) OVER w + lag(sales, 2) OVER w AS sales_acceleration"""
_PERIOD_POSITION = """
    day(date)::INT AS day_of_month, day(date)::INT AS days_since_month_start, (day(date) <= 5)::INT AS is_month_start,
    (day(date) >= 25)::INT AS is_month_end, ((day(date) - 1) // 7 + 1)::INT AS week_of_month,
    ((month(date) - 1) % 3 + 1)::INT AS quarter_progress, (month(date) % 3 = 0)::INT AS is_quarter_end"""
_WEEKEND = "if(isodow(date) >= 6, has_promotion, 0) AS promotion_weekend"

LAG_FEATURES = f"SELECT *, {_select_list(_LAGS)} FROM {STORE_SALES} {_STORE_WINDOW}"
ROLLING_MEAN = f"SELECT *, {_select_list(_rolling_exprs('mean'))} FROM {STORE_SALES} {_STORE_WINDOW}"
ROLLING_STD = f"SELECT *, {_select_list(_rolling_exprs('std'))} FROM {STORE_SALES} {_STORE_WINDOW}"
ROLLING_MIN = f"SELECT *, {_select_list(_rolling_exprs('min'))} FROM {STORE_SALES} {_STORE_WINDOW}"
ROLLING_MAX = f"SELECT *, {_select_list(_rolling_exprs('max'))} FROM {STORE_SALES} {_STORE_WINDOW}"
ROLLING_MEDIAN = f"SELECT *, {_select_list(_rolling_exprs('median'))} FROM {STORE_SALES} {_STORE_WINDOW}"
TREND_FEATURES = f"SELECT *, {_TREND} FROM {STORE_SALES} {_STORE_WINDOW}"
VELOCITY_ACCELERATION = f"SELECT *, {_DIFFERENCES} FROM {STORE_SALES} {_STORE_WINDOW}"
RATIO_TO_ROLLING_MEAN = (
    f"SELECT *, {_ratio_exprs('_avg', '')} FROM {STORE_SALES} {_STORE_WINDOW}"
)
DATE_FEATURES = f"SELECT *, {_DATE_PARTS} FROM {STORE_SALES}"
CYCLICAL_FEATURES = f"SELECT *, {_CYCLICAL_COLUMNS} FROM {STORE_SALES}"
PERIOD_POSITION_FEATURES = f"SELECT *, {_PERIOD_POSITION} FROM {STORE_SALES}"
PROMOTION_WEEKEND = f"SELECT *, {_WEEKEND} FROM {_SALES_WITH_PROMOTIONS}"
SORT_SERIES = f"SELECT *, row_number() OVER (ORDER BY store_id, date) - 1 AS position FROM {STORE_SALES}"
PRODUCT_SERIES_FEATURES = f"SELECT *, {_select_list(_LAG_AND_ROLLING_FEATURES)} FROM {PRODUCT_SALES} {_PRODUCT_WINDOW}"

FILL_FORWARD_BACKWARD = f"""
SELECT date, store_id, {_forward_backward_fill_expr("customer_count")} AS customer_count FROM {STORE_TRAFFIC} {_STORE_WINDOW}
"""

ALL_FEATURES = f"""
SELECT date, store_id, sales, {_DATE_PARTS}, {_select_list({name: _forward_backward_fill_expr(name) for name in _LAG_AND_ROLLING_FEATURES})}, {_CYCLICAL_COLUMNS}
FROM (SELECT *, {_select_list(_LAG_AND_ROLLING_FEATURES)} FROM {STORE_SALES} {_STORE_WINDOW}) {_STORE_WINDOW}
"""

ADVANCED_FEATURES = f"""
SELECT *, {_select_list({f"sales_ewm_{span}": _ewm_expr("list(sales) OVER w", span) for span in (7, 14)})},
       {_TREND}, {_DIFFERENCES}, {_ratio_exprs("_avg", "")}, {_PERIOD_POSITION}, {_WEEKEND}
FROM {_SALES_WITH_PROMOTIONS} {_STORE_WINDOW}
"""

_PRIOR_ROLLING_FEATURES = {
    f"prior_{window_size}_{stat}": f"{_AGGREGATES[stat]}(sales) OVER (w ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    for window_size in (7, 30)
    for stat in ("mean", "std", "median")
}

LEAK_FREE_FEATURES = f"""
SELECT *, {_select_list(_LAGS | _PRIOR_ROLLING_FEATURES)},
       {_ewm_expr("list(sales) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)", 7)} AS prior_ewm_7,
       sales_lag_1 - sales_lag_2 AS prior_velocity
FROM {PRODUCT_SALES} {_PRODUCT_WINDOW} QUALIFY row_number() OVER w > 30
"""

# Limit the EWM lookback to 300 rows; older values have weights below 1e-37.
SINGLE_SERIES_FEATURES = f"""
SELECT line_id, quantity, row_number() OVER w - 1 AS trend, lag(quantity, 1) OVER w AS quantity_lag_1,
       lag(quantity, 7) OVER w AS quantity_lag_7, lag(quantity, 30) OVER w AS quantity_lag_30,
       avg(quantity) OVER (w ROWS 29 PRECEDING) AS quantity_rolling_30_mean,
       stddev_samp(quantity) OVER (w ROWS 29 PRECEDING) AS quantity_rolling_30_std,
       median(quantity::DOUBLE) OVER (w ROWS 29 PRECEDING) AS quantity_rolling_30_median,
       {_ewm_expr("list(quantity::DOUBLE) OVER (w ROWS 300 PRECEDING)", 7)} AS quantity_ewm_7
FROM (SELECT DISTINCT * FROM order_lines WHERE quantity IS NOT NULL)
WINDOW w AS (ORDER BY ordered_at, line_id)
"""

TABLE_SCOPE_FEATURES = f"""
SELECT store_id, product_id, date, row_number() OVER w - 1 AS position, sales,
       {_select_list({f"sales_lag_{lag}": _forward_backward_fill_expr(f"sales_lag_{lag}") for lag in (1, 7, 30)})}, {_DIFFERENCES}, {_ratio_exprs("")}
FROM (SELECT *, {_select_list(_LAGS)} FROM {PRODUCT_SALES} {_PRODUCT_WINDOW})
WINDOW w AS (ORDER BY store_id, product_id, date)
"""


def _null_aware_ewm_expr(span: int) -> str:
    alpha = f"(2 / {span + 1})"
    decay = f"pow(1 - 2 / {span + 1}, x[1] - y[1])"
    update_expr = f"[x[1], ({decay} * y[2] + {alpha} * x[2]) / ({decay} + {alpha})]"
    return f"list_reduce(counts, lambda y, x: {update_expr})[2] AS customer_count_ewm_{span}"


EWM_FEATURES = f"""
SELECT date, store_id, customer_count, {_null_aware_ewm_expr(7)}, {_null_aware_ewm_expr(14)}
FROM (
    SELECT *, list([place, customer_count]::DOUBLE[]) FILTER (customer_count IS NOT NULL) OVER w AS counts
    FROM (SELECT *, row_number() OVER w AS place FROM {STORE_TRAFFIC} {_STORE_WINDOW}) {_STORE_WINDOW}
)
"""

HOLIDAY_FLAG = f"""
SELECT date, store_id, day(date)::INT AS day, dayofyear(date)::INT AS dayofyear, weekofyear(date)::INT AS weekofyear,
       (date IN {US_HOLIDAYS})::INT AS is_holiday
FROM {STORE_TRAFFIC}
"""

CATEGORICAL_INTERACTIONS = """
SELECT date, store_id, product_id, category,
       coalesce(store_id, 'nan') || '_' || coalesce(product_id, 'nan') AS store_id_product_id_interaction,
       coalesce(store_id, 'nan') || '_' || coalesce(category, 'nan') AS store_id_category_interaction,
       coalesce(product_id, 'nan') || '_' || coalesce(category, 'nan') AS product_id_category_interaction
FROM product_sales
"""
