"""DuckDB reference queries for :mod:`tillcast.plans.monitoring`."""

from tillcast.plans import MEASURES
from tillcast.plans.sales_sql import SALES_TRAINING_TABLE
from tillcast.plans.shared_sql import CUTOFF, FEEDS, STORE_SALES, union_all

_MONITORED_VALUES = union_all(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name, store_id, date >= {CUTOFF} AS is_new,
               t.{name}::DOUBLE AS value
        FROM {FEEDS[feed]} t"""
    for feed in ("product_sales", "customer_traffic")
    for name in MEASURES[feed]
)

_COUNTS = (
    "count(value) FILTER (NOT is_new) AS n_train, count(value) FILTER (is_new) AS n_new"
)
_MEAN_SHIFT_METRICS = """
    avg(value) FILTER (NOT is_new) AS train_mean, stddev_samp(value) FILTER (NOT is_new) AS train_std,
    avg(value) FILTER (is_new) AS new_mean, coalesce(abs(new_mean - train_mean) > 3 * train_std, false) AS shifted"""

PREDICTION_DATA_CHECK = f"SELECT table_name, column_name, {_MEAN_SHIFT_METRICS} FROM ({_MONITORED_VALUES}) GROUP BY 1, 2"

MEAN_SHIFT_CHECK = f"""
SELECT column_name, {_COUNTS}, {_MEAN_SHIFT_METRICS}
FROM (SELECT date >= {CUTOFF} AS is_new, COLUMNS(* EXCLUDE (date, store_id, is_holiday))::DOUBLE
      FROM ({SALES_TRAINING_TABLE}))
UNPIVOT (value FOR column_name IN (sales, quantity_sold, profit, customer_count, has_promotion))
GROUP BY 1
"""

STORE_MEAN_SHIFT = f"""
SELECT store_id, column_name, {_COUNTS}, {_MEAN_SHIFT_METRICS}
FROM ({_MONITORED_VALUES}) WHERE table_name = 'customer_traffic' AND store_id IS NOT NULL
GROUP BY 1, 2 HAVING n_train >= 2 AND n_new >= 1
"""

KS_DRIFT = f"""
SELECT table_name, column_name, {_COUNTS}, max(abs(train_share - new_share)) AS ks_statistic,
       coalesce(ks_statistic > 0.1, false) AS drifted
FROM (
    SELECT *,
           count(value) FILTER (NOT is_new) OVER up_to
           / nullif(count(value) FILTER (NOT is_new) OVER whole, 0) AS train_share,
           count(value) FILTER (is_new) OVER up_to
           / nullif(count(value) FILTER (is_new) OVER whole, 0) AS new_share
    FROM ({_MONITORED_VALUES})
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
GROUP BY 1, 2
"""

_FORECAST_ERRORS = f"""(
    SELECT today.date, today.store_id, today.sales, today.sales - earlier.sales AS error
    FROM {STORE_SALES} today
    JOIN {STORE_SALES} earlier ON earlier.store_id = today.store_id AND earlier.date = today.date - 7)"""
_METRICS = """
    count(*) AS n, count(*) FILTER (abs(sales) < 0.005) AS zero_actuals, avg(abs(error)) AS mae,
    avg(error * error) AS mse, sqrt(mse) AS rmse, 100 * avg(abs(error / sales)) FILTER (abs(sales) >= 0.005) AS mape,
    if(var_pop(sales) < 1e-9, (mse < 1e-9)::DOUBLE, 1 - mse / var_pop(sales)) AS r2"""

REGRESSION_METRICS = f"""
SELECT 'store' AS scope, store_id, {_METRICS} FROM {_FORECAST_ERRORS} GROUP BY store_id
UNION ALL SELECT 'all', '', {_METRICS} FROM {_FORECAST_ERRORS} HAVING n > 0
"""

DAILY_METRIC_ALERTS = f"""
SELECT date, n, rmse, mae, mape, r2, rmse > 1000 AS rmse_alert, mae > 500 AS mae_alert,
       coalesce(mape > 20, false) AS mape_alert, r2 < 0.8 AS r2_alert
FROM (SELECT date, {_METRICS} FROM {_FORECAST_ERRORS} GROUP BY date)
"""
