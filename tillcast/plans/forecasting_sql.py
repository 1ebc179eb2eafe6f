"""DuckDB reference for the only query in :mod:`tillcast.plans.forecasting` that can be expressed in SQL."""

from tillcast.plans.shared_sql import PRODUCT_SALES

RECURSIVE_BASELINE_FORECAST = f"""
WITH RECURSIVE paths AS (
    SELECT store_id, product_id, 0 AS step, max(date) AS forecast_date, list(sales ORDER BY date DESC)[:7] AS latest
    FROM {PRODUCT_SALES} GROUP BY store_id, product_id
    UNION ALL
    SELECT store_id, product_id, step + 1, forecast_date + 1, list_prepend(list_avg(latest), latest)[:7]
    FROM paths WHERE step < 30
)
SELECT store_id, product_id, step, forecast_date, latest[1] AS forecast FROM paths WHERE step > 0
"""
