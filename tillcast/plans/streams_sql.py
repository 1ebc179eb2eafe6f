"""DuckDB batch queries equivalent to the final output of the jobs in :mod:`tillcast.plans.streams`."""

from tillcast.plans.sales_sql import PROMOTION_FLAG_JOIN
from tillcast.plans.shared_sql import (
    PRODUCT_SALES,
    PRODUCTS,
    SALES,
    STORE_SALES,
    STORE_TRAFFIC,
)

STREAM_SALES_INGEST = f"""
SELECT coalesce(strftime(date, '%Y-%m'), 'none') AS sale_month, status, count(*) AS row_count,
       coalesce(sum(revenue), 0) AS revenue
FROM (
    SELECT *, CASE
        WHEN date IS NULL OR store_id IS NULL OR product_id IS NULL OR category IS NULL THEN 'missing_key'
        WHEN quantity_sold < 0 OR revenue < 0 THEN 'negative'
        WHEN row_number() OVER (PARTITION BY date, store_id, product_id, category, quantity_sold, unit_price,
                                             discount_percent, revenue, cost, profit) > 1 THEN 'duplicate'
        ELSE 'accepted'
    END AS status
    FROM {SALES}
)
GROUP BY ALL
"""

STREAM_STORE_DAILY_SALES = f"""
SELECT date, store_id, sum(sales) AS sales, sum(quantity_sold)::BIGINT AS quantity_sold, sum(profit) AS profit,
       count(*) AS product_count, avg(has_promotion) AS has_promotion
FROM ({PROMOTION_FLAG_JOIN}) GROUP BY ALL
"""

STREAM_SALES_TRAFFIC_JOIN = f"""
SELECT date, store_id, sales, customer_count, sales / nullif(customer_count, 0) AS sales_per_customer,
       CASE WHEN sales IS NULL THEN 'traffic_only' WHEN customer_count IS NULL THEN 'sales_only' ELSE 'matched'
       END AS status
FROM {STORE_SALES}
FULL JOIN (SELECT date, store_id, coalesce(customer_count, 0) AS customer_count FROM {STORE_TRAFFIC})
USING (date, store_id)
"""

STREAM_ORDER_REVENUE = f"""
SELECT ordered_at::DATE - days_back::INT AS window_start, category, count(*) AS line_count,
       sum(quantity)::BIGINT AS quantity, coalesce(sum(quantity * price), 0) AS list_revenue
FROM (SELECT *, unnest(range(7)) AS days_back FROM (SELECT DISTINCT * FROM order_lines WHERE quantity > 0))
JOIN {PRODUCTS} USING (product_id)
GROUP BY ALL
"""

STREAM_LATEST_INVENTORY = """
SELECT store_id, product_id, date, received_at, inventory_level, reorder_point,
       coalesce(inventory_level <= reorder_point, false) AS needs_reorder
FROM inventory
WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND inventory_level IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, product_id
    ORDER BY date DESC, received_at DESC, inventory_level, reorder_point DESC NULLS LAST) = 1
"""

STREAM_SERIES_STATE = f"""
SELECT store_id, product_id, len(latest) AS day_count, last_date, latest[1] AS last_sales, latest[8] AS sales_lag_7,
       list_avg(latest[:7]) AS sales_rolling_7_mean, list_avg(latest[:30]) AS sales_rolling_30_mean,
       list_reduce(list_reverse(latest), lambda y, x: 0.75 * y + 0.25 * x) AS sales_ewm_7
FROM (SELECT store_id, product_id, max(date) AS last_date, list(sales ORDER BY date DESC) AS latest
      FROM {PRODUCT_SALES} GROUP BY ALL)
"""
