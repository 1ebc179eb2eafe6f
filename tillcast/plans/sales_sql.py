"""DuckDB SQL equivalents of the plans in :mod:`tillcast.plans.sales`."""

from tillcast.plans.shared_sql import (
    KEYED_SALES,
    DAILY_PROMOTIONS,
    SALES,
    STORE_TRAFFIC,
)

PROJECT_RENAME = f"SELECT date, category, store_id, product_id, quantity_sold, revenue AS sales FROM {SALES}"

DAILY_PRODUCT_SALES = f"""
SELECT date, category, store_id, product_id, coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
       coalesce(sum(revenue), 0) AS sales, coalesce(sum(cost), 0) AS cost, coalesce(sum(profit), 0) AS profit,
       avg(discount_percent) AS discount_percent, avg(unit_price) AS unit_price
FROM {KEYED_SALES} GROUP BY ALL
"""

PROMOTION_SUMMARY = f"SELECT *, 1::BIGINT AS has_promotion FROM {DAILY_PROMOTIONS}"

TRAFFIC_SUMMARY = f"SELECT * REPLACE (coalesce(customer_count, 0) AS customer_count) FROM {STORE_TRAFFIC}"

PROMOTION_FLAG_JOIN = f"""
SELECT d.*, (o.promotion_count IS NOT NULL)::BIGINT AS has_promotion
FROM ({DAILY_PRODUCT_SALES}) d LEFT JOIN {DAILY_PROMOTIONS} o USING (date, product_id)
"""

TRAFFIC_JOIN = f"""
SELECT d.*, coalesce(customer_count, 0) AS customer_count, is_holiday
FROM ({DAILY_PRODUCT_SALES}) d LEFT JOIN {STORE_TRAFFIC} USING (date, store_id)
"""

ENRICHED_PRODUCT_SALES = f"""
SELECT d.*, coalesce(customer_count, 0) AS customer_count, is_holiday
FROM ({PROMOTION_FLAG_JOIN}) d LEFT JOIN {STORE_TRAFFIC} USING (date, store_id)
"""

SALES_TRAINING_TABLE = f"""
SELECT date, store_id, sum(sales) AS sales, sum(quantity_sold)::BIGINT AS quantity_sold, sum(profit) AS profit,
       first(customer_count) AS customer_count, first(is_holiday) AS is_holiday, avg(has_promotion) AS has_promotion
FROM ({ENRICHED_PRODUCT_SALES}) GROUP BY ALL
"""

STORE_DAILY_SALES = (
    f"SELECT * EXCLUDE (customer_count, is_holiday) FROM ({SALES_TRAINING_TABLE})"
)

DAILY_TRAFFIC_TOTALS = f"""
SELECT date, coalesce(counted, 0)::BIGINT AS customers_before, coalesce(joined, 0)::BIGINT AS customers_after
FROM (SELECT date, sum(t.customer_traffic) AS counted FROM customer_traffic t WHERE date IS NOT NULL GROUP BY date)
FULL JOIN (SELECT date, sum(customer_count) AS joined FROM ({TRAFFIC_JOIN}) GROUP BY date) USING (date)
"""

JOIN_COVERAGE_AUDIT = f"""
WITH judged AS (
    SELECT *, received_at::DATE AS arrival_date,
           date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL AS used,
           EXISTS (FROM stores x WHERE x.store_id = s.store_id) AS has_store,
           EXISTS (FROM products x WHERE x.product_id = s.product_id) AS has_product,
           EXISTS (FROM customer_traffic x WHERE x.store_id = s.store_id AND x.date = s.date) AS has_traffic
    FROM {SALES} s
)
SELECT arrival_date, count(*) AS row_count, count(*) FILTER (NOT used) AS dropped_rows,
       coalesce(sum(revenue) FILTER (NOT used), 0) AS dropped_revenue,
       count(*) FILTER (used AND NOT has_store) AS unknown_store_rows,
       count(*) FILTER (used AND NOT has_product) AS unknown_product_rows,
       count(*) FILTER (used AND NOT has_traffic) AS no_traffic_rows,
       count(*) FILTER (used AND arrival_date - date > 1) AS late_rows
FROM judged GROUP BY arrival_date
"""
