"""DuckDB reference queries for :mod:`tillcast.plans.dataset`."""

from tillcast.plans.sales_sql import SALES_TRAINING_TABLE
from tillcast.plans.shared_sql import (
    PRODUCTS,
    PROMOTIONS,
    SALES,
    TRAFFIC,
    union_all,
    without_nan,
)

PARQUET_SCAN = f"SELECT * FROM {SALES}"

PARQUET_SINK = f"SELECT * FROM {PROMOTIONS}"

PREVIEW_ROWS = f"""
SELECT *, (row_number() OVER (
    PARTITION BY date
    ORDER BY received_at, store_id, product_id, category,
             quantity_sold, unit_price, discount_percent, revenue, cost, profit
))::INT AS position
FROM {SALES} WHERE date IS NOT NULL QUALIFY position <= 5
"""

SCAN_FIRST_PARTITIONS = union_all(
    f"""SELECT '{dataset}' AS dataset, date, (row_number() OVER (ORDER BY date))::INT AS file_number,
               count(*) AS row_count, coalesce(sum({measure}), 0)::DOUBLE AS total
        FROM {feed} WHERE date IS NOT NULL GROUP BY date ORDER BY date LIMIT {days}"""
    for dataset, feed, measure, days in [
        ("sales", SALES, "revenue", 50),
        ("customer_traffic", TRAFFIC, "customer_traffic", 10),
    ]
)

WEEKLY_SNAPSHOT_SINK = """
SELECT printf('year=%04d/week=%02d', isoyear(date), weekofyear(date)) AS folder, count(*) AS row_count
FROM inventory WHERE isodow(date) = 7 GROUP BY ALL
"""

LAND_RETAIL_DATASET = f"""
SELECT 'inventory' AS dataset, * FROM ({WEEKLY_SNAPSHOT_SINK})
UNION ALL
SELECT 'sales', strftime(date, 'year=%Y/month=%m/day=%d'), count(*)
FROM product_sales WHERE date IS NOT NULL GROUP BY date
UNION ALL
SELECT 'customer_traffic', strftime(date, 'year=%Y/month=%m/day=%d'), count(*)
FROM customer_traffic WHERE date IS NOT NULL GROUP BY date
UNION ALL SELECT 'promotions', '', count(*) FROM promotions HAVING count(*) > 0
UNION ALL SELECT 'store_events', '', count(*) FROM store_event_spans HAVING count(*) > 0
"""

MANIFEST_WITHOUT_TIME = """
SELECT *, sales_files + traffic_files + inventory_files + 2 AS total_files
FROM (
    SELECT min(date) AS start_date, max(date) AS end_date,
           (SELECT count(*) FROM stores) AS n_stores, (SELECT count(*) FROM products) AS n_products,
           (SELECT count(DISTINCT date) FROM product_sales) AS sales_files,
           (SELECT count(DISTINCT date) FROM customer_traffic) AS traffic_files,
           (SELECT count(DISTINCT date) FROM inventory WHERE isodow(date) = 7) AS inventory_files,
           1::BIGINT AS promotion_files, 1::BIGINT AS store_event_files
    FROM (SELECT date FROM product_sales UNION SELECT date FROM customer_traffic UNION SELECT date FROM inventory)
)
"""

WEEKLY_TRAINING_RUN = f"""
SELECT * FROM ({SALES_TRAINING_TABLE}) t
WHERE NOT EXISTS (FROM product_sales s WHERE s.date = t.date AND (s.quantity_sold < 0 OR s.revenue < 0))
"""

_ENTRIES = without_nan(
    """(SELECT entry.*, category, update_id, published_at, place
        FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM catalog_updates)
        WHERE entry.product_id IS NOT NULL)""",
    "price",
    "margin",
)

FLATTEN_CATALOG = f"""
SELECT product_id, category, name, price, margin, seasonality, update_id,
       count(*) OVER (PARTITION BY product_id) AS entry_count
FROM {_ENTRIES}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY published_at DESC, update_id DESC, place DESC) = 1
"""

_LATEST_NON_NULL_COLUMNS = ", ".join(
    f"last({name} ORDER BY published_at NULLS FIRST, update_id, place) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("category", "name", "price", "margin", "seasonality")
)

CATALOG_UPSERT = f"""
SELECT product_id, {_LATEST_NON_NULL_COLUMNS},
       CASE count(place) WHEN 0 THEN 'untouched' WHEN count(*) THEN 'inserted' ELSE 'updated' END AS status
FROM (SELECT * FROM {PRODUCTS} UNION ALL BY NAME SELECT * FROM {_ENTRIES}) GROUP BY product_id
"""
