"""DuckDB SQL equivalents of the plans in :mod:`tillcast.plans.planning`."""

from tillcast.plans.shared_sql import (
    KEYED_SALES,
    DAILY_PROMOTIONS,
    PRODUCT_UNITS,
    PRODUCTS,
    SALES,
    EVENT_SPANS,
    STORE_SALES,
    STORE_TRAFFIC,
    US_HOLIDAYS,
    without_nan,
)

_CALENDAR = "(SELECT range::DATE AS date FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 DAY))"
_WEEKDAY_FACTOR = "([0.9, 0.85, 0.85, 0.9, 1.1, 1.3, 1.2]::DOUBLE[])[isodow(date)]"

LINE_ECONOMICS = f"""
SELECT line_id, date, store_id, product_id, category, quantity AS quantity_sold, price AS unit_price,
       coalesce(first_discount_percent, 0) AS discount_percent, quantity * price * (1 - discount_percent) AS revenue,
       quantity * price * (1 - margin) AS cost, revenue - cost AS profit
FROM (SELECT DISTINCT *, ordered_at::DATE AS date FROM order_lines WHERE quantity > 0)
JOIN {PRODUCTS} USING (product_id) LEFT JOIN {DAILY_PROMOTIONS} USING (date, product_id)
"""

FIRST_PROMOTION_LOOKUP = f"""
SELECT date, store_id, product_id, coalesce(promotion_count, 0) AS promotion_count, promotion_id,
       coalesce(first_discount_percent, 0) AS discount_percent,
       coalesce(max_discount_percent, 0) AS max_discount_percent,
       1 + 3 * discount_percent AS promotion_factor
FROM {PRODUCT_UNITS} LEFT JOIN {DAILY_PROMOTIONS} USING (date, product_id)
"""

EXPAND_PROMOTION_CALENDAR = f"""
WITH runs AS (
    SELECT c.*, year(date)::INT AS campaign_year, date + coalesce((weekday + 8 - isodow(date)) % 7, 0)::INT AS first_day
    FROM {without_nan("campaigns", "discount")} c JOIN {_CALENDAR} ON month(date) = c.month AND day(date) = c.day
    WHERE weekday IS NULL OR weekday BETWEEN 0 AND 6
)
SELECT campaign_id, campaign_year, date, product_id, name AS promotion_type, discount AS discount_percent
FROM runs JOIN {_CALENDAR} ON date >= first_day AND date - first_day < duration
JOIN (SELECT DISTINCT * FROM campaign_products WHERE product_id IS NOT NULL) USING (campaign_id)
"""

PROMOTION_LIFT = f"""
SELECT product_id, count(*) FILTER (promoted) AS promoted_days, count(*) FILTER (NOT promoted) AS regular_days,
       avg(units) FILTER (promoted) AS promoted_units, avg(units) FILTER (NOT promoted) AS regular_units,
       avg(profit) FILTER (promoted) AS promoted_profit, avg(profit) FILTER (NOT promoted) AS regular_profit,
       promoted_units / nullif(regular_units, 0) AS lift,
       avg(1 + 3 * coalesce(max_discount_percent, 0)) FILTER (promoted) AS assumed_lift
FROM (
    SELECT *, promotion_count IS NOT NULL AS promoted
    FROM (SELECT date, store_id, product_id,
                 coalesce(sum(quantity_sold), 0) AS units, coalesce(sum(profit), 0) AS profit
          FROM {KEYED_SALES} GROUP BY ALL)
    LEFT JOIN {DAILY_PROMOTIONS} USING (date, product_id)
)
GROUP BY product_id
"""

EXPAND_STORE_EVENTS = f"""
SELECT event_id, store_id, date, (date - start_date + 1)::INT AS day_number, event_type, impact
FROM {EVENT_SPANS} JOIN {_CALENDAR} ON date >= start_date AND date - start_date < duration
"""

FIRST_STORE_EVENT_LOOKUP = f"""
SELECT date, t.store_id, count(s.event_id) AS event_count, min(s.event_id) AS event_id,
       first(event_type ORDER BY s.event_id) AS event_type,
       1 + coalesce(first(impact ORDER BY s.event_id), 0) AS event_factor
FROM {STORE_TRAFFIC} t
LEFT JOIN {EVENT_SPANS} s ON s.store_id = t.store_id AND date >= start_date AND date - start_date < duration
GROUP BY date, t.store_id
"""

STORE_EVENT_IMPACT = f"""
SELECT event_id, s.store_id, event_type, impact AS declared_impact,
       coalesce(sum(sales) FILTER (date - start_date BETWEEN 0 AND duration - 1), 0) / duration AS sales_during,
       coalesce(sum(sales) FILTER (start_date - date BETWEEN 1 AND 28), 0) / 28 AS sales_before,
       if(sales_before < 0.005, NULL, sales_during / sales_before - 1) AS observed_impact
FROM {EVENT_SPANS} s LEFT JOIN {STORE_SALES} d ON d.store_id = s.store_id
WHERE start_date IS NOT NULL AND duration >= 1
GROUP BY event_id, s.store_id, event_type, impact, duration
"""

DAYS_OF_SUPPLY = f"""
SELECT date, store_id, product_id, inventory_level, reorder_point, coalesce(u.quantity_sold, 0) AS quantity_sold,
       inventory_level / greatest(1, u.quantity_sold) AS days_of_supply
FROM inventory LEFT JOIN {PRODUCT_UNITS} u USING (date, store_id, product_id)
"""

LAST_KNOWN_STOCK = f"""
SELECT u.*, i.date AS count_date, inventory_level, (u.date - i.date)::INT AS count_age_days
FROM {PRODUCT_UNITS} u
LEFT JOIN inventory i ON i.store_id = u.store_id AND i.product_id = u.product_id AND inventory_level IS NOT NULL
                     AND i.date < u.date AND received_at < u.date::TIMESTAMP
QUALIFY row_number() OVER (
    PARTITION BY u.date, u.store_id, u.product_id ORDER BY i.date DESC, received_at DESC, inventory_level) = 1
"""

CALENDAR_GRID = f"""
SELECT date, store_id, product_id, coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold,
       coalesce(sum(revenue), 0) AS sales, count(received_at) > 0 AS observed
FROM (SELECT * FROM {_CALENDAR}, (SELECT DISTINCT store_id, product_id FROM {PRODUCT_UNITS}))
LEFT JOIN {SALES} USING (date, store_id, product_id)
GROUP BY ALL
"""

WEEKDAY_INDEX = f"SELECT *, {_WEEKDAY_FACTOR} AS weekday_index FROM {STORE_SALES}"

SEASONALITY_INDEX = f"""
SELECT date, product_id, CASE
    WHEN seasonality = 'holiday' AND month(date) >= 11 THEN 1.5 + 0.3 * sin(2 * pi() * (dayofyear(date) - 300) / 60)
    WHEN seasonality = 'holiday' AND date IN {US_HOLIDAYS} THEN 1.3
    WHEN seasonality = 'summer' THEN 1 + 0.4 * sin(2 * pi() * (dayofyear(date) - 80) / 365)
    WHEN seasonality = 'winter' THEN 1 + 0.3 * sin(2 * pi() * (dayofyear(date) + 90) / 365)
    WHEN seasonality = 'spring' THEN 1 + 0.3 * sin(2 * pi() * (dayofyear(date) - 20) / 365)
    WHEN seasonality = 'back_to_school' THEN if(month(date) IN (8, 9), 1.4, 0.9)
    WHEN seasonality = 'fitness' AND month(date) = 1 THEN 1.5
    WHEN seasonality = 'fitness' AND month(date) IN (5, 6) THEN 1.3
    ELSE 1
END AS seasonality_index, {_WEEKDAY_FACTOR} AS weekday_index
FROM (SELECT DISTINCT date, product_id FROM product_sales WHERE date IS NOT NULL AND product_id IS NOT NULL)
LEFT JOIN products USING (product_id)
"""

EXPECTED_TRAFFIC = f"""
SELECT date, store_id, coalesce(customer_count, 0) AS customer_count,
       trunc(base_traffic * {_WEEKDAY_FACTOR} * if(date IN {US_HOLIDAYS}, 1.3, 1)::DOUBLE
             * least(greatest(coalesce(weather_impact, 1), 0.5), 1.2) * event_factor)::BIGINT AS expected_traffic
FROM {STORE_TRAFFIC} JOIN ({FIRST_STORE_EVENT_LOOKUP}) USING (date, store_id) LEFT JOIN stores USING (store_id)
"""

EXPECTED_DEMAND = f"""
SELECT date, store_id, product_id, quantity_sold,
       customer_count * 0.001::DOUBLE
       * (CASE size WHEN 'large' THEN 1 WHEN 'medium' THEN 0.7 WHEN 'small' THEN 0.5 END)::DOUBLE
       * if(price >= 0, 1 / (1 + price / 100), NULL) * seasonality_index * promotion_factor AS demand_rate,
       if(demand_rate < 0, 0, trunc(demand_rate))::BIGINT AS expected_quantity
FROM {PRODUCT_UNITS}
JOIN ({FIRST_PROMOTION_LOOKUP}) USING (date, store_id, product_id)
JOIN ({SEASONALITY_INDEX}) USING (date, product_id)
LEFT JOIN {STORE_TRAFFIC} USING (date, store_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN {PRODUCTS} USING (product_id)
"""
