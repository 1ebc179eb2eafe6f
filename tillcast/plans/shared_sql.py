"""DuckDB subqueries and expressions shared by the SQL versions of the plans."""

from __future__ import annotations

from collections.abc import Iterable


def without_nan(table: str, *columns: str) -> str:
    replacements = ", ".join(
        f"if(isnan({name}), NULL, {name}) AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


SALES = without_nan(
    "product_sales", "unit_price", "discount_percent", "revenue", "cost", "profit"
)
TRAFFIC = without_nan("customer_traffic", "weather_impact")
PROMOTIONS = without_nan("promotions", "discount_percent")
PRODUCTS = without_nan("products", "price", "margin")
EVENT_SPANS = without_nan("store_event_spans", "impact")
FEEDS = {"product_sales": SALES, "customer_traffic": TRAFFIC, "inventory": "inventory"}

CUTOFF = "DATE '2023-10-01'"

KEYED_SALES = f"""(
    SELECT * FROM {SALES}
    WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL AND category IS NOT NULL)"""

STORE_SALES = f"(SELECT date, store_id, coalesce(sum(revenue), 0) AS sales FROM {KEYED_SALES} GROUP BY ALL)"

PRODUCT_SALES = f"""(
    SELECT date, store_id, product_id, coalesce(sum(revenue), 0) AS sales FROM {KEYED_SALES} GROUP BY ALL)"""

PRODUCT_UNITS = """(
    SELECT date, store_id, product_id, coalesce(sum(quantity_sold), 0)::BIGINT AS quantity_sold FROM product_sales
    WHERE date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)"""

STORE_TRAFFIC = f"""(
    SELECT date, store_id, sum(t.customer_traffic)::BIGINT AS customer_count, bool_or(is_holiday) AS is_holiday,
           max(weather_impact) AS weather_impact
    FROM {TRAFFIC} t WHERE date IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL)"""

DAILY_PROMOTIONS = f"""(
    SELECT date::DATE AS date, product_id, count(*) AS promotion_count, min(p.promotion_id) AS promotion_id,
           first(discount_percent ORDER BY p.promotion_id) AS first_discount_percent,
           max(discount_percent) AS max_discount_percent
    FROM {PROMOTIONS} p WHERE date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)"""

US_HOLIDAYS = """(
    WITH days AS (
        SELECT range::DATE AS d, month(d) AS m, day(d) AS n, dayname(d) AS name, (n + 6) // 7 AS nth
        FROM range(DATE '1990-01-01', DATE '2060-01-01', INTERVAL 1 DAY)
    ), holidays AS (
        SELECT * FROM days
        WHERE strftime(d, '%m-%d') IN ('01-01', '07-04', '11-11', '12-25') OR (m = 6 AND n = 19 AND year(d) >= 2021)
           OR (name = 'Monday' AND ((m IN (1, 2) AND nth = 3) OR (m = 9 AND nth = 1) OR (m = 10 AND nth = 2)))
           OR (name = 'Monday' AND m = 5 AND month(d + 7) = 6) OR (name = 'Thursday' AND m = 11 AND nth = 4)
    )
    SELECT d FROM holidays
    UNION SELECT d - 1 FROM holidays WHERE name = 'Saturday'
    UNION SELECT d + 1 FROM holidays WHERE name = 'Sunday')"""
