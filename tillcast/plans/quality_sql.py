"""DuckDB SQL equivalents of the plans in :mod:`tillcast.plans.quality`."""

from tillcast.plans import MEASURES, SALES_CATEGORIES
from tillcast.plans.shared_sql import FEEDS, PRODUCT_UNITS, SALES, union_all

_SALES_MEASURES = MEASURES["product_sales"]


def _quartile_expr(sorted_values: str, quantile: float) -> str:
    rank = f"{quantile}::DOUBLE * (len({sorted_values}) - 1)"
    lower, upper = (
        f"{sorted_values}[{round_fn}({rank})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({rank} - floor({rank}))"


def _iqr_outliers_query(group_key: str, source_query: str) -> str:
    return f"""
    WITH cells AS (SELECT * FROM ({source_query}) WHERE {group_key} IS NOT NULL AND value IS NOT NULL),
    quartiles AS (
        SELECT {group_key}, {_quartile_expr("sorted", 0.25)} AS q1, {_quartile_expr("sorted", 0.75)} AS q3
        FROM (SELECT {group_key}, list(value ORDER BY value) AS sorted FROM cells GROUP BY {group_key})
    )
    SELECT {group_key}, count(*) AS n, q1, q3, count(*) FILTER (value < q1 - 1.5 * (q3 - q1)) AS low_outliers,
           count(*) FILTER (value > q3 + 1.5 * (q3 - q1)) AS high_outliers
    FROM cells JOIN quartiles USING ({group_key}) GROUP BY ALL"""


COLUMN_PROFILE = union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_count,
               100 * (count(*) - count({name})) / count(*) AS null_percentage, count(DISTINCT {name}) AS unique_values
        FROM {SALES}"""
    for name in ("date", *SALES_CATEGORIES, *_SALES_MEASURES, "received_at")
)

_UNPIVOTED_SALES = union_all(
    f"SELECT '{name}' AS column_name, {name}::DOUBLE AS value FROM {SALES}"
    for name in _SALES_MEASURES
)

NUMERIC_PROFILE = f"""
SELECT column_name, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM ({_UNPIVOTED_SALES}) GROUP BY column_name
"""

IQR_OUTLIERS = f"""
SELECT column_name, n, q1, q3, low_outliers + high_outliers AS outliers
FROM ({_iqr_outliers_query("column_name", _UNPIVOTED_SALES)})
"""

PRODUCT_IQR_OUTLIERS = _iqr_outliers_query(
    "product_id", "SELECT product_id, quantity_sold::DOUBLE AS value FROM product_sales"
)

QUALITY_REPORT = f"""
SELECT column_name, total_rows, total_rows - (SELECT count(*) FROM (SELECT DISTINCT * FROM {SALES})) AS duplicate_rows,
       null_count, null_percentage, unique_values, mean, std, min, max,
       if(numbers.column_name IS NULL, NULL, coalesce(outliers, 0)) AS outliers,
       coalesce(column_name = 'revenue' AND min < 0, false) AS below_min,
       coalesce(column_name = 'revenue' AND max > 1000000, false) AS above_max
FROM ({COLUMN_PROFILE})
LEFT JOIN ({NUMERIC_PROFILE}) numbers USING (column_name)
LEFT JOIN ({IQR_OUTLIERS}) USING (column_name)
"""

REQUIRED_COLUMNS_CHECK = f"""
SELECT unnest(['date', 'sales', 'item_id', 'product_id']) AS column_name, unnest([true, true, false, true]) AS present,
       unnest([count(date), count(revenue), 0, count(product_id)]) AS filled_rows
FROM {SALES}
"""

RANGE_CHECK = f"""
SELECT 'sales' AS column_name, min(revenue) AS min, max(revenue) AS max, coalesce(min(revenue) < 0, false) AS below_min,
       coalesce(max(revenue) > 1000000, false) AS above_max
FROM {SALES}
"""

ZSCORE_OUTLIERS = union_all(
    f"""SELECT '{feed}' AS table_name, '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std,
               count(*) FILTER (abs(x - m) > 3 * s) AS outliers
        FROM (SELECT t.{name} AS x, avg(t.{name}) OVER () AS m, stddev_samp(t.{name}) OVER () AS s
              FROM {FEEDS[feed]} t)"""
    for feed, names in MEASURES.items()
    for name in names
)

DUPLICATE_ROWS = f"""
SELECT * EXCLUDE (received_at), count(*) - 1 AS extra_copies, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, (count(*) - 1) * first(revenue) AS extra_revenue
FROM {SALES} GROUP BY ALL HAVING count(*) > 1
"""

DATE_RANGE = """
SELECT min(date) AS start_date, max(date) AS end_date, (max(date) - min(date))::INT AS days FROM product_sales
"""

SERIES_GAPS = f"""
SELECT store_id, product_id, count(*) FILTER (step > 1) AS gap_count, max(step)::INT AS max_gap_days,
       min(date) AS start_date, max(date) AS end_date, (max(date) - min(date))::INT AS days
FROM (SELECT *, date - lag(date) OVER (PARTITION BY store_id, product_id ORDER BY date) AS step FROM {PRODUCT_UNITS})
GROUP BY store_id, product_id HAVING max(step) > 1
"""

TABLE_GAPS = union_all(
    f"""SELECT '{feed}' AS table_name, lag(day) OVER (ORDER BY day) AS last_date_before, day AS gap_end,
               (day - last_date_before)::INT AS gap_days
        FROM (SELECT DISTINCT date::DATE AS day FROM {feed} WHERE date IS NOT NULL) QUALIFY gap_days > 1"""
    for feed in (*MEASURES, "promotions")
)

VALUE_COUNTS = union_all(
    f"""SELECT '{name}' AS column_name, value, count(*) AS frequency,
               row_number() OVER (ORDER BY count(*) DESC, value) AS position
        FROM (SELECT t.{name}::VARCHAR AS value FROM {feed} t) WHERE value IS NOT NULL GROUP BY value"""
    for name, feed in [
        ("promotion_type", "promotions"),
        ("customer_traffic",) * 2,
        ("product_id", "product_sales"),
    ]
)

# Assumes store and product IDs are non-numeric and therefore remain strings.
VALIDATION_REPORT = f"""
WITH profile AS MATERIALIZED (
    SELECT * REPLACE (if(column_name = 'revenue', 'sales', column_name) AS column_name) FROM ({QUALITY_REPORT})
), gaps AS (
    SELECT gap_days FROM ({TABLE_GAPS}) WHERE table_name = 'product_sales'
)
SELECT 'quality' AS section, column_name, unnest(['null_count', 'null_percentage', 'unique_values']) AS metric,
       unnest([null_count, null_percentage, unique_values]) AS value
FROM profile
UNION ALL
SELECT 'quality', column_name, unnest(['mean', 'std', 'min', 'max', 'outliers']),
       unnest([mean, std, min, max, outliers])
FROM profile WHERE outliers IS NOT NULL
UNION ALL
SELECT unnest(['quality', 'quality', 'quality', 'dataset']), unnest(['sales', 'sales', '', '']),
       unnest(['below_min', 'above_max', 'duplicate_rows', 'rows']),
       unnest([below_min::INT, above_max::INT, duplicate_rows, total_rows])
FROM profile WHERE column_name = 'sales'
UNION ALL SELECT 'dataset', '', 'columns', count(*) FROM profile
UNION ALL SELECT 'schema', '', 'is_valid', 0
UNION ALL SELECT 'schema', unnest(['date', 'sales', 'item_id', 'product_id']), 'missing', unnest([0, 0, 1, 0])
UNION ALL
SELECT 'schema', unnest(['date', 'sales', 'product_id', 'store_id']), 'unconvertible',
       unnest([0, 0, bool_or(NOT regexp_full_match(product_id, ' *[+-]?[0-9]+ *'))::INT,
               bool_or(NOT regexp_full_match(store_id, ' *[+-]?[0-9]+ *'))::INT])
FROM product_sales
UNION ALL
SELECT 'time_series', 'date', unnest(['start', 'end', 'days']),
       unnest([start_date - DATE '1970-01-01', end_date - DATE '1970-01-01', days])
FROM ({DATE_RANGE})
UNION ALL
SELECT 'time_series', 'date', unnest(['gap_count', 'max_gap_days']), unnest([count(*), coalesce(max(gap_days), 0)])
FROM gaps
"""

_UPLOADED_CELLS = r"""(
    SELECT *, coalesce(text, '') = '' AS missing, NOT missing AND NOT CASE column_name
        WHEN 'sales' THEN regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]+)?')
        WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
                         AND try_strptime(text, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS BIGINT) IS NOT NULL
    END AS bad
    FROM (SELECT *, trim(raw_value, ' ') AS text
          FROM sales_uploads
          UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (date, store_id, product_id, item_id, sales))))"""

COERCE_TYPES = f"""
SELECT upload_id, column_name, count(*) AS row_count, count(*) FILTER (missing) AS missing_count,
       count(*) FILTER (bad) AS bad_count, NOT bool_or(bad) AS converted,
       first(raw_value ORDER BY row_id) FILTER (bad) AS first_bad_value
FROM {_UPLOADED_CELLS} GROUP BY upload_id, column_name
"""

ROW_CONSTRAINTS = f"""
SELECT row_id, upload_id, column_name, raw_value, CASE
    WHEN bad THEN 'type'
    WHEN column_name = 'sales' AND try_cast(text AS DOUBLE) < 0 THEN 'min'
    WHEN column_name = 'sales' AND try_cast(text AS DOUBLE) > 1000000 THEN 'max'
END AS rule
FROM {_UPLOADED_CELLS} WHERE rule IS NOT NULL
"""
