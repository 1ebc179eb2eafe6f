"""DuckDB SQL equivalents of the plans in :mod:`tillcast.plans.preparation`."""

from tillcast.plans import MEASURES, SALES_CATEGORIES
from tillcast.plans.features_sql import ALL_FEATURES
from tillcast.plans.sales_sql import SALES_TRAINING_TABLE
from tillcast.plans.shared_sql import CUTOFF, KEYED_SALES, SALES, union_all

_TRAIN_ROWS = "trunc(count(*) OVER () * '0.7000000000000001'::DOUBLE)"
_SPLIT = f"""CASE
    WHEN row_number() OVER w <= {_TRAIN_ROWS} THEN 'train'
    WHEN row_number() OVER w <= {_TRAIN_ROWS} + trunc(count(*) OVER () * 0.1::DOUBLE) THEN 'validation'
    ELSE 'test' END AS split"""
_PRODUCT_DAYS = f"(SELECT date, store_id, product_id, sum(revenue) AS sales FROM {KEYED_SALES} GROUP BY ALL)"


def _standardize_expr(columns: str, train_predicate: str) -> str:
    value = f"COLUMNS({columns})::DOUBLE"
    aggregates = ("avg", "stddev_pop", "min", "max")
    mean, stddev, minimum, maximum = (
        f"{name}({value}) FILTER ({train_predicate}) OVER ()" for name in aggregates
    )
    return rf'({value} - {mean}) / if({minimum} = {maximum}, 1, {stddev}) AS "z_\0"'


CHRONOLOGICAL_SPLIT = f"""
SELECT * FROM (
    SELECT *, row_number() OVER w - 1 AS position, {_SPLIT} FROM {_PRODUCT_DAYS}
    WINDOW w AS (ORDER BY date, store_id, product_id)
) WHERE sales IS NOT NULL
"""

DROP_NULL_TARGET = f"SELECT * FROM {_PRODUCT_DAYS} WHERE sales IS NOT NULL"

FEATURE_LABEL_PROJECTION = (
    f"SELECT * EXCLUDE (date, sales), sales AS label FROM ({SALES_TRAINING_TABLE})"
)

PREPARE_TRAINING_DATA = f"""
SELECT *, {_SPLIT}
FROM ({SALES_TRAINING_TABLE}) JOIN (SELECT * EXCLUDE (sales) FROM ({ALL_FEATURES})) USING (date, store_id)
WINDOW w AS (ORDER BY date, store_id)
"""

PREPROCESS_FEATURES = f"""
WITH prepared AS MATERIALIZED (
    SELECT * REPLACE (CASE is_holiday WHEN true THEN 'True' WHEN false THEN 'False' ELSE 'nan' END AS is_holiday)
    FROM ({PREPARE_TRAINING_DATA})
), known AS (
    SELECT list(DISTINCT store_id ORDER BY store_id) AS stores, list(DISTINCT is_holiday ORDER BY is_holiday) AS flags
    FROM prepared WHERE split = 'train'
), encoded AS (
    SELECT store_id AS store, prepared.* REPLACE (
        coalesce(list_position(stores, store_id) - 1, len(stores)) AS store_id,
        coalesce(list_position(flags, is_holiday) - 1, len(flags)) AS is_holiday)
    FROM prepared, known
)
SELECT * RENAME (store AS store_id) FROM (
    SELECT date, store, split, sales, {_standardize_expr("* EXCLUDE (date, store, split, sales)", "split = 'train'")}
    FROM encoded
)
"""

STANDARD_SCALE = f"""
SELECT date, store_id, {_standardize_expr("* EXCLUDE (date, store_id, is_holiday)", f"date < {CUTOFF}")}
FROM ({SALES_TRAINING_TABLE})
"""

IMPUTE_MEAN = f"""
SELECT date, store_id, product_id, category,
       {", ".join(f"coalesce(s.{name}, avg(s.{name}) OVER ()) AS {name}" for name in MEASURES["product_sales"])},
       {" + ".join(f"(s.{name} IS NULL AND count(s.{name}) OVER () > 0)::INT" for name in MEASURES["product_sales"])}
       AS filled_count
FROM {SALES} s
"""

_TARGET_ENCODED_COLUMNS = ", ".join(
    f"""coalesce(if({name} IS NULL, NULL,
        (count(*) OVER (PARTITION BY {name}) * avg(revenue) OVER (PARTITION BY {name}) + avg(revenue) OVER ())
        / (count(*) OVER (PARTITION BY {name}) + 1)), avg(revenue) OVER ()) AS {name}_target_encoded"""
    for name in SALES_CATEGORIES
)

TARGET_ENCODING = f"SELECT date, store_id, product_id, category, revenue, {_TARGET_ENCODED_COLUMNS} FROM {SALES}"

LABEL_ENCODE = union_all(
    f"""SELECT '{name}' AS column_name, label,
               if(train_rows > 0, rank() OVER (PARTITION BY train_rows > 0 ORDER BY label) - 1,
                  count(*) FILTER (train_rows > 0) OVER ()) AS code,
               train_rows, later_rows
        FROM (SELECT coalesce({name}, 'nan') AS label, count(*) FILTER (date < {CUTOFF}) AS train_rows,
                     count(*) FILTER (date >= {CUTOFF}) AS later_rows
              FROM product_sales WHERE date IS NOT NULL GROUP BY label)"""
    for name in SALES_CATEGORIES
)
