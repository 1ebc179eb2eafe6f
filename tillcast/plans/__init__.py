"""Ready-made queries. Each takes a session and the folder of the raw feeds, and returns a DataFrame.

A query that stores tables or models does so in a fresh scratch folder. To keep them, call the job behind it with an
output folder. The ``*_sql`` modules state the same results in DuckDB SQL, and the tests compare the two.
"""

import datetime

# Rows before this date are training data; the later ones are new to every model.
TRAINING_CUTOFF = datetime.date(2023, 10, 1)

# The period that calendars are laid out for.
PERIOD_START = datetime.date(2022, 1, 1)
PERIOD_END = datetime.date(2023, 12, 31)

# The measured columns of each feed.
MEASURES = {
    "product_sales": (
        "quantity_sold",
        "unit_price",
        "discount_percent",
        "revenue",
        "cost",
        "profit",
    ),
    "customer_traffic": ("customer_traffic", "weather_impact"),
    "inventory": ("inventory_level", "reorder_point"),
}

# The categorical columns of the sales feed.
SALES_CATEGORIES = ("store_id", "product_id", "category")
