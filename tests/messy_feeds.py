"""Generate a deliberately corrupted copy of the feeds. All corrupted values and extra rows are synthetic."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import parse_date, parse_timestamp, write_feed
from tillcast.sources.feeds import SCHEMAS

NON_NULL_COLUMNS = {
    "product_sales": {"received_at"},
    "customer_traffic": {"received_at"},
    "inventory": {"received_at"},
    "promotions": {"promotion_id"},
    "store_event_spans": {"event_id", "store_id"},
    "order_lines": {"line_id", "ordered_at"},
    "sales_uploads": {"row_id", "upload_id"},
    "stores": {"store_id"},
    "products": {"product_id", "category"},
    "catalog_updates": {"update_id", "published_at", "category"},
    "campaigns": {"campaign_id", "name"},
    "campaign_products": {"campaign_id"},
    "partner_sales": {"report_id"},
}
FEEDS_ALLOWING_DUPLICATES = {
    "product_sales",
    "customer_traffic",
    "inventory",
    "order_lines",
    "campaign_products",
}
INT32_MAX = 2**31 - 1

EDGE_CASE_IDS = ["", " ", "nan", "é", "é", "Ａ", "\U0001f6d2"]
EDGE_CASE_CELLS = [
    "",
    "  ",
    " 7 ",
    "+7",
    "7\n",
    "\t7",
    "7.",
    ".5",
    "1e3",
    "NaN",
    "-0.00",
    "1000000.01",
    "９",
    "9" * 20,
]
EDGE_CASE_DATES = [
    "2023-02-29",
    "2023-1-1",
    "2023-01-01 24:00:00",
    "2023-01-01T10:00:00",
    " 2023-03-12 02:30:00 ",
]

# Each entry overrides some fields of a clean base row from its feed.
EDGE_CASE_ROWS = {
    "product_sales": [
        *({"store_id": text} for text in EDGE_CASE_IDS),
        *({"product_id": text} for text in EDGE_CASE_IDS),
        {"date": parse_date("2019-06-19"), "product_id": "discontinued"},
        {"date": parse_date("2024-02-29"), "store_id": "just opened"},
        {"discount_percent": 0.0, "product_id": "zeros"},
        {
            "discount_percent": -0.0,
            "product_id": "zeros",
            "received_at": parse_timestamp("2023-03-12 02:30"),
        },
        {"revenue": -1.0, "store_id": "refunds only"},
        {"revenue": 2_000_000.0},
        {"revenue": None, "product_id": "unpriced"},
    ],
    "customer_traffic": [
        *(
            {"date": parse_date(text)}
            for text in ("2020-06-19", "2021-06-18", "2021-12-31", "2027-12-24")
        ),
        {"store_id": "no counts", "customer_traffic": None},
        {"date": parse_date("2022-03-01"), "customer_traffic": -900_000},
    ],
    "inventory": [
        *(
            {"inventory_level": level, "reorder_point": point}
            for level in (-3, 9)
            for point in (None, -3, 4)
        ),
        {
            "date": parse_date("2022-02-01"),
            "received_at": parse_timestamp("2022-02-05 00:00"),
        },
    ],
    "store_event_spans": [
        {
            "event_id": 9001,
            "start_date": parse_date("2023-11-01"),
            "duration": INT32_MAX,
        },
        {"event_id": 9002, "start_date": parse_date("2021-12-25"), "duration": 10},
        {"event_id": -1, "impact": math.nan},
    ],
    "sales_uploads": [
        {
            "row_id": 9000 + index,
            "sales": cell,
            "item_id": cell,
            "date": EDGE_CASE_DATES[index % len(EDGE_CASE_DATES)],
        }
        for index, cell in enumerate(EDGE_CASE_CELLS)
    ],
    "catalog_updates": [
        {
            "update_id": 9001,
            "entries": [
                None,
                {"price": 1.0},
                {"product_id": "new", "price": 2.0, "name": "first"},
            ],
        },
        {
            "update_id": 9002,
            "entries": [
                {"product_id": "new", "price": 3.0},
                {"product_id": "new", "price": math.nan},
            ],
        },
        {"update_id": 9003, "entries": []},
    ],
    "campaigns": [
        {
            "campaign_id": 901,
            "month": 12,
            "day": 1,
            "weekday": None,
            "duration": INT32_MAX,
        },
        {"campaign_id": 902, "weekday": 7},
        {"campaign_id": 903, "month": -1, "day": INT32_MAX},
    ],
    "campaign_products": [
        {"campaign_id": campaign_id} for campaign_id in (901, 902, 903)
    ],
}


def write_messy_feeds(source: Path, target: Path) -> None:
    rng = random.Random(7)
    for name in SCHEMAS:
        clean_rows, non_null_columns = (
            pq.read_table(source / f"{name}.parquet").to_pylist(),
            NON_NULL_COLUMNS[name],
        )
        rows = [
            {
                key: value if key in non_null_columns else _corrupt_value(value, rng)
                for key, value in row.items()
            }
            for row in clean_rows
        ]
        if name == "order_lines":
            # Duplicate deliveries of an order line are always identical, so they must be corrupted identically.
            rows = list({row["line_id"]: row for row in rows}.values())
        if name in FEEDS_ALLOWING_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 10)
        base_row = next(
            row
            for row in clean_rows
            if all(row[key] is not None for key in row.keys() - {"note"})
        )
        rows += [base_row | overrides for overrides in EDGE_CASE_ROWS.get(name, ())]
        rng.shuffle(rows)
        write_feed(target, name, rows[::2], "part-0")
        write_feed(target, name, rows[1::2], "part-1")


def _corrupt_value(value: object, rng: random.Random) -> object:
    draw = rng.random()
    if draw < 0.03:
        return None
    return math.nan if draw < 0.05 and isinstance(value, float) else value
