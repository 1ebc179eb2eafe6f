"""Shared test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime
import io
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.feeds import SCHEMAS, get_feed_schema


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    return [row[name] for row in df.orderBy(*order_by).collect()]


def make_feed_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the feed's schema, filling missing fields with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(get_feed_schema(name)))


def write_feed(
    data_dir: Path, name: str, rows: list[dict] | pa.Table, part: str = "part-0"
) -> None:
    """Write a Parquet part file to the feed's directory."""
    feed_dir = data_dir / f"{name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_feed_table(name, rows) if isinstance(rows, list) else rows,
        feed_dir / f"{part}.parquet",
    )


def feed(name: str, rows: list[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_feed_table(name, rows), get_feed_schema(name)
    )


def make_sale(
    date: str | None, revenue: float | None = 1.0, **overrides: object
) -> dict:
    """Build a sales row with default key values and optional field overrides."""
    row = {
        "date": date and parse_date(date),
        "store_id": "s",
        "product_id": "p",
        "category": "c",
    }
    return (
        row
        | {
            "quantity_sold": 1,
            "revenue": revenue,
            "received_at": parse_timestamp("2023-06-01"),
        }
        | overrides
    )


def cast_date_to_nanoseconds(table: pa.Table) -> pa.Table:
    return cast_column(table, "date", pa.timestamp("ns"))


def cast_column(table: pa.Table, name: str, data_type: pa.DataType) -> pa.Table:
    return table.set_column(
        table.column_names.index(name), name, table[name].cast(data_type)
    )


def daily_file_path(root: Path, date: str) -> Path:
    partition_dir = root / parse_date(date).strftime("year=%Y/month=%m/day=%d")
    partition_dir.mkdir(parents=True)
    return partition_dir / "sales.parquet"


def executed_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL with each feed in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    f"{path}/*.parquet" if path.is_dir() else str(path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()
