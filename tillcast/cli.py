"""The command line: ``python -m tillcast <command> --data <feeds> --output <folder>``."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tillcast.jobs.delivered import build_from_delivered_files
from tillcast.jobs.incremental import (
    merge_store_sales,
    refresh_features,
    update_catalog,
)
from tillcast.jobs.landing import (
    backfill_days,
    land_feeds,
    write_file_inventory,
    write_manifest,
)
from tillcast.jobs.monitoring import check_new_data, save_training_statistics
from tillcast.jobs.registry import get_latest_version, register_version
from tillcast.jobs.training import store_inputs, train_ensemble, train_sales_model
from tillcast.jobs.uploads import convert_sheets, enforce_rules
from tillcast.jobs.weekly import run_weekly
from tillcast.models.ensemble import load_model
from tillcast.models.horizon import forecast_horizon
from tillcast.models.runs import read_runs
from tillcast.operators.rollups import STORE_DAY
from tillcast.operators.series import STORE_SALES
from tillcast.plans import (
    MEASURES,
    dataset,
    features,
    forecasting,
    monitoring,
    planning,
    preparation,
    quality,
    sales,
    streams,
)
from tillcast.session import build_session
from tillcast.settings import Settings, load_settings
from tillcast.sources.feeds import (
    read_feed_with_inferred_schema,
    read_feed,
    read_raw_feed,
)
from tillcast.sources.file_gate import ValidationFailed, run_file_validation
from tillcast.sources.layout import publish_table
from tillcast.streaming.batches import stream_feed
from tillcast.streaming.ingest import SalesIngest
from tillcast.streaming.series import ForecastStream, SeriesFeatureStream
from tillcast.streaming.totals import (
    OrderDemandStream,
    SalesPerVisitorStream,
    StockLevelStream,
    StoreSalesStream,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        sales,
        dataset,
        quality,
        monitoring,
        features,
        preparation,
        planning,
        streams,
        forecasting,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Each streaming job, the feeds it reads as streams, and the feeds it looks things up in.
STREAMS = {
    "ingest": (SalesIngest, ["product_sales"], []),
    "store-sales": (StoreSalesStream, ["product_sales"], ["promotions"]),
    "sales-per-visitor": (
        SalesPerVisitorStream,
        ["product_sales", "customer_traffic"],
        [],
    ),
    "order-demand": (OrderDemandStream, ["order_lines"], ["products"]),
    "stock": (StockLevelStream, ["inventory"], []),
    "features": (SeriesFeatureStream, ["product_sales"], []),
    "forecasts": (ForecastStream, ["product_sales"], []),
}

_PATH_HELP = {
    "data": "folder of the raw feeds",
    "table": "store-day table, as published by the weekly command",
    "files": "folder of daily sales files",
    "runs": "output folder of the train command",
    "model": "model folder of a training run",
    "statistics": "output folder of the baseline command",
    "registry": "folder of the model versions",
    "output": "folder to write to",
}


def land(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Store the feeds as a partitioned dataset, with its file list and manifest."""
    land_feeds(spark, args.data, args.output)
    write_file_inventory(spark, args.output)
    write_manifest(spark, args.data, args.output).show(vertical=True, truncate=False)


def backfill(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Rewrite only the landed sales days that have got late rows."""
    backfill_days(
        read_raw_feed(spark, args.data, "product_sales"),
        args.output,
        "sales",
        args.since,
    )


def merge(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Apply newly arrived feeds to a stored table as one numbered load, unless that load is already in it."""
    if args.target == "catalog":
        products, messages = (
            read_feed(spark, args.data, name)
            for name in ("products", "catalog_updates")
        )
        update_catalog(products, messages, args.output, args.load)
    else:
        apply_load = (
            merge_store_sales if args.target == "store-sales" else refresh_features
        )
        apply_load(read_feed(spark, args.data, "product_sales"), args.output, args.load)


def uploads(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Convert the uploaded sheets, and separate their clean rows from those that break a rule."""
    sheets = read_feed_with_inferred_schema(spark, args.data, "sales_uploads")
    quarantine = enforce_rules(sheets, settings.rules, args.output)
    convert_sheets(sheets, settings.rules, args.output)
    print(f"Quarantined {quarantine.count()} rows in {args.output}/quarantine")


def gate(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Check every daily sales file, write the report, and fail on any issue."""
    verdict = run_file_validation(spark, args.files, args.output)
    verdict.report.filter(~col("passed")).select("file_date", "issues").orderBy(
        "file_date"
    ).show(truncate=False)
    verdict.raise_if_failed()


def weekly(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Validate, land and quarantine, then publish the training table. Resumes after a stop."""
    rows = run_weekly(spark, args.data, args.output, settings.run).count()
    print(f"Published {rows} store-days to {args.output}/training_table")


def build(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Check delivered daily files, and publish the training table of all of them with each day's verdict."""
    table = build_from_delivered_files(spark, args.data, f"{args.output}/validation")
    publish_table(table, f"{args.output}/training_table")


def baseline(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Save the types and statistics of a feed that models are trained on."""
    save_training_statistics(
        read_feed(spark, args.data, args.feed),
        MEASURES[args.feed],
        f"{args.output}/{args.feed}",
    )


def check(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Compare a new feed with the saved statistics, and fail if a mean has shifted."""
    shifts = check_new_data(
        read_feed_with_inferred_schema(spark, args.data, args.feed),
        f"{args.statistics}/{args.feed}",
    ).collect()
    print(json.dumps([row.asDict() for row in shifts], indent=2))
    if shifted := [row["column_name"] for row in shifts if row["shifted"]]:
        raise ValidationFailed(f"Shifted means: {', '.join(shifted)}")


def retrain(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Train and register a model version, and serve it if it beats the serving one."""
    version = register_version(
        spark.read.parquet(args.table), args.registry, args.version, settings
    )
    print(json.dumps(asdict(version), indent=2))


def train(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Train and save the store sales model in a new run folder, and print the run's record."""
    days = spark.read.parquet(args.table)
    if args.sales_only:
        days = days.select(*STORE_DAY, "sales")
    if args.ensemble:
        result = train_ensemble(days, args.output, settings)
    else:
        result = train_sales_model(days, args.output, settings, args.tune)
    print(json.dumps(asdict(result.run), indent=2))


def runs(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Show the latest training runs with their test errors."""
    errors = (
        col("metrics")[name].alias(name) for name in ("mae", "rmse", "mape", "r2")
    )
    recorded = read_runs(spark, args.runs).orderBy(desc("started_at"))
    recorded.select("name", "status", "tags", *errors).show(truncate=False)


def predict(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Score store-days with a saved model or a registry's serving one, each from the days before it."""
    rows = store_inputs(spark.read.parquet(args.table))
    version = get_latest_version(spark, args.model)
    model = load_model(spark, version.serving_model if version else args.model)
    scored = model.predict(
        rows.filter(col("date") >= args.since) if args.since else rows
    )
    scored.select(*STORE_DAY, "sales", "prediction").write.parquet(args.output)


def forecast(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Forecast each store past the table's last date, with intervals."""
    days = spark.read.parquet(args.table)
    origin = days.agg(F.max("date")).first()[0]
    if origin is None:
        raise ValidationFailed(f"{args.table} has no rows to forecast from")
    forecast_horizon(
        days, STORE_SALES, origin, settings.forecast, settings.seasonal
    ).write.parquet(args.output)


def stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a streaming job, resuming from the checkpoint in its output folder."""
    job_type, streamed, static = STREAMS[args.job]
    context = (
        [args.model]
        if job_type is ForecastStream
        else [read_feed(spark, args.data, name) for name in static]
    )
    feeds = [stream_feed(spark, args.data, name, settings.stream) for name in streamed]
    job_type(spark, args.output, *context).start(
        *feeds, settings.stream
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> None:
    """Run a ready-made query, and write its result to a new folder or show its first rows."""
    function = QUERIES[args.name]
    offered = {"settings": settings} | {
        section.name: getattr(settings, section.name) for section in fields(settings)
    }
    taken = inspect.signature(function).parameters
    result = function(
        spark,
        args.data,
        **{name: value for name, value in offered.items() if name in taken},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Retail demand analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def add(handler: Callable, *paths: str) -> argparse.ArgumentParser:
        command = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        for name in paths:
            command.add_argument(f"--{name}", required=True, help=_PATH_HELP[name])
        command.add_argument(
            "--settings", help="YAML file that overrides default settings"
        )
        command.add_argument(
            "--master", help="Spark master, where spark-submit does not give one"
        )
        command.set_defaults(handler=handler)
        return command

    add(land, "data", "output")
    backfilling = add(backfill, "data", "output")
    backfilling.add_argument(
        "--since",
        required=True,
        type=datetime.datetime.fromisoformat,
        help="earliest arrival",
    )
    merging = add(merge, "data", "output")
    merging.add_argument("target", choices=("store-sales", "features", "catalog"))
    merging.add_argument(
        "--load", required=True, type=int, help="number of this load, from 1"
    )
    add(uploads, "data", "output")
    add(gate, "files", "output")
    add(weekly, "data", "output")
    add(build, "data", "output")
    add(baseline, "data", "output").add_argument("feed", choices=MEASURES)
    add(check, "data", "statistics").add_argument("feed", choices=MEASURES)
    add(retrain, "table", "registry").add_argument(
        "--version", required=True, type=int, help="its number, from 1"
    )
    training = add(train, "table", "output")
    kind = training.add_mutually_exclusive_group()
    kind.add_argument(
        "--tune", action="store_true", help="search the boosting settings"
    )
    kind.add_argument(
        "--ensemble",
        action="store_true",
        help="blend two boosted models and the seasonal model",
    )
    training.add_argument(
        "--sales-only",
        action="store_true",
        help="use no other measure, as the forecasts job needs",
    )
    add(runs, "runs")
    scoring = add(predict, "table", "model", "output")
    scoring.add_argument(
        "--since", type=datetime.date.fromisoformat, help="first date to score"
    )
    add(forecast, "table", "output")
    streaming = add(stream, "data", "output")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--model", help=f"{_PATH_HELP['model']}, for the forecasts job"
    )
    querying = add(query, "data")
    querying.add_argument("name", help="one of the names that the list command prints")
    querying.add_argument("--output", help=_PATH_HELP["output"])
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data failed validation."""
    parser = build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:30}{function.__doc__.splitlines()[0]}")
        return 0
    if args.command == "query" and args.name not in QUERIES:
        parser.error(f"there is no query {args.name}; see the list command")
    if args.command == "stream" and args.job == "forecasts" and not args.model:
        parser.error("the forecasts job needs --model")
    try:
        settings = load_settings(args.settings) if args.settings else Settings()
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args, settings)
    except ValidationFailed as failure:
        logging.getLogger("tillcast").error("%s", failure)
        return 1
    return 0
