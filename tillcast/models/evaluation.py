"""Forecast evaluation: per-store metrics, daily alerts and expanding-window backtests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, grouping, lit, when

from tillcast.functions.metrics import error_metrics
from tillcast.models.forecaster import TrainingSet
from tillcast.operators.frames import union_by_name
from tillcast.operators.series import Series
from tillcast.session import run_together
from tillcast.settings import BoostingSettings, MonitoringSettings


def score_stores(predictions: DataFrame, actual: str = "sales") -> DataFrame:
    """Compute error metrics per store (``scope="store"``) and overall (``scope="all"``, with an empty ``store_id``)."""
    scope = when(grouping("store_id") == 1, "all").otherwise("store").alias("scope")
    metrics = (
        predictions.rollup("store_id")
        .agg(scope, *error_metrics(actual))
        .fillna({"store_id": ""})
    )
    return metrics.select("scope", *metrics.drop("scope").columns)


def daily_alerts(
    predictions: DataFrame, thresholds: MonitoringSettings, actual: str = "sales"
) -> DataFrame:
    """Compute error metrics per date, and flag each metric that breaches its threshold."""
    alerts = {
        "rmse_alert": col("rmse") > thresholds.max_rmse,
        "mae_alert": col("mae") > thresholds.max_mae,
        "mape_alert": col("mape") > thresholds.max_mape,
        "r2_alert": col("r2") < thresholds.min_r2,
    }
    metrics = (
        predictions.groupBy("date")
        .agg(*error_metrics(actual))
        .select("date", "n", "rmse", "mae", "mape", "r2")
    )
    return metrics.withColumns(alerts).fillna(False, list(alerts))


def backtest(
    df: DataFrame, series: Series, settings: BoostingSettings, folds: int = 5
) -> DataFrame:
    """Run an expanding-window backtest over ``folds + 1`` equal blocks of dates.

    Each fold tests on one block after training on all earlier blocks. ``df`` must contain the model inputs. Every fold
    fits its own preprocessing, and the folds run concurrently.
    """
    # Safe to collect: one row per calendar day, regardless of the number of series.
    dates = sorted(date for (date,) in df.select("date").distinct().collect())
    if len(dates) <= folds:
        raise ValueError(f"{folds} folds need at least {folds + 1} dates")
    blocks = [[] for _ in range(folds + 1)]
    for index, date in enumerate(dates):
        blocks[(folds + 1) * index // len(dates)].append(date)

    def run_fold(fold: int) -> DataFrame:
        start, end = blocks[fold][0], blocks[fold][-1]
        train_df = df.filter(col("date") < start)
        train_count, train_mean = train_df.agg(count("*"), avg(series.target)).first()
        training = TrainingSet.prepare(train_df, series)
        predictions = training.fit(settings).predict(
            df.filter(col("date").between(start, end))
        )
        baseline = avg(F.abs(col(series.target) - train_mean)).alias("baseline_mae")
        return predictions.agg(baseline, *error_metrics(series.target)).select(
            lit(fold).alias("fold"),
            lit(start).alias("test_start"),
            lit(end).alias("test_end"),
            lit(train_count).cast("bigint").alias("n_train"),
            col("n").alias("n_test"),
            *("baseline_mae", "rmse", "mae", "mape", "r2"),
        )

    return union_by_name(
        run_together(
            df.sparkSession, (partial(run_fold, fold) for fold in range(1, folds + 1))
        )
    )
