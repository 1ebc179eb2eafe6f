"""Multi-day forecasts with prediction intervals calibrated on the preceding period."""

from __future__ import annotations

import datetime
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    lit,
    percentile_approx,
    sequence,
)

from tillcast.models.seasonal import fit_seasonal_models, predict_seasonal
from tillcast.operators.series import Series
from tillcast.settings import ForecastSettings, SeasonalSettings

# Weight of the normal-quantile prior, as an equivalent number of observed rows.
_PRIOR_ROWS = 20


def forecast_horizon(
    daily_df: DataFrame,
    series: Series,
    origin: datetime.date,
    settings: ForecastSettings = ForecastSettings(),
    seasonal: SeasonalSettings = SeasonalSettings(),
) -> DataFrame:
    """Forecast ``prediction``, ``lower_<p>`` and ``upper_<p>`` for each active series and horizon day after ``origin``.

    No data after the origin is used. A series is active if it has a row within one horizon before the origin.
    """
    history = daily_df.filter(col("date") <= origin)
    holdout_origin = origin - datetime.timedelta(settings.horizon)
    active_series = (
        history.filter(col("date") > holdout_origin).select(*series.keys).distinct()
    )
    future = active_series.withColumn(
        "horizon", explode(sequence(lit(1), lit(settings.horizon)))
    )
    future = future.withColumn("date", date_add(lit(origin), "horizon"))
    bounds = (
        (col("prediction") + sign * width * col("noise")).alias(
            f"{side}_{coverage * 100:.0f}"
        )
        for coverage, width in _calibrate_interval_widths(
            history, series, holdout_origin, settings, seasonal
        ).items()
        for side, sign in (("lower", -1), ("upper", 1))
    )
    predictions = predict_seasonal(
        future, fit_seasonal_models(history, series, seasonal), series
    )
    return predictions.select(*future.columns, "prediction", *bounds)


def _calibrate_interval_widths(
    history: DataFrame,
    series: Series,
    origin: datetime.date,
    settings: ForecastSettings,
    seasonal: SeasonalSettings,
) -> dict[float, float]:
    """Estimate the interval half-width for each coverage level, in standard deviations of a series' noise.

    Each width is an empirical quantile of the scaled absolute errors on the holdout period after ``origin``, shrunk
    toward the normal quantile. Shrinkage decreases as the number of holdout rows grows.
    """
    models = fit_seasonal_models(
        history.filter(col("date") <= origin), series, seasonal
    )
    holdout = predict_seasonal(history.filter(col("date") > origin), models, series)
    scaled_error = F.abs(col(series.target) - col("prediction")) / col("noise")
    count, widths = holdout.agg(
        F.count(scaled_error), percentile_approx(scaled_error, list(settings.intervals))
    ).first()
    empirical_weight = count / (count + _PRIOR_ROWS)
    return {
        coverage: empirical_weight * width
        + (1 - empirical_weight) * NormalDist().inv_cdf((1 + coverage) / 2)
        for coverage, width in zip(
            settings.intervals, widths or [0.0] * len(settings.intervals), strict=True
        )
    }
