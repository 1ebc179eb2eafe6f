"""Multiplicative traffic model: visitors = store factor * weekday factor * holiday factor.

The Poisson maximum likelihood estimate matches the observed totals per store, weekday and holiday flag. Given the
calendar factors, each store factor has a closed form, so only nine parameters are fitted iteratively. Each iteration
scans a table with one row per store, and Newton's method converges in a few iterations.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    flatten,
    lit,
    posexplode,
    transform,
    weekday,
    when,
    zip_with,
)

from tillcast.functions.values import array_sum, sum_or_zero
from tillcast.operators.frames import create_small_dataframe
from tillcast.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Each day maps to one of 14 cells, ``weekday + 7 * is_holiday``. Each design matrix row encodes a cell's two levels.
_LEVELS = [
    *(("weekday", str(day)) for day in range(7)),
    ("holiday", "false"),
    ("holiday", "true"),
]
_CELL_LEVELS = np.hstack([np.tile(np.eye(7), (2, 1)), np.repeat(np.eye(2), 7, axis=0)])
_CELLS = len(_CELL_LEVELS)


@dataclass(frozen=True)
class TrafficFactors:
    """Fitted ``factors``, one row per ``kind`` and ``level``. ``mismatch`` is the max relative error of any total."""

    factors: DataFrame
    converged: bool
    iterations: int
    mismatch: float


def estimate_traffic_factors(
    store_days: DataFrame, tolerance: float = 1e-9, max_iterations: int = 100
) -> TrafficFactors:
    """Fit the model on store-days with visitors. Weekday factors average 1, and the non-holiday factor is 1."""
    cell = weekday("date") + 7 * coalesce("is_holiday", lit(False)).cast("int")
    nonzero_traffic_df = store_days.filter(col("customer_count") > 0).withColumn(
        "cell", cell
    )
    cell_masks = [col("cell") == index for index in range(_CELLS)]
    stores = nonzero_traffic_df.groupBy("store_id").agg(
        F.sum("customer_count").alias("visitors"),
        array(*(count_if(mask) for mask in cell_masks)).alias("cell_days"),
        array(
            *(sum_or_zero(when(mask, col("customer_count"))) for mask in cell_masks)
        ).alias("cell_visitors"),
    )
    stores = materialize(stores, "store-cells")
    observed = _sum_arrays(stores, col("cell_visitors"), _CELLS) @ _CELL_LEVELS
    has_data = observed > 0

    log_factors = np.zeros(len(_LEVELS))
    step = np.zeros(len(_LEVELS))
    iterations, max_error = 0, math.inf
    while max_error > tolerance and iterations < max_iterations:
        log_factors += step
        residuals, step = _newton_step(stores, np.exp(log_factors), observed)
        iterations = iterations + 1
        max_error = float(
            np.max(np.abs(residuals[has_data] / observed[has_data]), initial=0)
        )
    converged = max_error <= tolerance
    message = "Traffic factors: converged=%s after %d steps, totals off by %.1e"
    logger.log(
        logging.INFO if converged else logging.WARNING,
        message,
        converged,
        iterations,
        max_error,
    )
    return TrafficFactors(
        _build_factor_table(stores, np.exp(log_factors), has_data),
        converged,
        iterations,
        max_error,
    )


def _newton_step(
    stores: DataFrame, factors: np.ndarray, observed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's residual (observed minus expected total) and the damped Newton step for the log factors."""
    shares = transform(
        "cell_exposure", lambda cell_exposure: cell_exposure / col("exposure")
    )
    shares_df = _with_exposure(stores, factors).withColumn("shares", shares)
    outer_product = transform(
        "shares", lambda x: transform("shares", lambda y: col("visitors") * x * y)
    )
    second_moments = _sum_arrays(
        shares_df, flatten(outer_product), _CELLS**2
    ).reshape(_CELLS, _CELLS)
    expected = second_moments.sum(axis=1)
    residuals = observed - expected @ _CELL_LEVELS
    hessian = _CELL_LEVELS.T @ (np.diag(expected) - second_moments) @ _CELL_LEVELS
    # The factors are only identifiable up to scale, so add a small ridge term to make the system nonsingular.
    step = np.linalg.solve(hessian + np.diag(1e-10 * (observed + 1)), residuals)
    # Damp large steps so the likelihood keeps increasing. Small steps are effectively unchanged.
    step_range = np.ptp(_CELL_LEVELS @ step)
    return residuals, step * (math.log1p(step_range) / step_range if step_range else 1)


def _with_exposure(stores: DataFrame, factors: np.ndarray) -> DataFrame:
    """Add each store's per-cell and total exposure: its expected visitors given a store factor of 1."""
    cell_factors = lit(np.exp(_CELL_LEVELS @ np.log(factors)).tolist())
    cell_exposure = zip_with(
        "cell_days", cell_factors, lambda days, factor: days * factor
    )
    return stores.withColumn("cell_exposure", cell_exposure).withColumn(
        "exposure", array_sum("cell_exposure")
    )


def _sum_arrays(df: DataFrame, array_col: Column, length: int) -> np.ndarray:
    sums = dict(df.select(posexplode(array_col)).groupBy("pos").sum("col").collect())
    return np.array([sums.get(index, 0) for index in range(length)], dtype=float)


def _build_factor_table(
    stores: DataFrame, factors: np.ndarray, has_data: np.ndarray
) -> DataFrame:
    weekday_factors = factors[:7]
    holiday_factors = factors[7:]
    weekday_mean = weekday_factors[has_data[:7]].mean() if has_data.any() else 1.0
    scaled = np.concatenate(
        [weekday_factors / weekday_mean, holiday_factors / holiday_factors[0]]
    )
    calendar_rows = [
        (*level, float(factor))
        for level, factor, seen in zip(_LEVELS, scaled, has_data, strict=True)
        if seen
    ]
    store_factors_df = _with_exposure(stores, scaled).select(
        lit("store").alias("kind"),
        col("store_id").alias("level"),
        (col("visitors") / col("exposure")).alias("factor"),
    )
    return store_factors_df.unionByName(
        create_small_dataframe(
            stores.sparkSession,
            calendar_rows,
            "kind string, level string, factor double",
        )
    )
