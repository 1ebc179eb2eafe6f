"""A weighted ensemble of two gradient-boosted models and the per-series seasonal model."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit

from tillcast.functions.metrics import error_metrics
from tillcast.models.forecaster import Forecaster, TrainingSet
from tillcast.models.seasonal import fit_seasonal_models, predict_seasonal
from tillcast.operators.series import Series
from tillcast.operators.splitting import TEST, TRAIN, VALIDATION, in_split
from tillcast.session import run_together
from tillcast.settings import BoostingSettings, SeasonalSettings
from tillcast.sources import files
from tillcast.sources.scratch import materialize

MEMBERS = ("a", "b", "c")

# Member b uses a low learning rate and small trees. Trees are limited by depth, and 4 is the maximum within 31 leaves.
_SMALL_TREE_PARAMS = {"max_depth": 4, "learning_rate": 0.05}
_METADATA_FILE = "ensemble.json"


@dataclass(frozen=True)
class Ensemble:
    """A weighted blend of members ``a`` (``deep`` trees), ``b`` (``small`` trees) and ``c`` (``seasonal_models``)."""

    series: Series
    deep: Forecaster
    small: Forecaster
    seasonal_models: DataFrame
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        series: Series,
        boosting: BoostingSettings,
        seasonal: SeasonalSettings,
    ) -> Ensemble:
        """Fit the members on the train split and the blend weights on the validation split.

        ``df`` must contain the model inputs and a ``split`` column.
        """
        training = TrainingSet.prepare(
            df.filter(in_split(TRAIN, VALIDATION)), series, in_split(VALIDATION)
        )
        fit_tasks = [
            partial(training.fit, boosting),
            partial(training.fit, replace(boosting, **_SMALL_TREE_PARAMS)),
            partial(
                materialize,
                fit_seasonal_models(df.filter(in_split(TRAIN)), series, seasonal),
                "seasonal",
            ),
        ]
        unweighted = cls(series, *run_together(df.sparkSession, fit_tasks), weights={})

        validation = unweighted._predict_members(df.filter(in_split(VALIDATION)))
        errors = [
            col(f"prediction_{member}") - col(series.target) for member in MEMBERS
        ]
        products = validation.agg(
            *(avg(left * right) for left in errors for right in errors)
        ).first()
        weights = solve_blend_weights(
            np.array([product or 0.0 for product in products]).reshape(len(MEMBERS), -1)
        )
        return replace(
            unweighted, weights=dict(zip(MEMBERS, weights.tolist(), strict=True))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each member's ``prediction_<member>`` and ``weight_<member>``, and the blend as ``prediction``."""
        weights = {
            f"weight_{member}": lit(weight) for member, weight in self.weights.items()
        }
        blend = sum(
            weight * col(f"prediction_{member}")
            for member, weight in self.weights.items()
        )
        return self._predict_members(df).withColumns({**weights, "prediction": blend})

    def save(self, spark: SparkSession, path: str) -> None:
        self.deep.save(spark, f"{path}/deep")
        self.small.save(spark, f"{path}/small")
        self.seasonal_models.write.parquet(f"{path}/seasonal")
        files.write_json(
            spark,
            f"{path}/{_METADATA_FILE}",
            {"series": asdict(self.series), "weights": self.weights},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ensemble:
        metadata = files.read_json(spark, f"{path}/{_METADATA_FILE}")
        deep, small = (
            Forecaster.load(spark, f"{path}/{member}") for member in ("deep", "small")
        )
        seasonal_models = spark.read.parquet(f"{path}/seasonal")
        return cls(
            Series(**metadata["series"]),
            deep,
            small,
            seasonal_models,
            metadata["weights"],
        )

    def _predict_members(self, df: DataFrame) -> DataFrame:
        """Add each member's prediction. For a series with no training rows, ``c`` falls back to its recent level."""
        boosted = self.small.predict(
            self.deep.predict(df, "prediction_a"), "prediction_b"
        )
        seasonal_prediction = coalesce(
            "prediction", "level", lit(self.deep.encoding.typical_level)
        )
        seasonal = predict_seasonal(
            boosted, self.seasonal_models, self.series, how="left"
        )
        return seasonal.select(
            *boosted.columns, seasonal_prediction.alias("prediction_c")
        )


def load_model(spark: SparkSession, path: str) -> Ensemble | Forecaster:
    """Load the :class:`Ensemble` or :class:`Forecaster` that a training run saved at ``path``."""
    return (
        Ensemble if files.exists(spark, f"{path}/{_METADATA_FILE}") else Forecaster
    ).load(spark, path)


def solve_blend_weights(error_products: np.ndarray) -> np.ndarray:
    """Find non-negative weights that sum to 1 and minimize squared error, given the mean pairwise error products.

    The solution is the unconstrained optimum over some subset of the members, so every subset is evaluated.
    """
    num_members = len(error_products)
    candidates = list(np.eye(num_members))
    for size in range(2, num_members + 1):
        for subset in map(list, combinations(range(num_members), size)):
            weights = np.zeros(num_members)
            weights[subset] = np.linalg.pinv(
                error_products[np.ix_(subset, subset)]
            ).sum(axis=1)
            if (weights >= 0).all() and weights.any():
                candidates.append(weights / weights.sum())
    return min(candidates, key=lambda weights: weights @ error_products @ weights)


def score_members(blended: DataFrame, target: str) -> DataFrame:
    """Compute test metrics for each member and for the blend, one row per ``model``."""
    columns = [*(f"prediction_{member}" for member in MEMBERS), "prediction"]
    predictions = blended.filter(in_split(TEST)).unpivot(
        target, columns, "model", "value"
    )
    return predictions.groupBy("model").agg(*error_metrics(target, "value"))
