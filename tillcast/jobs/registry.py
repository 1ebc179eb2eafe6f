"""Weekly retraining job: train a new model version and promote it only if it outperforms the serving version.

A registry directory holds the training ``runs`` and one metadata file per version, which also records the serving
version from that point on. That file is written last and atomically, so an interrupted run registers no version and
leaves the serving model unchanged.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tillcast.models.runs import tracked_run
from tillcast.settings import Settings
from tillcast.sources import files


@dataclass(frozen=True)
class ModelVersion:
    """A registered model. ``run_folder`` contains the model, settings, features, split sizes and test metrics."""

    number: int
    run_folder: str
    rmse: float | None
    incumbent_rmse: float | None
    serving_version: int
    serving_model: str

    def comparison(self, spark: SparkSession) -> DataFrame:
        """Return test predictions and RMSE for this version and the incumbent, with the resulting serving version."""
        metrics = {"rmse": self.rmse, "incumbent_rmse": self.incumbent_rmse}
        return spark.read.parquet(f"{self.run_folder}/predictions").select(
            lit(self.number).alias("run"),
            "*",
            *(lit(value).cast("double").alias(name) for name, value in metrics.items()),
            lit(self.serving_version).alias("serving_version"),
        )


def get_latest_version(spark: SparkSession, registry_dir: str) -> ModelVersion | None:
    version_paths = files.list_matching_paths(spark, registry_dir, "versions/*.json")
    return (
        ModelVersion(**files.read_json(spark, f"{registry_dir}/{version_paths[-1]}"))
        if version_paths
        else None
    )
