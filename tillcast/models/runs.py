"""Training run tracking. Each run has a directory with its model and a JSON file of parameters and metrics."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillcast.sources import files

_RECORD_SCHEMA = """
    name string, folder string, started_at string, status string, error string, tags map<string, string>,
    features array<string>, parameters map<string, double>, metrics map<string, double>"""


@dataclass
class Run:
    """Metadata for a training run. The caller populates features, parameters and metrics."""

    name: str
    folder: str
    started_at: str
    tags: dict[str, str]
    status: str = "running"
    error: str | None = None
    features: list[str] = field(default_factory=list)
    parameters: dict[str, float] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"


@contextmanager
def tracked_run(
    spark: SparkSession, runs_dir: str, label: str, tags: Mapping[str, str]
) -> Iterator[Run]:
    """Record a run as running on entry and finished on exit. On an exception, mark it as failed and re-raise."""
    now = datetime.datetime.now(datetime.timezone.utc)
    name = f"{label}-{now:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:6]}"
    run = Run(name, f"{runs_dir}/{name}", now.isoformat(), dict(tags))
    files.write_json(spark, f"{run.folder}/run.json", asdict(run))
    try:
        yield run
        run.status = "finished"
    except BaseException as error:
        run.status, run.error = "failed", f"{type(error).__name__}: {error}"
        raise
    finally:
        files.write_json(spark, f"{run.folder}/run.json", asdict(run))


def read_runs(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read all recorded runs into a DataFrame for comparison or model selection."""
    return spark.read.schema(_RECORD_SCHEMA).json(
        f"{runs_dir}/*/run.json", multiLine=True
    )
