"""Job settings and their defaults. Any setting can be overridden from a YAML file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any, TypeVar

Section = TypeVar("Section")


@dataclass(frozen=True)
class FeatureSettings:
    """Features to compute for each series. Lags and windows are measured in rows, not days."""

    date_parts: tuple[str, ...] = (
        "year",
        "month",
        "dayofweek",
        "quarter",
        "is_weekend",
    )
    lags: tuple[int, ...] = (1, 2, 3, 7, 14, 21, 30)
    windows: tuple[int, ...] = (3, 6, 7, 14, 21, 30)
    statistics: tuple[str, ...] = ("mean", "std", "min", "max", "median")
    ewm_spans: tuple[int, ...] = (7, 14)
    ratio_windows: tuple[int, ...] = (7, 30)


@dataclass(frozen=True)
class TableRules:
    """Validation rules for a table: required columns, Spark types and inclusive ``min``/``max`` bounds."""

    required: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)
    ranges: Mapping[str, Mapping[str, float]] = field(default_factory=dict)


# Default validation rules for a sales sheet.
SALES_SHEET_RULES = TableRules(
    required=("date", "sales", "item_id", "product_id"),
    types={
        "date": "timestamp_ntz",
        "sales": "double",
        "item_id": "bigint",
        "product_id": "bigint",
        "store_id": "bigint",
    },
    ranges={"sales": {"min": 0, "max": 1_000_000}},
)


@dataclass(frozen=True)
class SplitSettings:
    """Chronological split fractions. The latest rows are held out and earlier rows are used for training."""

    test_size: float = 0.2
    validation_size: float = 0.1

    def __post_init__(self) -> None:
        if min(self.test_size, self.validation_size) < 0 or self.train_size <= 0:
            raise ValueError(
                "Split sizes must not be negative and must leave rows to train on"
            )

    @property
    def train_size(self) -> float:
        return 1 - self.test_size - self.validation_size


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient-boosted trees with squared-error loss.

    ``subsample`` and ``colsample`` are the fractions of rows sampled per tree and features sampled per split. A split
    requires a gain of at least ``gamma`` and at least ``min_leaf_rows`` in each child, which prevents a leaf from
    overfitting to a single bulk sale. With a validation set, training stops early after ``patience`` consecutive trees
    without improvement.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    gamma: float = 0.0
    min_leaf_rows: int = 20
    patience: int = 50
    seed: int = 42


@dataclass(frozen=True)
class TuningSettings:
    """Hyperparameter search settings: trial count, parallelism and the inclusive range for each hyperparameter."""

    trials: int = 50
    parallel_trials: int = 8
    n_estimators: tuple[int, int] = (50, 300)
    max_depth: tuple[int, int] = (3, 10)
    learning_rate: tuple[float, float] = (0.01, 0.3)
    subsample: tuple[float, float] = (0.6, 1.0)
    colsample: tuple[float, float] = (0.6, 1.0)
    gamma: tuple[float, float] = (0.0, 5.0)


@dataclass(frozen=True)
class SelectionSettings:
    """Random forest hyperparameters and the importance threshold for feature selection.

    Continuous features can only be split at bin boundaries. Too few ``bins`` biases importance toward low-cardinality
    features, such as a store code, because those can be split exactly.
    """

    trees: int = 100
    max_depth: int = 6
    bins: int = 128
    threshold: float = 0.001
    seed: int = 42


@dataclass(frozen=True)
class SeasonalSettings:
    """Settings for the per-series trend and seasonality model. Larger prior scales make a component more flexible.

    A slope change is reported as a changepoint if its magnitude is at least ``min_bend_evidence`` standard errors.
    """

    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    changepoints: int = 25
    yearly_harmonics: int = 10
    min_bend_evidence: float = 5.0


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon in days and the coverage of each prediction interval."""

    horizon: int = 30
    intervals: tuple[float, ...] = (0.8, 0.95)


@dataclass(frozen=True)
class MonitoringSettings:
    """Thresholds for flagging drift and accuracy degradation. ``max_mape`` is a percentage."""

    drift_threshold: float = 0.1
    max_rmse: float = 1000.0
    max_mae: float = 500.0
    max_mape: float = 20.0
    min_r2: float = 0.8


@dataclass(frozen=True)
class RunSettings:
    """Weekly run settings. ``strict`` fails the run on any validation issue instead of quarantining invalid days."""

    strict: bool = False
    retries: int = 1


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch settings.

    Without a trigger ``interval`` such as ``"5 minutes"``, a stream processes all available data and stops.
    """

    max_files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class Settings:
    """Top-level configuration that the CLI passes to the jobs."""

    features: FeatureSettings = FeatureSettings()
    rules: TableRules = SALES_SHEET_RULES
    split: SplitSettings = SplitSettings()
    boosting: BoostingSettings = BoostingSettings()
    tuning: TuningSettings = TuningSettings()
    selection: SelectionSettings = SelectionSettings()
    seasonal: SeasonalSettings = SeasonalSettings()
    forecast: ForecastSettings = ForecastSettings()
    monitoring: MonitoringSettings = MonitoringSettings()
    run: RunSettings = RunSettings()
    stream: StreamSettings = StreamSettings()


def apply_overrides(section: Section, overrides: Mapping[str, Any]) -> Section:
    """Return a copy of ``section`` with ``overrides`` applied recursively. Unknown keys are rejected to catch typos."""
    unknown_keys = sorted(
        set(overrides) - {setting.name for setting in fields(section)}
    )
    if unknown_keys:
        raise ValueError(
            f"Unknown {type(section).__name__} entries: {', '.join(unknown_keys)}"
        )
    changes = {}
    for name, value in overrides.items():
        current = getattr(section, name)
        if is_dataclass(current):
            changes[name] = apply_overrides(current, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **changes)


def load_settings(path: str) -> Settings:
    """Load settings from a YAML file whose sections and keys match the fields of :class:`Settings`."""
    try:
        import yaml
    except ImportError as error:
        raise ImportError("Reading a settings file needs PyYAML") from error
    with open(path, encoding="utf-8") as file:
        return apply_overrides(Settings(), yaml.safe_load(file) or {})
