"""Feature selection based on random forest feature importance."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, xxhash64

from tillcast.models.histograms import BinnedRows, TreeRules, fit_binned
from tillcast.models.preprocessing import Preprocessor
from tillcast.operators.frames import create_small_dataframe
from tillcast.operators.splitting import drop_unlabeled, feature_columns
from tillcast.settings import SelectionSettings
from tillcast.sources.scratch import materialize


def rank_features(
    df: DataFrame, target: str, settings: SelectionSettings = SelectionSettings()
) -> DataFrame:
    """Return the ``importance``, rank and ``selected`` flag of each column except the target and temporal columns.

    String columns are label-encoded and nulls are imputed with the column mean. Every split considers all features.
    """
    spark = df.sparkSession
    labeled_df = materialize(drop_unlabeled(df, target), "candidates")
    temporal_cols = [
        name
        for name, dtype in labeled_df.dtypes
        if dtype.startswith(("date", "timestamp"))
    ]
    feature_cols = feature_columns(labeled_df, target, exclude=temporal_cols)
    preprocessor = Preprocessor.fit(labeled_df, feature_cols)
    standardized_df = preprocessor.transform(labeled_df).fillna(
        0.0, preprocessor.outputs
    )
    # Floating-point sums vary slightly with partitioning, so reduce precision to keep the row hash stable.
    hash_cols = [
        (col(name) + 1).cast("float") if dtype == "double" else col(name)
        for name, dtype in labeled_df.dtypes
    ]
    train_df = standardized_df.select(
        array(*preprocessor.outputs).alias("features"),
        col(target).alias("label"),
        lit(1.0).alias("weight"),
        xxhash64(*hash_cols).alias("row_key"),
    )
    importances = fit_binned(
        train_df, settings.bins, settings.seed, partial(_compute_importances, settings)
    )

    ranking = sorted(
        zip(feature_cols, map(float, importances), strict=True),
        key=lambda item: (-item[1], item[0]),
    )
    return create_small_dataframe(
        spark,
        [
            (name, score, rank, score >= settings.threshold)
            for rank, (name, score) in enumerate(ranking, start=1)
        ],
        "feature string, importance double, importance_rank int, selected boolean",
    )


def _compute_importances(settings: SelectionSettings, rows: BinnedRows) -> np.ndarray:
    """Compute each feature's normalized reduction in squared error, averaged over all trees."""
    tree_rules = (
        TreeRules(settings.max_depth, settings.seed + i, bootstrap=True)
        for i in range(settings.trees)
    )
    trees = rows.blocks.side_by_side(partial(rows.grow, rules) for rules in tree_rules)
    return _normalize_to_unit_sum(
        sum(_normalize_to_unit_sum(tree.removed) for tree in trees)
    )


def _normalize_to_unit_sum(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)
