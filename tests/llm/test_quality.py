"""Tests for the quality classifier: held-out evaluation and unit tests of its components."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pytest

from tillcast.llm.quality import (
    QualitySettings,
    fit_linear_svm,
    log_count_ratios,
    ngram_indicators,
)
from tillcast.llm.queries import fit_quality_classifier, quality_scores, read_table

TEXTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, quality int"


def test_log_count_ratios_match_hand_computed_values():
    rows = [np.array([0, 1]), np.array([0]), np.array([1, 2]), np.array([2])]
    ratios = log_count_ratios(
        rows, np.array([True, True, False, False]), features=4, smoothing=1.0
    )
    assert ratios.tolist() == pytest.approx([math.log(3), 0, -math.log(3), 0], abs=1e-6)


def test_linear_svm_minimizes_hinge_objective():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    labels = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=80))
    settings = QualitySettings(tolerance=1e-5, max_passes=20_000)
    weights, bias = fit_linear_svm(
        [(np.arange(3), point) for point in points], labels, 3, settings
    )

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(0, 1 - labels * (points @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        objective(solution) <= objective(solution + step) + 1e-3
        for step in rng.normal(0, 0.02, (500, 4))
    )


def test_ngram_indicators_include_end_of_long_text():
    prefix = b"plain words here. " * 100_000
    settings = QualitySettings()
    assert set(ngram_indicators(prefix, settings)) < set(
        ngram_indicators(prefix + b"END!!", settings)
    )
