"""Tests for language identification: held-out evaluation and finite-difference gradient checks."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from tillcast.llm.byte_network import ByteNetwork
from tillcast.llm.queries import document_languages, fit_language_identifier, read_table

TEXTS_SCHEMA = "doc_id long, text string, lang string"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(256, 3), (2, 1, 3), (2, 3, 3), (4,), (4, 3), (3,)]
    embedding, narrow_filters, wide_filters, *other_params = (
        rng.normal(size=shape) for shape in shapes
    )
    network = ByteNetwork(embedding, (narrow_filters, wide_filters), *other_params)
    windows = rng.integers(0, 12, (5, 9))
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, labels), strict=True
    ):
        direction = rng.normal(size=param.shape)
        base_loss = compute_loss()
        param += 1e-7 * direction
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-5
        )
