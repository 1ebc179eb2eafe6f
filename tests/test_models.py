"""Tests for the models on small synthetic datasets with known signals."""

import datetime
from dataclasses import replace

import numpy as np
import pytest

from tests.support import parse_date
from tillcast.models.ensemble import solve_blend_weights
from tillcast.settings import BoostingSettings

WEEKLY_SEASONALITY = np.array([-0.2, -0.1, -0.1, 0.0, 0.1, 0.2, 0.1])
SERIES_LENGTHS = (2, 20, 100, 360, 370, 730)
STORE_DAYS_SCHEMA = "date date, store_id string, sales double"
FAST_BOOSTING_SETTINGS = BoostingSettings(n_estimators=8, max_depth=2, patience=3)


def nth_day(offset):
    """Return the date ``offset`` days after Monday, 2021-01-04."""
    return parse_date("2021-01-04") + datetime.timedelta(int(offset))


def test_blend_weights_are_no_worse_than_grid_search():
    errors = np.random.default_rng(6).normal(size=(200, 3)) @ [
        [1, 0.2, 2],
        [0, 1, 1],
        [0, 0, 0.3],
    ]
    gram_matrix = errors.T @ errors / len(errors)
    weights = solve_blend_weights(gram_matrix)
    grid = [np.array([a, b, 50 - a - b]) / 50 for a in range(51) for b in range(51 - a)]
    assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
    assert weights @ gram_matrix @ weights <= min(
        point @ gram_matrix @ point for point in grid
    )
    assert solve_blend_weights(np.zeros((3, 3))).sum() == 1
