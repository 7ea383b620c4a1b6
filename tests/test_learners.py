"""Boosted trees and the count model against plain NumPy, and the choice between sales models."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from tillcast.functions.staffing import DAYPARTS
from tillcast.models import counts
from tillcast.operators import sales
from tillcast.plans import jobs


def best_stump(x, errors, least):
    """(error left, feature, threshold) of the best single split, by trying every value."""
    found = []
    for f in range(x.shape[1]):
        for cut in np.unique(x[:, f])[:-1]:
            left = x[:, f] <= cut
            if least <= left.sum() <= len(x) - least:
                rest = sum(((errors[s] - errors[s].mean()) ** 2).sum() for s in (left, ~left))
                found.append((rest, f, cut))
    return min(found)


@pytest.mark.parametrize("size", ["sf0.1"])
def test_fitted_models_beat_the_weekly_mean(spark, data_dir, size):
    rows = jobs.sales_model_choice(spark, str(data_dir / size)).where("train_rows >= 300").toPandas()
    assert len(rows) >= 10
    assert max(rows.linear_mae.median(), rows.trees_mae.median()) < rows.mean_7_mae.median()


def _slope_at(found, rows, bills):
    """How far the expected bills of one tenant are from the minimum: the slope of the penalised loss in every effect."""
    logs = np.log(found).reshape(7, 3)
    # With penalised effects that sum alike, a = mean of logs less both means of effects; solve for the effects by least squares.
    design = np.array([[1.0] + [float(d == i) for i in range(7)] + [float(p == i) for i in range(3)] for d in range(7) for p in range(3)])
    gap = (bills - rows * found) @ design
    effects = np.concatenate([[0.0], gap[1:]])  # at the minimum each penalised effect equals its own gap
    a = (logs.ravel() - design @ effects).mean()
    return np.abs(logs.ravel() - a - design @ effects).max(), abs(gap[0])


def test_count_model_is_at_its_minimum():
    rng = np.random.default_rng(9)
    rows = rng.integers(0, 60, size=(20, 21)).astype(float)
    bills = rows * rng.uniform(0, 40, size=(20, 21)).round()
    rows[3], bills[3] = 0, 0
    rows[3, 5], bills[3, 5] = 2, 9000
    for found, r, b in zip(counts.fit_cells(rows, bills), rows, bills):
        apart, total = _slope_at(found, r, b)
        assert apart < 1e-6 and total < 1e-6 * b.sum()


def test_count_model_of_tenants_without_bills_is_zero(spark):
    rows = [("none", d % 7, DAYPARTS[d % 3], 0) for d in range(9)] + [("some", 0, "Lunch", 4), ("some", 1, "Dinner", 2)]
    found = counts.fit(spark.createDataFrame(rows, "client_id string, day_of_week int, daypart string, total_bills bigint")).collect()
    assert len(found) == 42
    assert {r.predicted_bills for r in found if r.client_id == "none"} == {0.0}
    some = {(r.day_of_week, r.daypart): r.predicted_bills for r in found if r.client_id == "some"}
    assert min(some.values()) > 0 and some[0, "Lunch"] + some[1, "Dinner"] == pytest.approx(6.0)
