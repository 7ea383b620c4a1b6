"""Ridge against NumPy, learners against a planted weekly pattern, and model storage."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import daily_frame
from tillcast.models import linear
from tillcast.plans import jobs
from tillcast.plans import sales as sales_plans


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    expected = {}
    for tenant, shift in (("a", 0.0), ("b", 500.0)):
        x = rng.normal(size=(80, 3)) * [1.0, 10.0, 100.0] + [5.0, shift, 1000.0]
        y = x @ [2.0, -1.0, 0.5] + 3.0 + rng.normal(size=80)
        rows += [(tenant, *map(float, xi), 4.0, float(yi)) for xi, yi in zip(x, y)]
        mu, sd = x.mean(0), x.std(0)
        z = (x - mu) / sd
        beta = np.linalg.solve(z.T @ z / 80 + 0.01 * np.eye(3), z.T @ (y - y.mean()) / 80) / sd
        expected[tenant] = (y.mean() - beta @ mu, beta)
    df = spark.createDataFrame(rows, "client_id string, x1 double, x2 double, x3 double, c double, y double")
    for r in linear.fit(df, ["x1", "x2", "x3", "c"], "y", alpha=0.01).collect():
        intercept, beta = expected[r.client_id]
        assert r.intercept == pytest.approx(intercept, rel=1e-6)
        assert r.coefficients[:3] == pytest.approx(list(beta), rel=1e-6)
        assert r.coefficients[3] == 0.0  # constant column
        assert r.train_rows == 80


def test_absolute_fit_ignores_a_few_extreme_days(spark):
    # Made-up rows on the line 3 + 2 x; every tenth day lies far above it.
    rows = [("a", float(i % 17), 3.0 + 2.0 * (i % 17) + (1000.0 if i % 10 == 0 else 0.0)) for i in range(200)]
    df = spark.createDataFrame(rows, "client_id string, x double, y double")
    squared, absolute = (fit(df, ["x"], "y", alpha=1e-6).first() for fit in (linear.fit, linear.fit_absolute))
    assert squared.intercept > 50
    assert absolute.intercept + 8 * absolute.coefficients[0] == pytest.approx(19, abs=2)
    assert absolute.train_rows == 200


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_holdout_predictions_beat_the_training_mean(spark, data_dir, size):
    folder = str(data_dir / size)
    predicted = jobs.sales_holdout_predictions(spark, folder)
    train = jobs.holdout_split(spark, folder).where("not is_test")
    mean = train.groupBy("client_id").agg(F.avg("total_sales").alias("mean"), F.count("*").alias("days"))
    errors = predicted.join(mean.where("days >= 300"), "client_id").select(
        F.median(F.abs(F.col("total_sales") - F.col("prediction"))).alias("model"),
        F.median(F.abs(F.col("total_sales") - F.col("mean"))).alias("mean")).first()
    assert errors.model < errors.mean


def _planted(spark):
    """3 made-up tenants x 400 days: a level times a Friday/Saturday-peaked weekday profile, 5% noise."""
    rng = np.random.default_rng(42)
    profile = [0.8, 0.85, 0.9, 1.0, 1.4, 1.5, 0.9]
    frames = []
    for i, level in enumerate((100.0, 1000.0, 5000.0)):
        start = datetime.date(2024, 1, 1)
        values = []
        for k in range(400):
            d = start + datetime.timedelta(days=k)
            values.append(None if k % 53 == 11 else round(level * profile[d.weekday()] * (1 + 0.05 * rng.normal()), 2))
        frames.append(daily_frame(spark, f"p{i}", start, values))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def test_forecast_backtest_replays_recent_origins(spark):
    out = sales_plans.forecast_backtest(_planted(spark), window=28).collect()
    assert len(out) == 3
    for r in out:
        assert r.origins == 21
        assert 0 < r.test_rows <= 21 * 7
        assert r.mae < r.naive_mae


def test_ridge_demand_training_scores_the_same_holdout(spark, dirty_dir):
    from tillcast.plans import jobs

    ridge = {r.client_id: r for r in jobs.ridge_demand_training(spark, dirty_dir).collect()}
    cells = {r.client_id: r for r in jobs.demand_training(spark, dirty_dir).collect()}
    assert set(ridge) == set(cells)
    for tenant, r in ridge.items():
        assert (r.train_rows, r.test_rows) == (cells[tenant].train_rows, cells[tenant].test_rows)
        assert r.mae >= 0 and r.confidence_score == r.r2
