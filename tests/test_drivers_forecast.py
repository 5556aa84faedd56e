"""Weather-driver and forecasting jobs: SQL cross-checks, laws of the split,
medians and forests, and the seasonal ARIMA helper on series the tests build."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from farebox.operators.sarima import Model, Order
from farebox.plans.stages import reset_stages
from farebox.schemas import WEATHER_MEASURES


def _synthetic_series(n: int, seed: int):
    """A made-up ARMA(1,1) series with two regressors and known coefficients."""
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n)
    v = np.zeros(n)
    for t in range(1, n):
        v[t] = 0.6 * v[t - 1] + e[t] + 0.3 * e[t - 1]
    x = rng.normal(size=(n, 2))
    y = 5.0 + x @ np.array([2.0, -1.0]) + v
    return y, x


def test_sarima_slopes_match_differences():
    rng = np.random.default_rng(2)
    y, x = rng.normal(size=90).cumsum(), rng.normal(size=(90, 2))
    for order in (Order(2, 1, 2, 1, 0, 1), Order(0, 0, 1), Order(1, 0, 0, 1, 1, 0, 12, False)):
        model = Model(order, 2)
        theta = rng.normal(size=model.n_params()) * 0.2
        slopes, step = model.slopes(theta, y, x), 1e-6 * np.eye(len(theta))
        _, start = model.errors(theta, y, x)
        for k, h in enumerate(step):
            difference = (model.errors(theta + h, y, x)[0] - model.errors(theta - h, y, x)[0])[start:] / 2e-6
            assert np.allclose(slopes[:, k], difference, atol=1e-5 * (1 + abs(difference).max()))


def test_a_fit_that_does_not_end_is_an_error():
    y = np.random.default_rng(3).normal(size=120).cumsum()
    with pytest.raises(ValueError, match="did not converge"):
        Model(Order(2, 1, 2, 1, 0, 1), 0).fit(y, np.zeros((120, 0)), most_steps=1)


def test_sarima_recovers_planted_coefficients():
    y, x = _synthetic_series(1500, 1)
    model = Model(Order(1, 0, 1, 0, 0, 0, 12, True), 2)
    theta, sigma2, aic = model.fit(y, x)
    const, b1, b2, ar, ma = theta
    assert abs(b1 - 2.0) < 0.1 and abs(b2 + 1.0) < 0.1
    assert abs(ar - 0.6) < 0.08 and abs(ma - 0.3) < 0.08
    assert abs(sigma2 - 1.0) < 0.15 and math.isfinite(aic)


def _series_frame(spark, routes):
    rows = []
    start = dt.date(2021, 1, 4)
    for route, n, seed in routes:
        y, x = _synthetic_series(n, seed)
        for i in range(n):
            measures = [float(x[i, 0]), float(x[i, 1])] + [1.0] * (len(WEATHER_MEASURES) - 2)
            rows.append((route, start + dt.timedelta(days=i), float(y[i] + 20), *measures))
    schema = "route STRING, date DATE, y DOUBLE, " + ", ".join(f"{m} DOUBLE" for m in WEATHER_MEASURES)
    return spark.createDataFrame(rows, schema)


def teardown_module(module):
    reset_stages()
