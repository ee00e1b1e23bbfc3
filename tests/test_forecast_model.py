"""The per-product model on synthetic series (built here, not real sales):
planted trend, weekly cycle and holiday effect; ordered bounds; coverage;
and a win over a seasonal-naive baseline on held-out days."""

import datetime as dt
import os

import numpy as np
import pandas as pd

from storeledger.operators.demand_model import fit_predict, sparse_trend
from storeledger.operators import forecast as FC
from storeledger.operators.holidays import holiday_calendar
from storeledger.plans import forecasting


def _series(days=500, horizon=60, seed=3, holiday=None):
    rng = np.random.default_rng(seed)
    start = dt.date(2023, 1, 1)
    ds = [start + dt.timedelta(days=i) for i in range(days + horizon)]
    t = np.arange(days + horizon)
    weekly = np.array([1.0, 0.8, 0.9, 1.0, 1.1, 1.4, 1.5])[[d.weekday() for d in ds]]
    y = (20 + 0.02 * t) * weekly
    if holiday is not None:
        y = y * np.where(np.isin(t, holiday), 2.0, 1.0)
    y = y + rng.normal(0, 1.5, len(t))
    return pd.DataFrame({"ds": ds, "y": y}), days


def test_recovers_trend_and_weekly_cycle_and_beats_naive():
    df, n = _series()
    fc = fit_predict(df.iloc[:n], 60, {}, mode="multiplicative")
    fut = fc[~fc["is_history"]].reset_index(drop=True)
    actual = df["y"].iloc[n:].to_numpy()
    mae = np.mean(np.abs(fut["yhat"].to_numpy() - actual))
    naive = df["y"].iloc[n - 7:n].to_numpy()
    naive_mae = np.mean(np.abs(np.resize(naive, 60) - actual))
    assert mae < naive_mae
    assert (fut["yhat_lower"] <= fut["yhat"]).all() and (fut["yhat"] <= fut["yhat_upper"]).all()
    inside = np.mean((actual >= fut["yhat_lower"]) & (actual <= fut["yhat_upper"]))
    assert 0.6 <= inside <= 0.98


def test_holiday_effect_is_learned():
    hol = [100, 101, 465, 466]
    df, n = _series(holiday=hol)
    epoch = dt.date(1970, 1, 1)
    days = {"promo+0": np.array([(df["ds"][i] - epoch).days for i in hol], dtype=np.int64)}
    with_h = fit_predict(df.iloc[:n], 60, days, mode="additive")
    without = fit_predict(df.iloc[:n], 60, {}, mode="additive")

    def err(fc):
        return np.mean(np.abs(fc["yhat"].to_numpy()[hol[:2]] - df["y"].to_numpy()[hol[:2]]))

    assert err(with_h) < err(without)


def test_spark_fit_isolates_failures(spark):
    df, n = _series(days=120, horizon=0)
    good = df.assign(product_code="A")
    bad = pd.DataFrame({"ds": [dt.date(2023, 1, 1)], "y": [float("nan")], "product_code": ["B"]})
    train = spark.createDataFrame(pd.concat([good, bad])[["product_code", "ds", "y"]])
    fit = FC.forecast_demand(train, holiday_calendar(spark), horizon=30)
    status = {r.product_code: r.status for r in fit.select("product_code", "status").distinct().collect()}
    assert status["A"] == "SUCCESS"
    assert fit.filter("product_code = 'A' and not is_history").count() == 30
    stored = FC.attach_actuals(fit, train, "run1", dt.datetime(2025, 1, 1))
    assert stored.filter("yhat < 0 or yhat_lower < 0").count() == 0
    assert stored.filter("is_actual").count() == 120


def test_sparse_trend_finds_the_planted_bend_and_leaves_out_the_others():
    t = np.linspace(0, 1, 400)
    bends = np.linspace(0, 0.8, 27)[1:-1]
    x = np.column_stack([np.ones_like(t), t, *[np.maximum(t - s, 0) for s in bends]])
    y = 1 + 0.5 * t - 2 * x[:, 2 + 12] + np.random.default_rng(1).normal(0, 0.02, len(t))
    beta = sparse_trend(x, y, np.ones(len(t)), 0.3, np.zeros(x.shape[1]))
    near = np.abs(np.arange(25) - 12) <= 1
    assert np.count_nonzero(beta[2:]) <= 6 and abs(beta[2:][near].sum() + 2) < 0.3
    # No step along any coordinate makes the penalised error smaller.
    def cost(b):
        return 0.5 * np.sum((y - x @ b) ** 2) + 0.3 * np.abs(b[2:]).sum()

    for j in range(len(beta)):
        for step in (-0.01, 0.01):
            assert cost(beta) <= cost(beta + step * (np.arange(len(beta)) == j)) + 1e-6


def test_noise_without_a_cycle_gives_a_flat_forecast():
    rng = np.random.default_rng(5)
    y = np.where(rng.random(700) < 0.7, 0.0, rng.gamma(1.0, 20.0, 700))
    ds = [dt.date(2023, 1, 1) + dt.timedelta(days=i) for i in range(700)]
    ahead = fit_predict(pd.DataFrame({"ds": ds, "y": y}), 60, {}).query("not is_history")["yhat"]
    assert abs(ahead.mean() - y.mean()) < 0.5 * y.mean() and ahead.std() < 0.4 * y.mean()


def test_backtest_beats_repeating_the_last_week(spark, data_root):
    errors = forecasting.forecast_backtest(spark, os.path.join(data_root, "sf0.01")).agg({"test_mae": "sum", "naive_mae": "sum"}).first()
    assert errors["sum(test_mae)"] < errors["sum(naive_mae)"]
