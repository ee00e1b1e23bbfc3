"""Per-product seasonal trend model, fitted inside ``applyInPandas``.

A decomposable model in the spirit of Taylor and Letham, "Forecasting at
Scale" (2018): a piecewise-linear trend with candidate changepoints over the
first 80% of history, Fourier terms for weekly (order 3), yearly (order 10)
and 30.5-day (order 5) cycles, and one indicator per holiday and day offset.
In multiplicative mode ``y = trend * (1 + seasonal + holidays)``, in additive
mode ``y = trend + seasonal + holidays``.

The trend's changes of slope have a Laplace prior with the scale
``changepoint_prior_scale``, so most of them are exactly zero: coordinate
descent keeps the few that the series needs. Seasonal and holiday terms have
Gaussian priors. Each cycle, and the holidays together, get the prior scale
under which the series is most likely (MacKay's evidence updates), so a cycle
that a product does not have fades out instead of following noise. Trend and
effects are fitted in turn, and the noise variance is estimated anew each time.

Bounds combine the residual noise with the variance of
future trend changes (changepoints arriving at the historical rate with the
historical mean absolute size), so they widen with the horizon and are
repeatable. The values do not reproduce any other package's fit.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd

SEASONALITIES = ((7.0, 3), (365.25, 10), (30.5, 5))
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
#: Widest prior scale of seasonal and holiday terms, as a share of the trend (or of the largest
#: day in additive mode). The fit starts from it.
SEASON_PRIOR = 0.3
PASSES = 5


def _fourier(days: np.ndarray) -> np.ndarray:
    cols = []
    for period, order in SEASONALITIES:
        for k in range(1, order + 1):
            angle = 2.0 * math.pi * k * days / period
            cols.append(np.sin(angle))
            cols.append(np.cos(angle))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


def _holiday_matrix(dates: np.ndarray, holiday_days: dict[str, np.ndarray]) -> tuple[np.ndarray, list[str]]:
    names = sorted(holiday_days)
    if not names:
        return np.zeros((len(dates), 0)), []
    mat = np.column_stack([np.isin(dates, holiday_days[n]).astype(float) for n in names])
    return mat, names


def sparse_trend(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, start: np.ndarray,
                 sweeps: int = 200, tolerance: float = 1e-5) -> np.ndarray:
    """Coefficients that minimise half the weighted squared error plus ``penalty``
    times the absolute values of all but the first two (level and slope)."""
    root = np.sqrt(weight)[:, None]
    base, bends, target = x[:, :2] * root, x[:, 2:] * root, y * root[:, 0]
    # What level and slope explain is taken out first; they are solved for in the end.
    project = np.linalg.pinv(base)
    rest, goal = bends - base @ (project @ bends), target - base @ (project @ target)
    gram, pull = rest.T @ rest, rest.T @ goal
    delta = start[2:].copy()
    slope = pull - gram @ delta
    sizes = gram.diagonal().tolist()
    for _ in range(sweeps):
        moved = 0.0
        for j, size in enumerate(sizes):
            if size <= 1e-12:
                continue
            old = delta[j]
            free = slope[j] + size * old
            new = math.copysign(max(abs(free) - penalty, 0.0), free) / size
            if new != old:
                slope -= gram[j] * (new - old)
                delta[j] = new
                moved = max(moved, abs(new - old))
        if moved < tolerance:
            break
    return np.concatenate([project @ (target - bends @ delta), delta])


def shrunk_effects(x: np.ndarray, y: np.ndarray, weight: np.ndarray, noise: float, group: np.ndarray,
                   variance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ridge coefficients under the prior ``variance`` of each column's ``group``, and
    the variances that suit these coefficients better."""
    weighted = x * weight[:, None]
    inverse = np.linalg.inv(weighted.T @ x / noise + np.diag(1.0 / variance[group]))
    beta = inverse @ (weighted.T @ y) / noise
    determined = np.bincount(group, 1.0 - inverse.diagonal() / variance[group], len(variance))
    better = np.bincount(group, beta ** 2, len(variance)) / np.maximum(determined, 1e-9)
    return beta, np.clip(better, 1e-8, SEASON_PRIOR ** 2)


def fit_predict(history: pd.DataFrame, horizon: int, holiday_days: dict[str, np.ndarray],
                mode: str = "multiplicative", interval: float = 0.8,
                changepoint_prior_scale: float = 0.05) -> pd.DataFrame:
    """Fit one product's daily series ``(ds, y)`` and predict history plus
    ``horizon`` days. ``holiday_days`` maps a holiday-and-offset name to the
    day numbers (days since 1970-01-01) it covers."""
    hist = history.sort_values("ds")
    day0 = np.datetime64("1970-01-01")
    d_hist = ((pd.to_datetime(hist["ds"]).values.astype("datetime64[D]") - day0).astype(np.int64)).astype(float)
    y = hist["y"].to_numpy(dtype=float)
    n = len(y)
    if n < 2 or not np.all(np.isfinite(y)):
        raise ValueError("a series needs at least two finite observations")
    d_all = np.concatenate([d_hist, d_hist[-1] + np.arange(1, horizon + 1, dtype=float)])
    span = max(d_hist[-1] - d_hist[0], 1.0)
    t_all = (d_all - d_hist[0]) / span
    t_hist = t_all[:n]

    y_scale = float(np.max(np.abs(y))) or 1.0
    ys = y / y_scale

    n_cp = min(N_CHANGEPOINTS, max(n - 1, 0))
    cps = np.linspace(0, CHANGEPOINT_RANGE, n_cp + 2)[1:-1] if n_cp else np.array([])
    trend_x = np.column_stack([np.ones_like(t_all), t_all] + [np.maximum(t_all - s, 0.0) for s in cps])
    season_x = _fourier(d_all)
    hol_x, _ = _holiday_matrix(d_all.astype(np.int64), holiday_days)
    if hol_x.shape[1]:
        seen = hol_x[:n].sum(axis=0) > 0
        hol_x = hol_x[:, seen]
    feat_x = np.column_stack([season_x, hol_x])
    group = np.repeat(np.arange(len(SEASONALITIES) + 1), [*(2 * order for _, order in SEASONALITIES), hol_x.shape[1]])
    variance = np.full(len(SEASONALITIES) + 1, SEASON_PRIOR ** 2)

    multiplied = mode != "additive"
    noise = max(float(np.var(ys)), 1e-6)
    b_trend, b_feat, one = np.zeros(trend_x.shape[1]), np.zeros(feat_x.shape[1]), np.ones(n)
    for _ in range(PASSES):
        effect = feat_x[:n] @ b_feat
        if multiplied:
            factor = np.where(np.abs(1.0 + effect) < 1e-6, 1e-6, 1.0 + effect)
            b_trend = sparse_trend(trend_x[:n], ys / factor, factor ** 2, noise / changepoint_prior_scale, b_trend)
            level = trend_x[:n] @ b_trend
            level = np.where(np.abs(level) < 1e-6, 1e-6, level)
            b_feat, variance = shrunk_effects(feat_x[:n], ys / level - 1.0, level ** 2, noise, group, variance)
        else:
            b_trend = sparse_trend(trend_x[:n], ys - effect, one, noise / changepoint_prior_scale, b_trend)
            b_feat, variance = shrunk_effects(feat_x[:n], ys - trend_x[:n] @ b_trend, one, noise, group, variance)
        trend, effect = trend_x @ b_trend, feat_x @ b_feat
        fit_all = trend * (1.0 + effect) if multiplied else trend + effect
        noise = max(float(np.mean((ys - fit_all[:n]) ** 2)), 1e-6)

    deltas = b_trend[2:]
    mean_abs_delta = float(np.mean(np.abs(deltas))) if len(deltas) else 0.0
    rate = len(cps) / 1.0
    ahead = np.maximum(t_all - 1.0, 0.0)
    trend_var = rate * 2.0 * mean_abs_delta ** 2 * ahead ** 3 / 3.0
    z = NormalDist().inv_cdf(0.5 + interval / 2.0)
    sigma = np.sqrt(noise + trend_var)
    yhat = fit_all * y_scale
    half = z * sigma * y_scale
    return pd.DataFrame({
        "ds": pd.to_datetime(d_all.astype(np.int64), unit="D").date,
        "yhat": yhat,
        "yhat_lower": yhat - half,
        "yhat_upper": yhat + half,
        "trend": trend * y_scale,
        "is_history": np.arange(len(d_all)) < n,
    })
