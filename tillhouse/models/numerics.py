"""Model fitting for a single daily series, run inside Spark tasks on aggregated, grouped sales.

This module is serialised with the tasks, so it must not import from the rest of the package.
"""

import datetime
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd

# Durations in days. A year is 52 weeks so that weekdays stay aligned.
_YEAR_DAYS = 364
_LEVEL_WINDOW = 182
_HALF_LIFE_DAYS = 364
# A day's baseline is the centred rolling median over this many occurrences of the same weekday.
_BASELINE_WEEKS = 105
_SPIKE_FACTOR = 2.0
_MIN_OPEN_RATE = 0.9
_SEASON_PRIOR_DAYS = 3


def multiplicative_fit(counts: np.ndarray, factors: Sequence[np.ndarray]) -> np.ndarray:
    """Fit a Poisson log-linear model and return the fitted values.

    The fitted values are products of factor effects and have the same sum as ``counts`` at every
    factor level. Newton's method converges in a few steps even on sparse or skewed counts, where
    iterative proportional fitting would be slow.
    """
    levels, size = [], 0
    for factor in factors:
        values, index = np.unique(factor, return_inverse=True)
        levels.append(index + size)
        size += len(values)

    def fit_least_squares(
        weights: np.ndarray, weighted_target: np.ndarray
    ) -> np.ndarray:
        gram = sum(
            np.bincount(a * size + b, weights, size**2) for a in levels for b in levels
        )
        gram = gram.reshape(size, size)
        rhs = sum(np.bincount(level, weighted_target, size) for level in levels)
        scale = np.sqrt(gram.diagonal())
        effects = (
            np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, 1e-13)[0]
            / scale
        )
        return sum(effects[level] for level in levels)

    log_fitted = fit_least_squares(np.ones(len(counts)), np.log(counts))
    for _ in range(500):
        fitted = np.exp(log_fitted)
        step = fit_least_squares(fitted, counts - fitted)
        step_norm = np.abs(step).max()
        log_fitted += step / max(step_norm, 1.0)
        if step_norm < 1e-7:
            return np.exp(log_fitted)
    raise ArithmeticError("The seasonal factors did not converge")


def to_date_index(dates: Iterable[datetime.date]) -> pd.DatetimeIndex:
    """Build a second-resolution index so that even a mistyped year stays within bounds."""
    return pd.DatetimeIndex(np.array(list(dates), "datetime64[s]"))


def _infer_holidays(
    trading_days: pd.DatetimeIndex, horizon: pd.DatetimeIndex
) -> np.ndarray:
    """Flag horizon dates that were closed a year earlier, on a weekday usually open since then."""
    year_ago = horizon - pd.DateOffset(years=1)
    lookback = pd.date_range(
        max(trading_days[0], year_ago[0]), horizon[0], inclusive="left", unit="s"
    )
    is_open = pd.Series(lookback.isin(trading_days), lookback)
    usually_open = is_open.groupby(lookback.weekday).transform("mean") >= _MIN_OPEN_RATE
    return year_ago.isin(lookback[usually_open & ~is_open])


def _rolling_median(values: pd.Series) -> pd.Series:
    return values.rolling(_BASELINE_WEEKS, center=True, min_periods=1).median()


def forecast_from_history(history: pd.Series, horizon: pd.DatetimeIndex) -> np.ndarray:
    """Forecast a series that has a value for every trading day.

    The forecast is the product of the exponentially weighted weekday mean (one-year half-life),
    the recent level relative to those means, and the seasonal change over the same weeks a year
    earlier. Outliers such as fairs and wholesale orders are first clipped to twice the baseline.
    """
    if not history.any():
        return np.zeros(len(horizon))
    weekdays = history.index.weekday.to_numpy()
    baseline = history.where(history > 0).groupby(weekdays).transform(_rolling_median)
    values = history.clip(upper=_SPIKE_FACTOR * baseline).to_numpy()
    dates, horizon_dates = (
        index.to_numpy("datetime64[D]") for index in (history.index, horizon)
    )
    day_offsets = (dates - horizon_dates[0]).astype(int)
    weights = 0.5 ** ((day_offsets[-1] - day_offsets) / _HALF_LIFE_DAYS)
    weight_sums = np.maximum(np.bincount(weekdays, weights, 7), np.finfo(float).tiny)
    weekday_means = np.bincount(weekdays, weights * values, 7) / weight_sums

    def estimate_level(start: int, end: int) -> tuple[float, int]:
        in_window = (day_offsets >= start) & (day_offsets < end)
        expected = weekday_means[weekdays[in_window]].sum()
        return values[in_window].sum() / expected if expected else 1.0, (
            values[in_window] > 0
        ).sum()

    recent_level, _ = estimate_level(-_LEVEL_WINDOW, 0)
    level_before, days_before = estimate_level(-_LEVEL_WINDOW - _YEAR_DAYS, -_YEAR_DAYS)
    level_after, days_after = estimate_level(-_YEAR_DAYS, len(horizon) - _YEAR_DAYS)
    num_obs = min(days_before, days_after)
    seasonality = (
        (level_after / level_before) ** (num_obs / (num_obs + _SEASON_PRIOR_DAYS))
        if num_obs
        else 1.0
    )
    return (
        recent_level
        * seasonality
        * weekday_means[horizon.weekday]
        * ~_infer_holidays(history.index, horizon)
    )
