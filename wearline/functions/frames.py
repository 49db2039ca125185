"""Statistics of the last readings of a unit, each computed from the rows of its own frame.

The batch and the streaming features share this code.  Nothing is carried
from one frame to the next, so an extreme reading changes only the frames
that hold it.
"""

from __future__ import annotations

import numpy as np

from wearline.config import FeatureConfig

#: Rows whose frames are laid out in memory together.
ROWS = 2048


def _slope_weights(n: int) -> np.ndarray:
    """Row ``a`` turns a frame with ``a`` earlier rows into the slope of its values against their position."""
    weights = np.zeros((n, n))
    for age in range(1, n):
        x = np.arange(age + 1) - age / 2
        weights[age, n - 1 - age :] = x / (x * x).sum()
    return weights


def frame_features(values: np.ndarray, age: np.ndarray, first: int, cfg: FeatureConfig, include=("rolling", "lag", "slope")) -> np.ndarray:
    """Feature columns of the rows from ``first`` on, in the order rolling, lags, slopes, by sensor.

    ``values`` holds rows × sensors in order, NaN where missing, and ``age``
    how many rows before each one belong to its unit.  Undefined results are
    NaN.
    """
    parts = [_features(values, age, i, min(i + ROWS, len(values)), cfg, include) for i in range(first, len(values), ROWS)]
    return np.concatenate(parts) if parts else np.zeros((0, 0))


def _features(values, age, start, stop, cfg, include) -> np.ndarray:
    width = cfg.lookback + 1
    own, age = values[start:stop], age[start:stop]
    before = values[max(0, start - width + 1) : start]
    padded = np.concatenate([np.full((width - 1 - len(before), values.shape[1]), np.nan), before, own])
    frames = np.lib.stride_tricks.sliding_window_view(padded, width, axis=0)  # rows × sensors × frame, the row itself last
    out: list[np.ndarray] = []

    def moments(n: int):
        frame = frames[:, :, width - n :]
        there = ~np.isnan(frame) & (np.arange(n) >= n - 1 - age[:, None])[:, None, :]
        count = there.sum(axis=2)
        mean = np.where(there, frame, 0.0).sum(axis=2) / np.maximum(count, 1)
        return count, mean, np.where(there, frame - mean[:, :, None], 0.0)

    with np.errstate(invalid="ignore", over="ignore"):
        if "rolling" in include:
            rolling = []
            for n in cfg.rolling_windows:
                count, mean, off = moments(n)
                square = (off * off).sum(axis=2) - off.sum(axis=2) ** 2 / np.maximum(count, 1)
                std = np.sqrt(np.maximum(square, 0.0) / np.maximum(count - 1, 1))
                rolling += [np.where(count > 0, mean, np.nan), np.where(count > 1, std, 0.0)]
            out.append(np.stack(rolling, axis=2))
        if "lag" in include:
            lags = []
            for k in cfg.lag_steps:
                earlier = np.where((age >= k)[:, None], frames[:, :, width - 1 - k], np.nan)
                lags.append(np.where(np.isnan(earlier), own, earlier))
            out.append(np.stack(lags, axis=2))
        if "slope" in include:
            n = cfg.slope_window
            count, _, off = moments(n)
            rows = np.minimum(age, n - 1)
            slope = np.einsum("rsn,rn->rs", off, _slope_weights(n)[rows])
            out.append(np.where((count == rows[:, None] + 1) & (count > 1), slope, 0.0)[:, :, None])
    return np.concatenate([part.reshape(len(own), -1) for part in out], axis=1)
