"""Fleet dashboards against reference SQL, and their operators against plain Python on made-up readings."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from wearline.config import FeatureConfig
from wearline.functions.frames import frame_features


def test_an_extreme_reading_changes_only_its_own_frames():
    rng = np.random.default_rng(3)
    cfg = FeatureConfig(sensors=("x",))
    calm = 8000 + rng.normal(size=(200, 1))
    age = np.arange(200)
    want = frame_features(calm, age, 0, cfg)
    for extreme in (1e9, np.inf, -1e300):
        values = calm.copy()
        values[50] = extreme
        got = frame_features(values, age, 0, cfg)
        assert np.array_equal(np.delete(got, range(50, 70), axis=0), np.delete(want, range(50, 70), axis=0))
    for row in (0, 1, 30, 199):
        frame = calm[max(0, row - 19) : row + 1, 0]
        assert math.isclose(want[row, 4], frame.mean()) and math.isclose(want[row, 5], frame.std(ddof=1) if row else 0, rel_tol=1e-9)
        assert math.isclose(want[row, -1], np.polyfit(np.arange(len(frame)), frame, 1)[0] if row else 0, rel_tol=1e-6)
    constant = frame_features(np.full((30, 1), 0.1), np.arange(30), 0, cfg)
    assert np.allclose(constant[:, [1, 3, 5, -1]], 0, atol=1e-15)
