"""Drift statistics against reference SQL, closed forms and invariants."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F
from wearline.functions.expressions import chi2_upper_tail, kolmogorov_q


def test_chi2_and_kolmogorov_tails_match_known_values(spark):
    rows = [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (0.0, 3, 1.0), (10.0, 0, 1.0), (11.070497693516351, 5, 0.05)]
    df = spark.createDataFrame(rows, "x double, k long, p double")
    got = df.select(chi2_upper_tail(F.col("x"), F.col("k")).alias("got"), "p").collect()
    for r in got:
        assert math.isclose(r.got, r.p, rel_tol=1e-9, abs_tol=1e-12)
    lam = spark.createDataFrame([(1.3580986393225507,), (0.0,)], "l double").select(kolmogorov_q(F.col("l")).alias("q")).collect()
    assert math.isclose(lam[0].q, 0.05, rel_tol=1e-6)
    assert lam[1].q == 1.0


def _frames(spark, shift: float, n_cur: int = 200, seed: int = 7):
    # made-up normal readings for the test: reference N(0,1), N(5,1); current shifted on sensor_2
    rnd = random.Random(seed)
    ref = [(rnd.gauss(0, 1), rnd.gauss(5, 1)) for _ in range(200)]
    cur = [({"sensor_2": rnd.gauss(shift, 1), "sensor_3": rnd.gauss(5, 1)},) for _ in range(n_cur)]
    reference = spark.createDataFrame(ref, "sensor_2 double, sensor_3 double")
    lines = spark.createDataFrame(cur, "latest_reading map<string,double>")
    return reference, lines
