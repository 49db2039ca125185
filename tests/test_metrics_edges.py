"""Metric conventions on edge cases: zero denominators, one class, constant truth."""

from __future__ import annotations

import math

from wearline.operators import metrics as m


def _df(spark, rows):
    return spark.createDataFrame(rows, "g string, y int, failure_probability double, true_rul double, remaining_useful_life double")


def test_perfect_and_single_class(spark):
    perfect = _df(spark, [("a", 0, 0.1, 50.0, 50.0), ("a", 1, 0.9, 5.0, 5.0), ("a", 1, 0.8, 6.0, 6.0), ("a", 0, 0.2, 60.0, 60.0)])
    c = m.classification_metrics(perfect, ["g"]).first()
    assert (c.accuracy, c.precision, c.recall, c.f1) == (1.0, 1.0, 1.0, 1.0)
    assert m.roc_auc(perfect, ["g"]).first().roc_auc == 1.0
    single = _df(spark, [("b", 0, 0.1, 50.0, 40.0), ("b", 0, 0.2, 50.0, 60.0)])
    assert m.roc_auc(single, ["g"]).first().roc_auc is None
    c = m.classification_metrics(single, ["g"]).first()
    assert (c.precision, c.recall, c.f1) == (0.0, 0.0, 0.0)
    assert m.regression_metrics(single, ["g"]).first().r2 is None


def test_rmse_and_rul_score_closed_forms(spark):
    df = _df(spark, [("a", 0, 0.1, 0.0, 3.0), ("a", 0, 0.1, 0.0, 4.0)])
    assert math.isclose(m.regression_metrics(df, ["g"]).first().rmse, math.sqrt(12.5))
    late = _df(spark, [("a", 0, 0.1, 50.0, 60.0)])
    early = _df(spark, [("a", 0, 0.1, 50.0, 40.0)])
    assert math.isclose(m.rul_score(late, ["g"]).first().nasa_score, math.e - 1)
    assert math.isclose(m.rul_score(early, ["g"]).first().nasa_score, math.exp(10 / 13) - 1)


def test_threshold_sweep_separates_classes(spark):
    # made-up scores: negatives below 0.3, positives above 0.7
    rows = [("a", 0, 0.003 * i, 0.0, 0.0) for i in range(100)] + [("a", 1, 0.7 + 0.003 * i, 0.0, 0.0) for i in range(100)]
    best = m.best_threshold(m.threshold_sweep(_df(spark, rows), ["g"]), ["g"]).first()
    assert 0.297 < best.threshold <= 0.7 and best.score == 1.0
    # the lowest grid threshold reaching the maximum wins
    grid = [t for t in m.threshold_grid() if t > 0.297]
    assert best.threshold == grid[0]
