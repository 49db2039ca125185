"""Held-out evaluation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from wearline.plans import evaluation as ev

CASES = [
    (ev.attach_holdout_rul, ev.ATTACH_HOLDOUT_RUL_SQL),
    (ev.classification_metrics, ev.CLASSIFICATION_METRICS_SQL),
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.regression_metrics, ev.REGRESSION_METRICS_SQL),
    (ev.rul_score, ev.RUL_SCORE_SQL),
    (ev.threshold_sweep, ev.THRESHOLD_SWEEP_SQL),
    (ev.best_threshold, ev.BEST_THRESHOLD_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.classification_report, ev.CLASSIFICATION_REPORT_SQL),
    (ev.evaluate_model_versions, ev.EVALUATE_MODEL_VERSIONS_SQL),
    (ev.holdout_feature_table, ev.HOLDOUT_FEATURE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_best_threshold_rejects_unknown_metric(spark, sf001):
    with pytest.raises(ValueError):
        ev.best_threshold(spark, sf001, metric="accuracy")
