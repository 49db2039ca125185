"""Request flattening against reference SQL, and request checks."""

from __future__ import annotations

import pytest
from wearline.plans.models import append_prediction_log
from wearline.plans.monitoring import last_predictions, read_prediction_log


def test_log_round_trip(spark, tmp_path):
    path = str(tmp_path / "log")
    assert read_prediction_log(spark, path).count() == 0
    rows = spark.createDataFrame(
        [(1, 5, 0.25, False, 80.5, "own", {"x": 1.5, "y": None}), (1, 5, 0.25, False, 80.5, "own", {"x": 1.5, "y": None})],
        "unit_id long, cycle int, failure_probability double, will_fail boolean, remaining_useful_life double, model_backend string, latest_reading map<string,double>",
    )
    append_prediction_log(rows, path)
    append_prediction_log(rows.limit(1), path)
    got = read_prediction_log(spark, path)
    assert got.count() == 3 and got.where("logged_ts is null").count() == 0
    assert got.select(*rows.columns).first() == rows.first()
    assert [r.latency_seconds for r in last_predictions(got, 2).collect()] == [None, None]
