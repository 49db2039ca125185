"""Two-head models: outputs, save/load round trip, evaluation and registration (small tree counts)."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearline.config import BoostedTreesConfig, DriftConfig, ForestConfig, ModelConfig
from wearline.operators import features as feat
from wearline.operators.metrics import threshold_grid
from wearline.plans import models as pm
from wearline.plans import telemetry as tel

SMALL = ModelConfig(boosted=BoostedTreesConfig(rounds=3, max_depth=3), forest=ForestConfig(trees=3, max_depth=4))


def test_boosted_heads_score_only_test_units(spark, sf001):
    out = pm.train_boosted_heads(spark, sf001, SMALL)
    rows = out.collect()
    assert rows and all(0.0 <= r.failure_probability <= 1.0 for r in rows)
    assert all(r.will_fail == (r.failure_probability >= 0.5) for r in rows)
    assert {r.model_backend for r in rows} == {"xgboost"}
    _, labelled = pm.trained_on_split(spark, sf001, "boosted", SMALL)
    test_units = {r.unit_id for r in labelled.filter("side = 'test'").select("unit_id").distinct().collect()}
    assert {r.unit_id for r in rows} == test_units


def test_forest_heads_stay_in_label_range(spark, sf001):
    rows = pm.train_forest_heads(spark, sf001, SMALL).collect()
    assert rows and all(0.0 <= r.remaining_useful_life <= 130.0 for r in rows)
    assert {r.model_backend for r in rows} == {"sklearn_rf"}


def test_evaluate_fleet_split_equals_metrics_of_predictions(spark, sf001):
    row = pm.evaluate_fleet_split(spark, sf001, SMALL).first()
    model, rows = pm.trained_on_split(spark, sf001, "boosted", SMALL)
    scored = pm.scored_test_side(model, rows).collect()
    y = [r.y for r in scored]
    pred = [r.failure_probability >= 0.5 for r in scored]
    tp = sum(1 for a, b in zip(y, pred) if a == 1 and b)
    assert row.n == len(scored)
    assert math.isclose(row.accuracy, sum(1 for a, b in zip(y, pred) if (a == 1) == b) / len(y))
    rmse = math.sqrt(sum((r.remaining_useful_life - r.true_rul) ** 2 for r in scored) / len(scored))
    assert math.isclose(row.rmse, rmse, rel_tol=1e-9)
    assert row.precision == (tp / sum(pred) if sum(pred) else 0.0)


def test_score_fleet_latest_scores_each_unit_once(spark, sf001):
    out = pm.score_fleet_latest(spark, sf001, SMALL).collect()
    last = {r.unit_id: r.max_cycle for r in
            spark.read.parquet(f"{sf001}/engine_cycles.parquet").filter("unit_id >= 0 AND cycle >= 1").groupBy("unit_id").agg(F.max("cycle").alias("max_cycle")).collect()}
    assert {r.unit_id: r.cycle for r in out} == last


def test_train_and_register_appends_staging_version(spark, sf001, tmp_path):
    row = pm.train_and_register_model(spark, sf001, SMALL, ledger_path=str(tmp_path / "ledger")).first()
    top = spark.read.parquet(f"{sf001}/model_events.parquet").filter("model_name = 'turbine_health'").agg(F.max("version")).first()[0]
    assert row.version == top + 1 and row.stage == "Staging"
    assert 0 <= row.accuracy <= 1 and row.rmse >= row.mae >= 0 and row.nasa_score >= 0
    assert row.n_train_units > 0 and row.n_test_units > 0


def test_load_production_falls_back_then_fails(spark, sf001, tmp_path):
    model, _ = pm.trained_on_split(spark, sf001, "boosted", SMALL)
    mirror = str(tmp_path / "mirror")
    model.save(mirror)
    loaded, source = pm.load_production([str(tmp_path / "missing"), mirror])
    assert source == mirror and loaded.features == model.features
    with pytest.raises(FileNotFoundError):
        pm.load_production([str(tmp_path / "missing"), str(tmp_path / "gone")])


def test_split_keeps_readings_instead_of_features(spark, sf001):
    """The written histories hold every clean reading once, and the features built from them are those of the table."""
    written = pm.clean_histories(spark, sf001, SMALL)
    assert not [c for c in written.selectExpr("inline(rows)").columns if "roll_" in c or "lag_" in c]
    rows = pm.split_rows(spark, sf001, SMALL)
    expected = tel.labelled_features(tel.engine_cycles(spark, sf001))
    assert sorted(map(str, rows.select(*expected.columns).collect())) == sorted(map(str, expected.collect()))


def test_mirror_scores_like_the_registry(spark, sf001):
    rows = pm.mirror_production_model(spark, sf001, SMALL).collect()
    by_source = {s: {r.unit_id: r.asDict() | {"loaded_from": None} for r in rows if r.loaded_from == s} for s in ("registry", "mirror")}
    assert by_source["registry"] == by_source["mirror"] and 2 * len(by_source["mirror"]) == len(rows) > 0


def test_mirroring_an_unsaved_model_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        pm.mirror_registered_model(str(tmp_path / "registry"), str(tmp_path / "mirror"), "turbine_health", 1)


def test_holdout_benchmark_and_its_summary(spark, sf001):
    rows = pm.benchmark_holdout_fleet(spark, sf001, SMALL)
    known = spark.read.parquet(f"{sf001}/holdout_rul.parquet").join(spark.read.parquet(f"{sf001}/holdout_cycles.parquet").where("cycle >= 1"), "unit_id")
    last = {r.unit_id: (r.c, float(min(r.rul, 130))) for r in known.groupBy("unit_id", "rul").agg(F.max("cycle").alias("c")).collect()}
    found = rows.collect()
    assert {r.unit_id: (r.cycle, r.true_rul) for r in found} == last and all(r.penalty >= 0 for r in found)
    total = pm.benchmark_summary(rows).first()
    assert total.n == len(found) and math.isclose(total.nasa_score, sum(r.penalty for r in found)) and total.rmse >= total.mae


def test_latest_features_equal_those_of_the_full_history(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/engine_cycles.parquet")
    full = feat.add_features(raw)
    last = feat.drop_helpers(full.where("_pos = _unit_rows"))
    assert sorted(map(str, feat.latest_features(raw).select(*last.columns).collect())) == sorted(map(str, last.collect()))


def test_retraining_follows_the_drift_check_and_the_gate(spark, sf001):
    row = pm.retrain_on_drift(spark, sf001, SMALL).first()
    assert row.model_name == "turbine_health" and row.dataset_drift == (row.drifted_share >= 0.5)
    if row.dataset_drift:
        worse = row.candidate_value < 0.98 * row.production_value
        assert row.decision == ("block" if worse else "promote")
    assert row.serving_version == (row.candidate_version if row.decision == "promote" else row.production_version)
    calm = pm.retrain_on_drift(spark, sf001, SMALL, DriftConfig(enabled=False)).first()
    assert (calm.decision, calm.dataset_drift, calm.drifted_share, calm.candidate_version) == ("noop", False, None, None)


def test_threshold_is_chosen_on_unseen_units(spark, sf001):
    rows = pm.tune_decision_threshold(spark, sf001, SMALL).collect()
    labelled = {(r.unit_id, r.cycle): r.will_fail for r in pm.labelled_rows(spark, sf001, SMALL).select("unit_id", "cycle", "will_fail").collect()}
    assert len(rows) == len(labelled) and {(r.unit_id, r.cycle) for r in rows} == set(labelled)
    folds = {}
    for r in rows:
        folds.setdefault(r.unit_id, set()).add(r.fold)
    sizes = [sum(f == {k} for f in folds.values()) for k in range(1, min(5, len(folds)) + 1)]
    assert sum(sizes) == len(folds) and max(sizes) - min(sizes) <= 1

    def f1(threshold):
        called = [(labelled[r.unit_id, r.cycle] == 1, r.failure_probability >= threshold) for r in rows]
        hits = sum(a and b for a, b in called)
        return 2 * hits / max(1, sum(a for a, _ in called) + sum(b for _, b in called))

    grid = threshold_grid()
    best = max(f1(t) for t in grid)
    threshold = rows[0].threshold
    assert threshold == next(t for t in grid if math.isclose(f1(t), best, rel_tol=1e-12))
    assert all(r.threshold == threshold and r.will_fail == (r.failure_probability >= threshold) for r in rows)
