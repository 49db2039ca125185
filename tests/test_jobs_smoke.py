"""End-to-end runs of the composite jobs on the smallest tables (small model sizes)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wearline.config import BoostedTreesConfig, ForestConfig, ModelConfig
from wearline.plans import alerting, models

SMALL = ModelConfig(boosted=BoostedTreesConfig(rounds=3, max_depth=3), forest=ForestConfig(trees=3, max_depth=4))


def test_sequence_model_scores_test_units(spark, sf001):
    rows = models.train_sequence_model(spark, sf001, forest=ForestConfig(trees=3, max_depth=3), cfg=SMALL).collect()
    assert rows and {r.model_backend for r in rows} == {"lstm"}
    assert all(0 <= r.failure_probability <= 1 for r in rows)


def test_mirror_loads_registered_model(spark, sf001):
    rows = models.mirror_production_model(spark, sf001, SMALL).collect()
    units = {s: {r.unit_id for r in rows if r.loaded_from == s} for s in ("registry", "mirror")}
    top = spark.read.parquet(f"{sf001}/model_events.parquet").where("model_name = 'turbine_health'").agg({"version": "max"}).first()[0]
    assert units["registry"] and units["registry"] == units["mirror"] and {r.version for r in rows} == {top + 1}


def test_deliver_alerts_to_table(spark, sf001):
    delivered = alerting.deliver_alerts(spark, sf001).collect()
    assert all(r.severity in ("warning", "critical") for r in delivered)
