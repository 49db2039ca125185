"""Scoring with a model given as a function, and quality of predictions known later."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from compare import assert_same_rows
from wearline.operators.own_model import score_with
from wearline.plans import evaluation as ev


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_held_out_fleet_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(ev.score_with_own_model(spark, data_dir), ev.SCORE_WITH_OWN_MODEL_SQL, data_dir)


def test_a_model_from_outside_scores_all_rows_in_any_column_order(spark):
    def model(rows: pd.DataFrame) -> pd.DataFrame:
        risk = rows["heat"] / (rows["heat"] + rows["cold"])
        return pd.DataFrame({"remaining_useful_life": 100 * (1 - risk), "failure_probability": risk})

    rows = spark.range(5000).selectExpr("id AS unit_id", "1 AS cycle", "if(id % 7 = 0, null, double(id)) AS heat", "100.0D AS cold")
    for columns in (rows.columns, rows.columns[::-1]):
        got = {r.unit_id: r for r in score_with(rows.select(*columns).repartition(3), model, ["unit_id", "cycle"]).collect()}
        assert len(got) == 5000 and got[7].failure_probability is None and got[7].will_fail is None
        assert math.isclose(got[300].failure_probability, 0.75) and got[300].will_fail and got[300].remaining_useful_life == 25
    with pytest.raises(Exception, match="for each of its"):
        score_with(rows, lambda r: model(r).head(1), ["unit_id"]).collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_realized_quality_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(ev.realized_prediction_quality(spark, data_dir), ev.REALIZED_PREDICTION_QUALITY_SQL, data_dir)


def test_realized_quality_by_hand(spark, tmp_path):
    """Unit 1 ends at cycle 200; made-up lines of two months, one with an unreadable time and one past the end."""
    spark.createDataFrame([(1, 200), (1, 50)], "unit_id long, cycle int").write.parquet(f"{tmp_path}/engine_cycles.parquet")
    line = lambda at, cycle, fails, rul, unit=1: (at, unit, cycle, 0.5, fails, rul, "a", 0.1, {"x": 1.0})
    lines = [
        line("2026-01-31T23:59:59Z", 180, True, 30.0), line("2026-01-02T00:00:00+00:00", 100, True, 100.0), line("2026-01-03T00:00:00Z", 10, False, 500.0),
        line("2026-01-31T23:30:00-01:00", 190, False, 0.0), line("soon", 180, True, 20.0), line("2026-01-05T00:00:00Z", 201, True, 1.0), line("2026-01-05T00:00:00Z", 5, True, 1.0, 2),
    ]
    spark.createDataFrame(
        lines, "logged_at string, unit_id long, cycle int, failure_probability double, will_fail boolean, remaining_useful_life double,"
        " model_backend string, latency_seconds double, latest_reading map<string,double>"
    ).write.parquet(f"{tmp_path}/prediction_log.parquet")
    jan, feb = sorted(ev.realized_prediction_quality(spark, str(tmp_path)).collect(), key=lambda r: r.month)
    assert (jan.month, jan.n, jan.precision, jan.recall, feb.month, feb.n, feb.recall) == (dt.date(2026, 1, 1), 3, 0.5, 1.0, dt.date(2026, 2, 1), 1, 0.0)
    assert math.isclose(jan.mae, 10 / 3) and math.isclose(jan.nasa_score, math.e - 1) and math.isclose(feb.nasa_score, math.exp(10 / 13) - 1)
