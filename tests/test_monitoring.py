"""Prediction-log monitoring jobs against reference SQL and exact recomputation."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duckdb_rows
from wearline.plans import monitoring as mon

CASES = [
    (mon.parse_prediction_log, mon.PARSE_PREDICTION_LOG_SQL),
    (mon.recent_predictions, mon.RECENT_PREDICTIONS_SQL),
    (mon.reading_map_to_columns, mon.READING_MAP_TO_COLUMNS_SQL),
    (mon.prediction_counts, mon.PREDICTION_COUNTS_SQL),
    (mon.probability_histogram, mon.PROBABILITY_HISTOGRAM_SQL),
    (mon.latency_histogram, mon.LATENCY_HISTOGRAM_SQL),
    (mon.latency_quantiles, mon.LATENCY_QUANTILES_SQL),
    (mon.failure_share_windows, mon.FAILURE_SHARE_WINDOWS_SQL),
    (mon.prediction_rate_windows, mon.PREDICTION_RATE_WINDOWS_SQL),
    (mon.cumulative_prediction_totals, mon.CUMULATIVE_PREDICTION_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_recent_predictions_returns_oldest_first(spark, sf001):
    rows = mon.recent_predictions(spark, sf001, n=5).collect()
    assert len(rows) == 5
    times = [r.logged_ts for r in rows]
    assert times == sorted(times)


def test_recent_predictions_without_n_returns_every_line(spark, sf001):
    total = mon.parse_prediction_log(spark, sf001).count()
    assert mon.recent_predictions(spark, sf001, n=None).count() == total


def test_approx_distinct_units_within_tolerance(spark, odd):
    got = {(r.source, r.day): r.units for r in mon.approx_distinct_units(spark, odd).collect()}
    _, exact = duckdb_rows(
        "SELECT 'engine_cycles', recorded_at::DATE, count(DISTINCT unit_id) FROM engine_cycles WHERE unit_id >= 0 GROUP BY ALL"
        " UNION ALL SELECT 'prediction_log', try_cast(logged_at AS TIMESTAMPTZ)::DATE, count(DISTINCT unit_id)"
        " FROM prediction_log GROUP BY ALL",
        odd,
    )
    assert len(got) == len(exact)
    for source, day, n in exact:
        assert abs(got[(source, day)] - n) <= 0.15 * n


def test_approx_latency_quantiles_rank_error(spark, odd):
    got = {r.model_backend: (r.p50, r.p95) for r in mon.approx_latency_quantiles(spark, odd).collect()}
    _, rows = duckdb_rows("SELECT model_backend, list(latency_seconds ORDER BY latency_seconds) FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY ALL", odd)
    for backend, values in rows:
        n = len(values)
        for q, v in zip((0.5, 0.95), got[backend]):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fleet_risk_ranking_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(mon.fleet_risk_ranking(spark, data_dir), mon.FLEET_RISK_RANKING_SQL, data_dir)
