"""Telemetry jobs against their reference SQL, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from wearline.plans import telemetry as t

CASES = [
    (t.latest_reading_per_unit, t.LATEST_READING_PER_UNIT_SQL),
    (t.unit_lifetimes, t.UNIT_LIFETIMES_SQL),
    (t.rolling_features, t.ROLLING_FEATURES_SQL),
    (t.lag_features, t.LAG_FEATURES_SQL),
    (t.slope_features, t.SLOPE_FEATURES_SQL),
    (t.rul_labels, t.RUL_LABELS_SQL),
    (t.build_feature_table, t.BUILD_FEATURE_TABLE_SQL),
    (t.sequence_windows, t.SEQUENCE_WINDOWS_SQL),
    (t.quarantine_bad_readings, t.CLEAN_CYCLES_SQL),
    (t.fleet_counts, t.FLEET_COUNTS_SQL),
    (t.source_readiness_check, t.SOURCE_READINESS_CHECK_SQL),
    (t.split_by_unit, t.SPLIT_BY_UNIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, digits=6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_latest_degradation_slopes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(t.latest_degradation_slopes(spark, data_dir), t.LATEST_DEGRADATION_SLOPES_SQL, data_dir)
