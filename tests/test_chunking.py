"""Long units split into chunks with a halo give the same features as one window per unit."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from wearline.config import FeatureConfig, SequenceConfig, SplitConfig
from wearline.operators import features as feat
from wearline.plans import telemetry as t

# tiny chunks and cycle buckets force every unit through the chunked path
TINY = FeatureConfig(chunk_rows=50, bucket_cycles=37)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_chunked_features_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(t.rolling_features(spark, data_dir, TINY), t.ROLLING_FEATURES_SQL, data_dir)
    assert_same_rows(t.lag_features(spark, data_dir, TINY), t.LAG_FEATURES_SQL, data_dir)
    assert_same_rows(t.slope_features(spark, data_dir, TINY), t.SLOPE_FEATURES_SQL, data_dir)


def test_chunked_sequences_match_reference_sql(spark, sf001):
    seq = feat.add_sequences(t.engine_cycles(spark, sf001), SequenceConfig(), TINY)
    labelled = t.sequence_windows(spark, sf001).select("unit_id", "cycle", "RUL", "will_fail")
    got = seq.select("unit_id", "cycle", "seq").join(labelled, ["unit_id", "cycle"])
    assert_same_rows(got, t.SEQUENCE_WINDOWS_SQL, sf001)


def test_positions_are_dense_per_unit(spark, sf001):
    pos = feat.positioned(t.engine_cycles(spark, sf001), TINY).filter(~F.col("_halo"))
    per_unit = pos.groupBy("unit_id").agg(F.min("_pos").alias("lo"), F.max("_pos").alias("hi"), F.count(F.lit(1)).alias("n"),
                                         F.first("_unit_rows").alias("rows")).collect()
    assert all(r.lo == 1 and r.hi == r.n == r.rows for r in per_unit)


def test_latest_reading_of_one_unit_and_unknown_unit(spark, sf001):
    unit = t.latest_reading_per_unit(spark, sf001).orderBy("unit_id").first()
    one = t.latest_reading_per_unit(spark, sf001, unit=unit.unit_id).collect()
    assert len(one) == 1 and one[0].cycle == unit.cycle
    with pytest.raises(KeyError):
        t.latest_reading_per_unit(spark, sf001, unit=-12345)


def test_split_by_unit_laws(spark, sf01):
    sides = t.split_by_unit(spark, sf01)
    per_unit = sides.groupBy("unit_id").agg(F.count_distinct("side").alias("k"), F.first("side").alias("side")).collect()
    assert all(r.k == 1 for r in per_unit)
    n = len(per_unit)
    assert sum(r.side == "test" for r in per_unit) == max(1, int(n * 0.2))
    again = {r.unit_id: r.side for r in t.split_by_unit(spark, sf01).select("unit_id", "side").distinct().collect()}
    assert again == {r.unit_id: r.side for r in per_unit}


def test_split_needs_two_units(spark):
    from wearline.operators.split import unit_sides

    with pytest.raises(ValueError):
        unit_sides(spark.createDataFrame([(1,), (1,)], "unit_id long"))


def test_source_readiness_fails_below_minimum(spark, sf001):
    assert t.source_readiness_check(spark, sf001).first().ready
    with pytest.raises(RuntimeError):
        t.source_readiness_check(spark, sf001, min_rows=10**9)
    with pytest.raises(RuntimeError):
        t.source_readiness_check(spark, sf001, table="no_such_table")


def test_feature_table_keeps_the_rows_of_a_sensor_together(spark, sf001):
    wide = t.labelled_features(t.engine_cycles(spark, sf001))
    sensors = [r.sensor for r in t.feature_table_long(wide).select("sensor").collect()]
    assert len(sensors) == 21 * wide.count()
    assert sum(a != b for a, b in zip(sensors, sensors[1:])) < len(sensors) / 5


def test_whole_readings_are_shuffled_once(spark, sf001):
    plan = t.rolling_features(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "_chunk" in line and "REPARTITION" in line]
    assert "MapInArrow" in plan and not whole
