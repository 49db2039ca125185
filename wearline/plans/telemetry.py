"""Jobs over the raw training telemetry (``engine_cycles``).

Each job takes the data folder holding the tables and returns a DataFrame;
jobs that must persist their result write it below the session's shared
folder and return the written table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.config import (
    ARRIVAL, CYCLE, MONITORED_SENSORS, SENSOR_COLUMNS, SETTING_COLUMNS, UNIT,
    FeatureConfig, LabelConfig, SequenceConfig, SplitConfig,
)
from wearline.operators import features as feat
from wearline.operators import ordering as o
from wearline.operators.cleaning import clean_telemetry, split_clean_and_quarantine
from wearline.operators.labels import rul_columns
from wearline.operators.split import split_by_unit as split_units
from wearline.session import run_dir
from wearline.sources.sinks import write_and_read
from wearline.sources.tables import read_table

TRAINING_TABLE = "engine_cycles"


def engine_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRAINING_TABLE)


def clean_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean training telemetry: valid keys, NaN as null, latest arrival per (unit, cycle)."""
    return clean_telemetry(engine_cycles(spark, data_dir))


def latest_reading_per_unit(spark: SparkSession, data_dir: str, unit: int | None = None) -> DataFrame:
    """Latest clean reading (highest cycle) of every unit, or of one unit.

    The unit filter is applied on the scan, so Parquet statistics skip other
    row groups.  An unknown unit is an error.
    """
    raw = engine_cycles(spark, data_dir)
    if unit is not None:
        raw = raw.filter(F.col(UNIT) == F.lit(unit))
        if raw.limit(1).count() == 0:
            raise KeyError(f"unknown unit {unit}")
    clean = clean_telemetry(raw)
    cols = clean.columns
    others = [c for c in cols if c != UNIT]
    latest = clean.groupBy(UNIT).agg(F.max_by(F.struct(*others), F.col(CYCLE)).alias("_r"))
    out = latest.select(UNIT, *[F.col(f"_r.{c}").alias(c) for c in others])
    if unit is not None and out.limit(1).count() == 0:
        raise KeyError(f"unit {unit} has no clean reading")
    return out


def unit_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest clean cycle, number of clean cycles and first/last arrival of every unit."""
    return clean_cycles(spark, data_dir).groupBy(UNIT).agg(
        F.max(CYCLE).alias("max_cycle"),
        F.count(F.lit(1)).alias("n_cycles"),
        F.min(ARRIVAL).alias("first_recorded"),
        F.max(ARRIVAL).alias("last_recorded"),
    )


def _long_by_sensor(df: DataFrame, sensors, feature_names, keep) -> DataFrame:
    """One row per input row and sensor, the sensor's features under plain names."""
    monitored = set(MONITORED_SENSORS)
    entries = []
    for s in sensors:
        fields = [F.lit(s).alias("sensor")]
        for f in feature_names:
            src = f"{s}_{f}"
            fields.append((F.col(src) if s in monitored and src in df.columns else F.lit(None).cast("double")).alias(f))
        entries.append(F.struct(*fields))
    return df.select(*keep, F.inline(F.array(*entries)))


def rolling_features(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Rolling mean and sample std of the monitored sensors, one row per clean row and sensor."""
    wide = feat.add_features(engine_cycles(spark, data_dir), cfg, include=("rolling",))
    names = [f"{k}_{n}" for n in cfg.rolling_windows for k in ("roll_mean", "roll_std")]
    return _long_by_sensor(wide, cfg.sensors, names, [UNIT, CYCLE])


def lag_features(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Previous 1, 2, 3 readings of each monitored sensor (current value where missing), wide."""
    wide = feat.add_features(engine_cycles(spark, data_dir), cfg, include=("lag",))
    return wide.select(UNIT, CYCLE, *[f"{s}_lag_{k}" for s in cfg.sensors for k in cfg.lag_steps])


def slope_features(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Least-squares degradation slope of each monitored sensor over its last 20 rows, wide."""
    wide = feat.add_features(engine_cycles(spark, data_dir), cfg, include=("slope",))
    return wide.select(UNIT, CYCLE, *[f"{s}_slope_{cfg.slope_window}" for s in cfg.sensors])


def rul_labels(spark: SparkSession, data_dir: str, cfg: LabelConfig = LabelConfig()) -> DataFrame:
    """RUL (capped) and will_fail of every clean reading.

    The unit's last cycle comes from a per-unit aggregate joined back on the
    unit; the aggregate has one row per unit and is combined map-side.
    """
    clean = clean_cycles(spark, data_dir).select(UNIT, CYCLE)
    last = clean.groupBy(UNIT).agg(F.max(CYCLE).alias("_last"))
    return clean.join(last, UNIT).select(UNIT, CYCLE, *[e.alias(k) for k, e in rul_columns(F.col("_last"), F.col(CYCLE), cfg).items()])


def labelled_features(
    raw: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    labels: LabelConfig = LabelConfig(),
    clean: bool = True,
) -> DataFrame:
    """Clean telemetry, every feature family and RUL/will_fail labels, wide, one row per (unit, cycle)."""
    return with_labels(feat.add_features(raw, features, clean=clean), labels)


def with_labels(wide: DataFrame, labels: LabelConfig = LabelConfig()) -> DataFrame:
    """Feature rows with RUL/will_fail labels, without the helper columns."""
    return feat.drop_helpers(wide.withColumns(rul_columns(F.col(o.UNIT_LAST), F.col(CYCLE), labels)))


def feature_table_long(wide: DataFrame, features: FeatureConfig = FeatureConfig()) -> DataFrame:
    """The wide labelled table as one row per (unit, cycle) and each of sensor_1..21.

    Unmonitored sensors carry their value with null features.  The rows of a
    sensor follow each other for some thousand readings, which makes files smaller.
    """
    names, found = features.feature_names(), set(wide.columns)
    schema = T.StructType([
        *(wide.schema[c] for c in (UNIT, CYCLE, *SETTING_COLUMNS)), T.StructField("sensor", T.StringType()),
        *(T.StructField(c, T.DoubleType()) for c in ("value", *names)), *(wide.schema[c] for c in ("RUL", "will_fail")),
    ])

    def by_sensor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            empty = pa.nulls(n, pa.float64())
            for s in SENSOR_COLUMNS:
                own = [batch[f"{s}_{f}"] if s in MONITORED_SENSORS and f"{s}_{f}" in found else empty for f in names]
                yield pa.RecordBatch.from_arrays([
                    *(batch[c] for c in (UNIT, CYCLE, *SETTING_COLUMNS)), pa.repeat(s, n), batch[s].cast(pa.float64()), *own, batch["RUL"], batch["will_fail"],
                ], schema.names)

    return wide.mapInArrow(by_sensor, schema)


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    features: FeatureConfig = FeatureConfig(),
    labels: LabelConfig = LabelConfig(),
    output: str | None = None,
) -> DataFrame:
    """Build, write and return the labelled training feature table (long by sensor).

    The table is written below the shared folder (or to ``output``) and the
    written files are returned.
    """
    wide = labelled_features(engine_cycles(spark, data_dir), features, labels)
    path = output or run_dir(spark, "feature_table")
    return write_and_read(feature_table_long(wide, features), path)


def sequence_windows(
    spark: SparkSession,
    data_dir: str,
    cfg: SequenceConfig = SequenceConfig(),
    labels: LabelConfig = LabelConfig(),
) -> DataFrame:
    """Per clean reading, its unit's last 30 feature vectors (front-padded) with labels."""
    seq = feat.add_sequences(engine_cycles(spark, data_dir), cfg)
    seq = seq.withColumns(rul_columns(F.col(o.UNIT_LAST), F.col(CYCLE), labels))
    return seq.select(UNIT, CYCLE, "seq", "RUL", "will_fail")


def quarantine_bad_readings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write clean telemetry and a quarantine of every other row with its reason; return the clean table."""
    clean, quarantine = split_clean_and_quarantine(engine_cycles(spark, data_dir))
    base = output or run_dir(spark, "quarantine")
    write_and_read(quarantine, f"{base}/quarantine")
    return write_and_read(clean, f"{base}/clean")


def quarantine_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_clean_and_quarantine(engine_cycles(spark, data_dir))


def fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows, distinct valid units and distinct valid (unit, cycle) keys of both trajectory tables."""

    def counts(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        valid = (F.col(UNIT) >= 0) & (F.col(CYCLE) >= 1)
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(F.col(UNIT) >= 0, F.col(UNIT))).alias("units"),
            F.count_distinct(F.when(valid, F.struct(UNIT, CYCLE))).alias("clean_rows"),
        ).select(F.lit(name).alias("table_name"), "rows", "units", "clean_rows")

    return counts(TRAINING_TABLE).unionByName(counts("holdout_cycles"))


def source_readiness_check(spark: SparkSession, data_dir: str, min_rows: int = 1, table: str = TRAINING_TABLE) -> DataFrame:
    """Fail fast unless the source reads and holds at least ``min_rows`` rows.

    Counting stops at ``min_rows``: ``limit`` lets Spark read only as many
    row groups as it needs.  Returns one row with the full stored count.
    """
    try:
        df = read_table(spark, data_dir, table)
        seen = df.limit(min_rows).count()
    except Exception as exc:  # an unreadable source is a failed check
        raise RuntimeError(f"telemetry source {table!r} is not readable: {exc}") from exc
    if seen < min_rows:
        raise RuntimeError(f"telemetry source {table!r} holds {seen} rows, fewer than {min_rows}")
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(table).alias("source"), "rows", (F.col("rows") >= F.lit(min_rows)).alias("ready")
    )


def split_by_unit(spark: SparkSession, data_dir: str, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """Train/test side of every clean reading; whole units go to one side."""
    clean = clean_cycles(spark, data_dir).select(UNIT, CYCLE)
    return split_units(clean, cfg.test_share, cfg.seed).select(UNIT, CYCLE, "side")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# tables registered as views under their names.  Tests compare the jobs with it.

def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


def clean_cte(table: str, extra_join: str = "", extra_cols: str = "") -> str:
    """CTEs ``nn`` and ``clean``: valid keys, NaN as null, latest arrival (then greatest values) per key."""
    return (
        "nn AS (SELECT unit_id, cycle, recorded_at, "
        + ", ".join(_nan_null(c) for c in SETTING_COLUMNS + SENSOR_COLUMNS)
        + f"{extra_cols} FROM {table} {extra_join} WHERE unit_id >= 0 AND cycle >= 1),"
        " clean AS (SELECT * FROM nn QUALIFY row_number() OVER (PARTITION BY unit_id, cycle ORDER BY recorded_at DESC, "
        + ", ".join(f"{c} DESC NULLS LAST" for c in SETTING_COLUMNS + SENSOR_COLUMNS)
        + ") = 1)"
    )


CLEAN_CYCLES_CTE = clean_cte("engine_cycles")

CLEAN_CYCLES_SQL = f"WITH {CLEAN_CYCLES_CTE} SELECT * FROM clean"

LATEST_READING_PER_UNIT_SQL = (
    f"WITH {CLEAN_CYCLES_CTE} SELECT * FROM clean"
    " QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) = 1"
)

UNIT_LIFETIMES_SQL = (
    f"WITH {CLEAN_CYCLES_CTE} SELECT unit_id, max(cycle) AS max_cycle, count(*) AS n_cycles,"
    " min(recorded_at) AS first_recorded, max(recorded_at) AS last_recorded FROM clean GROUP BY unit_id"
)

_FRAMES = "WINDOW u AS (PARTITION BY unit_id ORDER BY cycle), " + ", ".join(
    f"f{n} AS (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)" for n in (5, 10, 20)
)


def _rolling_select(s: str) -> str:
    return ", ".join(
        f"avg({s}) OVER f{n} AS {s}_roll_mean_{n}, coalesce(stddev_samp({s}) OVER f{n}, 0) AS {s}_roll_std_{n}"
        for n in (5, 10, 20)
    )


def _lag_select(s: str) -> str:
    return ", ".join(f"coalesce(lag({s}, {k}) OVER u, {s}) AS {s}_lag_{k}" for k in (1, 2, 3))


def _slope_select(s: str) -> str:
    return (
        f"CASE WHEN count({s}) OVER f20 = count(*) OVER f20 AND count(*) OVER f20 > 1"
        f" THEN regr_slope({s}, pos) OVER f20 ELSE 0 END AS {s}_slope_20"
    )


_POSITIONED_CTE = "pos_clean AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY cycle) AS pos FROM clean)"

ROLLING_FEATURES_SQL = (
    f"WITH {CLEAN_CYCLES_CTE}, w AS (SELECT unit_id, cycle, "
    + ", ".join(_rolling_select(s) for s in MONITORED_SENSORS)
    + f" FROM clean {_FRAMES}) "
    + " UNION ALL ".join(
        f"SELECT unit_id, cycle, '{s}' AS sensor, "
        + ", ".join(f"{s}_{k}_{n} AS {k}_{n}" for n in (5, 10, 20) for k in ("roll_mean", "roll_std"))
        + " FROM w"
        for s in MONITORED_SENSORS
    )
)

LAG_FEATURES_SQL = (
    f"WITH {CLEAN_CYCLES_CTE} SELECT unit_id, cycle, "
    + ", ".join(_lag_select(s) for s in MONITORED_SENSORS)
    + f" FROM clean {_FRAMES}"
)

SLOPE_FEATURES_SQL = (
    f"WITH {CLEAN_CYCLES_CTE}, {_POSITIONED_CTE} SELECT unit_id, cycle, "
    + ", ".join(_slope_select(s) for s in MONITORED_SENSORS)
    + f" FROM pos_clean {_FRAMES}"
)

RUL_LABELS_SQL = (
    f"WITH {CLEAN_CYCLES_CTE}, l AS (SELECT unit_id, cycle,"
    " least(max(cycle) OVER (PARTITION BY unit_id) - cycle, 130)::DOUBLE AS RUL FROM clean)"
    " SELECT unit_id, cycle, RUL, CASE WHEN RUL <= 30 THEN 1 ELSE 0 END AS will_fail FROM l"
)


def _feature_table_sql(source_cte: str, label_expr: str) -> str:
    feats = [f"{k}_{n}" for n in (5, 10, 20) for k in ("roll_mean", "roll_std")] + ["lag_1", "lag_2", "lag_3", "slope_20"]
    wide = (
        f"WITH {source_cte}, {_POSITIONED_CTE}, w AS (SELECT unit_id, cycle, "
        + ", ".join(SETTING_COLUMNS + SENSOR_COLUMNS)
        + ", "
        + ", ".join(f"{_rolling_select(s)}, {_lag_select(s)}, {_slope_select(s)}" for s in MONITORED_SENSORS)
        + f", {label_expr} AS RUL FROM pos_clean {_FRAMES}) "
    )
    parts = []
    for s in SENSOR_COLUMNS:
        cols = ", ".join(
            (f"{s}_{f} AS {f}" if s in MONITORED_SENSORS else f"NULL::DOUBLE AS {f}") for f in feats
        )
        parts.append(
            f"SELECT unit_id, cycle, op_setting_1, op_setting_2, op_setting_3, '{s}' AS sensor, {s} AS value, {cols},"
            " RUL, CASE WHEN RUL <= 30 THEN 1 ELSE 0 END AS will_fail FROM w"
        )
    return wide + " UNION ALL ".join(parts)


BUILD_FEATURE_TABLE_SQL = _feature_table_sql(
    CLEAN_CYCLES_CTE, "least(max(cycle) OVER (PARTITION BY unit_id) - cycle, 130)::DOUBLE"
)

SEQUENCE_WINDOWS_SQL = (
    f"WITH {CLEAN_CYCLES_CTE}, h AS (SELECT unit_id, cycle,"
    " list([" + ", ".join(f"{c}::DOUBLE" for c in SETTING_COLUMNS + MONITORED_SENSORS) + "])"
    " OVER (PARTITION BY unit_id ORDER BY cycle ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS h,"
    " least(max(cycle) OVER (PARTITION BY unit_id) - cycle, 130)::DOUBLE AS RUL FROM clean)"
    " SELECT unit_id, cycle, list_concat(list_transform(range(30 - len(h)), lambda x: h[1]), h) AS seq, RUL,"
    " CASE WHEN RUL <= 30 THEN 1 ELSE 0 END AS will_fail FROM h"
)

FLEET_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows,"
    " count(DISTINCT CASE WHEN unit_id >= 0 THEN unit_id END) AS units,"
    " count(DISTINCT CASE WHEN unit_id >= 0 AND cycle >= 1 THEN (unit_id, cycle) END) AS clean_rows"
    f" FROM {t}"
    for t in ("engine_cycles", "holdout_cycles")
)

SOURCE_READINESS_CHECK_SQL = (
    "SELECT 'engine_cycles' AS source, count(*) AS rows, count(*) >= 1 AS ready FROM engine_cycles"
)

SPLIT_BY_UNIT_SQL = (
    f"WITH {CLEAN_CYCLES_CTE}, units AS (SELECT DISTINCT unit_id FROM clean),"
    " r AS (SELECT unit_id, row_number() OVER (ORDER BY md5('42:' || unit_id::VARCHAR), unit_id) AS rk,"
    " count(*) OVER () AS n FROM units)"
    " SELECT c.unit_id, c.cycle, CASE WHEN r.rk <= greatest(1, floor(r.n * 0.2)) THEN 'test' ELSE 'train' END AS side"
    " FROM clean c JOIN r USING (unit_id)"
)


def latest_degradation_slopes(spark: SparkSession, data_dir: str, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Per unit and monitored sensor, the degradation slope over the last 20 readings at its latest clean cycle.

    A triage view for maintenance planning: the current trend of every
    sensor of every unit, one row each.
    """
    last = feat.latest_features(engine_cycles(spark, data_dir), cfg, include=("slope",))
    n = cfg.slope_window
    entries = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(f"{s}_slope_{n}").alias(f"slope_{n}")) for s in cfg.sensors])
    return last.select(UNIT, CYCLE, F.inline(entries))


LATEST_DEGRADATION_SLOPES_SQL = (
    f"WITH s AS ({SLOPE_FEATURES_SQL}), last AS (SELECT * FROM s"
    " QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY cycle DESC) = 1) "
    + " UNION ALL ".join(f"SELECT unit_id, cycle, '{x}' AS sensor, {x}_slope_20 AS slope_20 FROM last" for x in MONITORED_SENSORS)
)
