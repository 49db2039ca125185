"""Training, scoring and registering two-headed remaining-life models.

Training inputs are the labelled feature rows of the clean telemetry
(rolling, lag and slope features plus RUL and will_fail); model inputs are
every numeric column except unit_id, cycle, RUL and will_fail.  A trained
model is saved below the shared folder under a key made of the input files
and the configuration, so jobs that need the same model load it instead of
training it again.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.config import (
    SENSOR_COLUMNS, SETTING_COLUMNS, DriftConfig, FeatureConfig, ForestConfig, ModelConfig, PromotionConfig, SequenceConfig,
)
from wearline.functions.expressions import iso_utc_text
from wearline.operators import features as feat
from wearline.operators import models as mdl
from wearline.operators import metrics as m
from wearline.operators.boosting import BoostedHeads, fit_boosted_heads
from wearline.operators.split import unit_folds, unit_sides
from wearline.plans import evaluation as ev
from wearline.plans import telemetry as tel
from wearline.session import path_exists, path_stamp, run_dir, shared_dir
from wearline.sources.sinks import write_and_read
from wearline.sources.tables import read_table, table_path

Model = mdl.TwoHeadModel | BoostedHeads

OUTPUT_COLUMNS = ("unit_id", "cycle", "failure_probability", "will_fail", "remaining_useful_life", "model_backend")


def _fingerprint(spark: SparkSession, data_dir: str, table: str, *parts: object) -> str:
    path = table_path(data_dir, table)
    return hashlib.sha1((path + path_stamp(spark, path) + repr(parts)).encode()).hexdigest()[:16]


def _model_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/metadata/_SUCCESS")


def fit_or_load(spark: SparkSession, key: str, fit) -> Model:
    """Load the model saved under ``key`` in the shared folder, or fit and save it."""
    path = f"{shared_dir(spark)}/wearline/models/{key}"
    if _model_exists(spark, path):
        return mdl.load_model(path)
    model = fit()
    model.save(path)
    return model


def clean_histories(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """The clean training telemetry by unit (see ``write_histories``), written once and read back."""
    path = f"{shared_dir(spark)}/wearline/histories/{_fingerprint(spark, data_dir, 'engine_cycles', cfg.features)}"
    if not _table_exists(spark, path):
        feat.write_histories(tel.engine_cycles(spark, data_dir), path, cfg.features)
    return spark.read.parquet(path)


def labelled_rows(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Wide labelled feature rows of the clean training telemetry."""
    return tel.with_labels(feat.features_of_histories(clean_histories(spark, data_dir, cfg), cfg.features), cfg.labels)


def sides_of_units(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """The side ('train' / 'test') of every unit, written once and read back."""
    path = f"{shared_dir(spark)}/wearline/sides/{_fingerprint(spark, data_dir, 'engine_cycles', cfg.features, cfg.split)}"
    if _table_exists(spark, path):
        return spark.read.parquet(path)
    units = clean_histories(spark, data_dir, cfg).select("unit_id")
    return write_and_read(unit_sides(units, cfg.split.test_share, cfg.split.seed), path)


def split_rows(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Labelled rows with the unit-level side ('train' / 'test').

    Features take over ten times the room of the readings, so they are built
    anew from the written histories each time rather than written.
    """
    histories = clean_histories(spark, data_dir, cfg).join(sides_of_units(spark, data_dir, cfg), "unit_id")
    return tel.with_labels(feat.features_of_histories(histories, cfg.features), cfg.labels)


def _table_exists(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _fit(kind: str, train: DataFrame, cfg: ModelConfig) -> Model:
    features = mdl.numeric_feature_columns(train.drop("side"))
    if kind == "boosted":
        return fit_boosted_heads(train, features, cfg.boosted, cfg.threshold)
    if kind == "forest":
        return mdl.fit_two_heads(train, features, mdl.forest_heads(cfg.forest), cfg.threshold)
    raise ValueError(f"unknown model kind {kind!r}")


def trained_on_split(spark: SparkSession, data_dir: str, kind: str = "boosted", cfg: ModelConfig = ModelConfig()) -> tuple[Model, DataFrame]:
    """(model, labelled rows with side) for a model fitted on the train units."""
    rows = split_rows(spark, data_dir, cfg)
    key = _fingerprint(spark, data_dir, "engine_cycles", kind, "split", cfg)
    return fit_or_load(spark, key, lambda: _fit(kind, rows.filter(F.col("side") == "train"), cfg)), rows


def trained_on_all(spark: SparkSession, data_dir: str, kind: str = "boosted", cfg: ModelConfig = ModelConfig()) -> Model:
    """A model fitted on every clean training row (no split), for scoring the fleet."""
    key = _fingerprint(spark, data_dir, "engine_cycles", kind, "all", cfg)
    return fit_or_load(spark, key, lambda: _fit(kind, labelled_rows(spark, data_dir, cfg), cfg))


def train_boosted_heads(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Fit boosted-tree heads on the train units and score every test-side clean row."""
    model, rows = trained_on_split(spark, data_dir, "boosted", cfg)
    return model.transform(rows.filter(F.col("side") == "test")).select(*OUTPUT_COLUMNS)


def train_forest_heads(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Fit random-forest heads on the train units and score every test-side clean row."""
    model, rows = trained_on_split(spark, data_dir, "forest", cfg)
    return model.transform(rows.filter(F.col("side") == "test")).select(*OUTPUT_COLUMNS)


def train_sequence_model(spark: SparkSession, data_dir: str, seq: SequenceConfig = SequenceConfig(),
                         forest: ForestConfig = ForestConfig(trees=50, max_depth=8), cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Fit tree-ensemble heads on flattened 30-step sequence windows and score the test units."""
    windows = tel.sequence_windows(spark, data_dir, seq, cfg.labels)
    flat = windows.select("unit_id", "cycle", "RUL", "will_fail", F.flatten("seq").alias("_v"))
    width = seq.length * len(seq.columns)
    names = [f"s{t}_{c}" for t in range(seq.length) for c in seq.columns]
    wide = flat.select("unit_id", "cycle", "RUL", "will_fail", *[F.col("_v")[i].alias(names[i]) for i in range(width)])
    sides = unit_sides(wide.select("unit_id"), cfg.split.test_share, cfg.split.seed)
    rows = wide.join(sides, "unit_id")
    key = _fingerprint(spark, data_dir, "engine_cycles", "sequence", seq, forest, cfg)
    model = fit_or_load(spark, key, lambda: mdl.fit_two_heads(
        rows.filter(F.col("side") == "train"), names, mdl.forest_heads(forest), cfg.threshold, "lstm"))
    return model.transform(rows.filter(F.col("side") == "test")).select(*OUTPUT_COLUMNS)


def evaluate_fleet_split(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Evaluate the boosted-tree heads on the test units: one row of classification, ranking and regression metrics."""
    model, rows = trained_on_split(spark, data_dir, "boosted", cfg)
    scored = write_and_read(scored_test_side(model, rows), run_dir(spark, "split_scores"))
    return ev.evaluate_predictions(scored, [], cfg.threshold)


def tune_decision_threshold(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig(), folds: int = 5) -> DataFrame:
    """Choose the failure-call threshold on units that the scoring model has not seen.

    Units are dealt into folds, and each fold is scored by forest heads trained
    on all others.  The threshold is the lowest one of the sweep with the best
    F1 over these predictions; it stands on every row next to the call it gives.
    """
    base = run_dir(spark, "threshold")
    rows = labelled_rows(spark, data_dir, cfg)
    dealt, n_folds = unit_folds(rows, folds, cfg.split.seed)
    rows = write_and_read(rows.join(dealt, "unit_id"), f"{base}/rows")
    for fold in range(1, n_folds + 1):
        key = _fingerprint(spark, data_dir, "engine_cycles", "forest", "fold", fold, n_folds, cfg)
        model = fit_or_load(spark, key, lambda: _fit("forest", rows.where(F.col("fold") != fold).drop("fold"), cfg))
        unseen = rows.where(F.col("fold") == fold).withColumnRenamed("will_fail", "y")
        model.transform(unseen).select(
            "unit_id", "cycle", "fold", "failure_probability", "remaining_useful_life", "y"
        ).write.parquet(f"{base}/scored/part={fold}")
    scored = spark.read.parquet(f"{base}/scored").withColumn("model", F.lit(cfg.name)).drop("part")
    threshold = m.best_threshold(m.threshold_sweep(scored, ["model"]), ["model"]).first().threshold
    return scored.drop("model", "y").withColumns(
        {"threshold": F.lit(threshold), "will_fail": F.col("failure_probability") >= F.lit(threshold)}
    )


def scored_test_side(model: Model, rows: DataFrame) -> DataFrame:
    """Predictions on the test units next to their truth (``true_rul``, ``y``)."""
    test = rows.filter(F.col("side") == "test").withColumnsRenamed({"RUL": "true_rul", "will_fail": "y"})
    return model.transform(test).select("unit_id", "cycle", "failure_probability", "remaining_useful_life", "true_rul", "y")


def score_latest(model: Model, raw: DataFrame, features: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Score the highest-cycle row of every unit with features over its full history."""
    return model.transform(feat.latest_features(raw, features))


def append_prediction_log(scored: DataFrame, path: str, mode: str = "append") -> None:
    """Add scored rows to a JSON-lines prediction log, with the time and the scored reading.

    The reading is the map ``latest_reading`` if the rows have it, else their settings and sensors.
    """
    if "latest_reading" in scored.columns:
        reading = F.col("latest_reading")
    else:
        cols = [c for c in SETTING_COLUMNS + SENSOR_COLUMNS if c in scored.columns]
        reading = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]), F.array(*[F.col(c).cast("double") for c in cols]))
    latency = F.col("latency_seconds") if "latency_seconds" in scored.columns else F.lit(None).cast("double")
    scored.select(
        iso_utc_text(F.current_timestamp()).alias("logged_at"), "unit_id", "cycle", "failure_probability", "will_fail",
        "remaining_useful_life", "model_backend", latency.alias("latency_seconds"), reading.alias("latest_reading"),
    ).write.mode(mode).json(path)


def score_fleet_latest(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig(), log_path: str | None = None) -> DataFrame:
    """Scheduled batch scoring: the latest reading of every unit, appended to the prediction log."""
    model = trained_on_all(spark, data_dir, "boosted", cfg)
    scored = score_latest(model, tel.engine_cycles(spark, data_dir), cfg.features)
    out_dir = run_dir(spark, "fleet_scores")
    written = write_and_read(scored, out_dir)
    append_prediction_log(written, log_path or f"{shared_dir(spark)}/wearline/prediction_log")
    return written.select(*OUTPUT_COLUMNS)


def benchmark_holdout_fleet(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig(), output: str | None = None) -> DataFrame:
    """Train on the whole history and predict every held-out unit's remaining life at its last observed cycle.

    Units without an official value are left out.  The summary over all units
    is written to ``<output>/summary``.
    """
    base = output or run_dir(spark, "holdout_benchmark")
    scored = score_latest(trained_on_all(spark, data_dir, "boosted", cfg), read_table(spark, data_dir, "holdout_cycles"), cfg.features)
    cap = F.lit(float(cfg.labels.rul_cap)) if cfg.labels.rul_cap is not None else F.col("rul").cast("double")
    truth = read_table(spark, data_dir, "holdout_rul").select("unit_id", F.least(F.col("rul").cast("double"), cap).alias("true_rul"))
    penalty = m.rul_score_expr(F.col("remaining_useful_life") - F.col("true_rul"))
    rows = write_and_read(scored.join(truth, "unit_id").select(
        "unit_id", "cycle", "true_rul", "failure_probability", "will_fail", "remaining_useful_life", penalty.alias("penalty")
    ), f"{base}/units")
    write_and_read(benchmark_summary(rows), f"{base}/summary")
    return rows


def benchmark_summary(rows: DataFrame) -> DataFrame:
    """One row: ``n``, ``rmse``, ``mae`` and ``nasa_score`` (the summed penalty)."""
    d = F.col("remaining_useful_life") - F.col("true_rul")
    return rows.agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(d * d)).alias("rmse"), F.avg(F.abs(d)).alias("mae"), F.sum("penalty").alias("nasa_score")
    )


def load_production(paths: list[str]) -> tuple[Model, str]:
    """Load from the first path that holds a model (registry, then mirror); raise when none does."""
    errors = []
    for path in paths:
        try:
            return mdl.load_model(path), path
        except Exception as exc:  # try the next location
            errors.append(f"{path}: {type(exc).__name__}")
    raise FileNotFoundError("no model at any location: " + "; ".join(errors))


def mirror_registered_model(registry: str, mirror: str, model_name: str, version: int) -> None:
    """Copy a registered model to the mirror, as its Production model; an error if the registry doesn't hold it."""
    mdl.load_model(f"{registry}/{model_name}/{version}").save(f"{mirror}/{model_name}/production")


def train_and_register_model(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig(),
                             ledger_path: str | None = None) -> DataFrame:
    """End to end: validate (warn), clean, features and labels, split by unit, fit, evaluate, save, register as Staging."""
    from wearline.operators import ledger as lg
    from wearline.operators.quality import enforce_quality
    from wearline.plans import ledger as lp

    raw = tel.engine_cycles(spark, data_dir)
    base = run_dir(spark, "training")
    enforce_quality(raw, mode="warn", report_path=f"{base}/quality_report")
    model, rows = trained_on_split(spark, data_dir, "boosted", cfg)
    write_and_read(tel.feature_table_long(rows.drop("side"), cfg.features), f"{base}/feature_table")
    scored = write_and_read(scored_test_side(model, rows), f"{base}/test_scores")
    metrics = ev.evaluate_predictions(scored, [], cfg.threshold).first()
    counts = sides_of_units(spark, data_dir, cfg).groupBy("side").agg(F.count("unit_id").alias("u")).collect()
    units = {r.side: r.u for r in counts}

    path = ledger_path or f"{base}/ledger"
    ledger = lp.open_ledger(spark, path, lp.model_events(spark, data_dir))
    top = ledger.filter(F.col("model_name") == cfg.name).agg(F.max("version")).first()[0]
    version = int(top or 0) + 1
    model.save(f"{path}_models/{cfg.name}/{version}")
    names = ("accuracy", "precision", "recall", "f1", "roc_auc", "rmse", "mae", "r2", "nasa_score")
    values = {n: (float(metrics[n]) if metrics[n] is not None else None) for n in names}
    params = {"backend": "xgboost", "n_estimators": str(cfg.boosted.rounds), "max_depth": str(cfg.boosted.max_depth),
              "learning_rate": str(cfg.boosted.step_size), "seed": str(cfg.boosted.seed)}
    first_id = lp.next_event_id(ledger)
    events = spark.createDataFrame(
        [(first_id, cfg.name, version, "registered", "None", {k: v for k, v in values.items() if v is not None}, params),
         (first_id + 1, cfg.name, version, "stage", "Staging", None, None)],
        "event_id bigint, model_name string, version int, event string, stage string, metrics map<string,double>, params map<string,string>",
    ).withColumn("event_ts", F.current_timestamp())
    lp.append_events(spark, path, events)
    state = lg.ledger_state(spark.read.parquet(path)).filter((F.col("model_name") == cfg.name) & (F.col("version") == version))
    return state.select(
        "model_name", "version", "stage",
        *[F.lit(values[n]).cast("double").alias(n) for n in names],
        F.lit(units.get("train", 0)).cast("long").alias("n_train_units"),
        F.lit(units.get("test", 0)).cast("long").alias("n_test_units"),
    )


def mirror_production_model(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Train, register, promote and mirror a version, then score the fleet with the model of each location.

    Loading takes the registry's model, or the mirror's if that can't be read.
    It is done twice, the second time with a registry out of reach, so every
    unit has two rows that differ only in ``loaded_from``.
    """
    from wearline.plans import ledger as lp

    base = run_dir(spark, "mirror")
    path = f"{base}/ledger"
    version = train_and_register_model(spark, data_dir, cfg, ledger_path=path).first().version
    registry, mirror = f"{path}_models", f"{base}/mirror"
    lp.promote_version(spark, path, cfg.name, version, lambda name, v: mirror_registered_model(registry, mirror, name, v))
    places = {"registry": f"{registry}/{cfg.name}/{version}", "mirror": f"{mirror}/{cfg.name}/production"}
    latest = write_and_read(feat.latest_features(tel.engine_cycles(spark, data_dir), cfg.features), f"{base}/latest")
    scored = []
    for registered in (places["registry"], f"{base}/out_of_reach"):
        model, path = load_production([registered, places["mirror"]])
        source = next(name for name, place in places.items() if place == path)
        scored.append(model.transform(latest).withColumns({"loaded_from": F.lit(source), "version": F.lit(version)}))
    return scored[0].union(scored[1]).select(
        "unit_id", "loaded_from", "version", "cycle", "failure_probability", "will_fail", "remaining_useful_life"
    )


def retrain_on_drift(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig(), checks: DriftConfig = DriftConfig(),
                     gate: PromotionConfig = PromotionConfig()) -> DataFrame:
    """Close the monitoring loop: on drift of the served readings, train a new version and promote it if it holds against Production.

    Without drift nothing is trained.  The ledger, the saved models and their
    mirror lie below one new folder.  Always one row.
    """
    from wearline.operators import ledger as lg
    from wearline.plans import ledger as lp
    from wearline.plans.drift import drift_check

    base = run_dir(spark, "retraining")
    path = f"{base}/ledger"
    ledger = lp.open_ledger(spark, path, lp.model_events(spark, data_dir))
    found = drift_check(spark, data_dir, checks, output=f"{base}/drift").select("dataset_drift", "share").first()
    drifted, share = (bool(found.dataset_drift), found.share) if found else (False, None)
    if drifted:
        train_and_register_model(spark, data_dir, cfg, ledger_path=path)
        ledger = spark.read.parquet(path)
    row = lg.promotion_decision(ledger, gate.metric, gate.tolerance).where(F.col("model_name") == cfg.name).first()
    current, current_value = (row.production_version, row.production_value) if row else (None, None)
    candidate, value, decision = (row.candidate_version, row.candidate_value, row.decision) if drifted else (None, None, "noop")
    if decision == "promote":
        lp.promote_version(spark, path, cfg.name, candidate, lambda name, v: mirror_registered_model(f"{path}_models", f"{base}/mirror", name, v))
    return spark.createDataFrame(
        [(cfg.name, drifted, share, candidate, value, current, current_value, decision, candidate if decision == "promote" else current)],
        "model_name string, dataset_drift boolean, drifted_share double, candidate_version int, candidate_value double,"
        " production_version int, production_value double, decision string, serving_version int",
    )
