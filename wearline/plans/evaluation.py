"""Held-out evaluation jobs: truth from truncated trajectories, metrics per model version.

Evaluation rows are the distinct model outputs in ``holdout_scores`` whose
unit has an official remaining life in ``holdout_rul`` and whose
(unit, cycle) occurs in ``holdout_cycles``.  Truth for a row:
``true_rul = min(rul + unit's last holdout cycle − cycle, 130)`` and
``y = true_rul <= 30``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.config import CYCLE, SENSOR_COLUMNS, SETTING_COLUMNS, UNIT, FeatureConfig, LabelConfig
from wearline.functions.expressions import utc_day
from wearline.operators import metrics as m
from wearline.operators.labels import attach_official_rul
from wearline.plans.telemetry import _feature_table_sql, clean_cte, feature_table_long
from wearline.operators import features as feat
from wearline.operators import ordering as o
from wearline.operators.labels import rul_columns
from wearline.operators.own_model import Model, OneFeatureModel, score_with
from wearline.plans.monitoring import log_lines
from wearline.session import run_dir
from wearline.sources.sinks import write_and_read
from wearline.sources.tables import read_table

VERSION = ["model_name", "model_version"]


def holdout_truth(spark: SparkSession, data_dir: str, labels: LabelConfig = LabelConfig()) -> DataFrame:
    """Distinct (unit, cycle) of the held-out trajectories with official remaining life.

    Columns: unit_id, cycle, last_cycle, RUL_raw (uncapped), RUL (capped),
    will_fail.  Units without an official value are left out.
    """
    keys = read_table(spark, data_dir, "holdout_cycles").filter(F.col(CYCLE) >= 1).select(UNIT, CYCLE).distinct()
    last = keys.groupBy(UNIT).agg(F.max(CYCLE).alias("last_cycle"))
    return attach_official_rul(keys.join(last, UNIT), read_table(spark, data_dir, "holdout_rul"), labels)


def attach_holdout_rul(spark: SparkSession, data_dir: str, labels: LabelConfig = LabelConfig()) -> DataFrame:
    """Per-row remaining life of held-out trajectories from each unit's official end value."""
    return holdout_truth(spark, data_dir, labels).select(
        UNIT, CYCLE, "last_cycle", F.col("RUL_raw").alias("RUL"), F.col("RUL").alias("RUL_capped"), "will_fail"
    )


def score_with_own_model(spark: SparkSession, data_dir: str, model: Model = OneFeatureModel(), features: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Score every reading of the held-out fleet with any model given as a function (see ``wearline.operators.own_model``)."""
    wide = feat.drop_helpers(feat.add_features(read_table(spark, data_dir, "holdout_cycles"), features))
    return score_with(wide, model, [UNIT, CYCLE])


def realized_prediction_quality(spark: SparkSession, data_dir: str, labels: LabelConfig = LabelConfig()) -> DataFrame:
    """Monthly quality of the logged predictions of every backend, by what happened to each unit later.

    A unit's remaining life at a cycle is the distance to its last recorded
    cycle, capped like the labels.  Lines with an unreadable time and those of
    unknown units or later cycles are left out.
    """
    last = read_table(spark, data_dir, "engine_cycles").groupBy(UNIT).agg(F.max(CYCLE).alias("last_cycle"))
    capped = lambda c: c if labels.rul_cap is None else F.least(c, F.lit(float(labels.rul_cap)))
    true_rul = capped((F.col("last_cycle") - F.col(CYCLE)).cast("double"))
    lines = log_lines(spark, data_dir).where("logged_ts is not null").join(last, UNIT).where(F.col(CYCLE) <= F.col("last_cycle"))
    rows = lines.select(
        "model_backend", F.trunc(utc_day(F.col("logged_ts")), "month").alias("month"), true_rul.alias("true_rul"), F.col("will_fail").cast("double").alias("called"),
        (true_rul <= labels.failure_horizon).cast("int").alias("y"), capped(F.col("remaining_useful_life")).alias("remaining_useful_life"),
    )
    group = ["model_backend", "month"]
    calls = m.classification_metrics(rows, group, proba="called").select(*group, "n", "precision", "recall", "f1")
    errors = m.regression_metrics(rows, group).select(*group, "rmse", "mae")
    return calls.join(errors, group, "left").join(m.rul_score(rows, group).drop("n"), group, "left")


def evaluation_rows(spark: SparkSession, data_dir: str, labels: LabelConfig = LabelConfig()) -> DataFrame:
    """Distinct held-out model outputs joined to their truth (``true_rul``, ``y``)."""
    scores = read_table(spark, data_dir, "holdout_scores").distinct()
    truth = holdout_truth(spark, data_dir, labels).select(UNIT, CYCLE, F.col("RUL").alias("true_rul"), F.col("will_fail").alias("y"))
    return scores.join(truth, [UNIT, CYCLE])


def classification_metrics(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall and F1 per model version at the decision threshold."""
    return m.classification_metrics(evaluation_rows(spark, data_dir), VERSION, threshold=threshold)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the failure probability per model version."""
    return m.roc_auc(evaluation_rows(spark, data_dir), VERSION)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R² of the remaining-life estimates per model version."""
    return m.regression_metrics(evaluation_rows(spark, data_dir), VERSION)


def rul_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed asymmetric remaining-life score per model version."""
    return m.rul_score(evaluation_rows(spark, data_dir), VERSION)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 at 100 thresholds from 0.01 to 0.99 per model version."""
    return m.threshold_sweep(evaluation_rows(spark, data_dir), VERSION)


def best_threshold(spark: SparkSession, data_dir: str, metric: str = "f1") -> DataFrame:
    """Lowest threshold reaching the best ``metric`` per model version."""
    if metric not in m.TUNABLE_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(m.TUNABLE_METRICS)}")
    return m.best_threshold(threshold_sweep(spark, data_dir), VERSION, metric)


def confusion_matrix(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Four confusion cells per model version."""
    return m.confusion_matrix(evaluation_rows(spark, data_dir), VERSION, threshold=threshold)


def classification_report(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support per model version."""
    return m.classification_report(evaluation_rows(spark, data_dir), VERSION, threshold=threshold)


def evaluate_predictions(rows: DataFrame, group_cols, threshold: float = 0.5, y: str = "y", truth: str = "true_rul") -> DataFrame:
    """One row per group with every classification, ranking and regression metric."""
    cls = m.classification_metrics(rows, group_cols, y=y, threshold=threshold).drop("tp", "fp", "tn", "fn")
    auc = m.roc_auc(rows, group_cols, y=y).select(*group_cols, "roc_auc")
    reg = m.regression_metrics(rows, group_cols, truth=truth).select(*group_cols, "rmse", "mae", "r2")
    score = m.rul_score(rows, group_cols, truth=truth).select(*group_cols, "nasa_score")
    keys = list(group_cols)
    if not keys:
        return _one_row(cls, auc, reg, score)
    return cls.join(auc, keys, "left").join(reg, keys, "left").join(score, keys, "left").select(
        *keys, "n", "accuracy", "precision", "recall", "f1", "roc_auc", "rmse", "mae", "r2", "nasa_score"
    )


def _one_row(cls: DataFrame, auc: DataFrame, reg: DataFrame, score: DataFrame) -> DataFrame:
    key = "_one"
    parts = [d.withColumn(key, F.lit(1)) for d in (cls, auc, reg, score)]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, key, "left")
    return out.select("n", "accuracy", "precision", "recall", "f1", "roc_auc", "rmse", "mae", "r2", "nasa_score")


def evaluate_model_versions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """One comparison row per model version with all metrics on the held-out set."""
    return evaluate_predictions(evaluation_rows(spark, data_dir), VERSION, threshold)


def holdout_feature_table(
    spark: SparkSession,
    data_dir: str,
    features: FeatureConfig = FeatureConfig(),
    labels: LabelConfig = LabelConfig(),
    output: str | None = None,
) -> DataFrame:
    """Write and return the feature table of the held-out trajectories with official labels."""
    raw = read_table(spark, data_dir, "holdout_cycles")
    official = read_table(spark, data_dir, "holdout_rul").select(UNIT, F.col("rul").alias("_official"))
    wide = feat.add_features(raw.join(official.select(UNIT), UNIT, "left_semi"), features)
    wide = wide.join(official, UNIT).withColumns(
        rul_columns(F.col(o.UNIT_LAST), F.col(CYCLE), labels, extra=F.col("_official"))
    )
    wide = feat.drop_helpers(wide.drop("_official"))
    path = output or run_dir(spark, "holdout_feature_table")
    return write_and_read(feature_table_long(wide, features), path)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered under their names.

TRUTH_CTE = (
    "hk AS (SELECT DISTINCT unit_id, cycle FROM holdout_cycles WHERE cycle >= 1),"
    " hl AS (SELECT unit_id, max(cycle) AS last_cycle FROM hk GROUP BY unit_id),"
    " truth AS (SELECT hk.unit_id, hk.cycle, hl.last_cycle, (r.rul + hl.last_cycle - hk.cycle)::DOUBLE AS rul_raw,"
    " least(r.rul + hl.last_cycle - hk.cycle, 130)::DOUBLE AS true_rul"
    " FROM hk JOIN hl USING (unit_id) JOIN holdout_rul r USING (unit_id))"
)

EVAL_CTE = (
    TRUTH_CTE
    + ", ev AS (SELECT s.*, t.true_rul, CASE WHEN t.true_rul <= 30 THEN 1 ELSE 0 END AS y,"
    " s.failure_probability >= 0.5 AS pred FROM (SELECT DISTINCT * FROM holdout_scores) s JOIN truth t USING (unit_id, cycle))"
)

ATTACH_HOLDOUT_RUL_SQL = (
    f"WITH {TRUTH_CTE} SELECT unit_id, cycle, last_cycle, rul_raw AS RUL, true_rul AS RUL_capped,"
    " CASE WHEN true_rul <= 30 THEN 1 ELSE 0 END AS will_fail FROM truth"
)

_COUNTS = (
    "count(*) AS n, count(*) FILTER (WHERE y = 1 AND pred) AS tp, count(*) FILTER (WHERE y = 0 AND pred) AS fp,"
    " count(*) FILTER (WHERE y = 0 AND NOT pred) AS tn, count(*) FILTER (WHERE y = 1 AND NOT pred) AS fn"
)

CLASSIFICATION_METRICS_SQL = (
    f"WITH {EVAL_CTE}, c AS (SELECT model_name, model_version, {_COUNTS} FROM ev GROUP BY ALL),"
    " p AS (SELECT *, CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS accuracy,"
    " CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,"
    " CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)"
    " SELECT *, CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p"
)

ROC_AUC_SQL = (
    f"WITH {EVAL_CTE}, pn AS (SELECT a.model_name, a.model_version,"
    " count(*) FILTER (WHERE a.y = 1) AS positives, count(*) FILTER (WHERE a.y = 0) AS negatives FROM ev a GROUP BY ALL),"
    " pairs AS (SELECT p.model_name, p.model_version,"
    " sum(CASE WHEN p.failure_probability > q.failure_probability THEN 1.0"
    " WHEN p.failure_probability = q.failure_probability THEN 0.5 ELSE 0 END) AS wins"
    " FROM ev p JOIN ev q ON p.model_name = q.model_name AND p.model_version = q.model_version AND p.y = 1 AND q.y = 0"
    " GROUP BY ALL)"
    " SELECT pn.model_name, pn.model_version, positives, negatives,"
    " CASE WHEN positives > 0 AND negatives > 0 THEN wins / (positives * negatives) END AS roc_auc"
    " FROM pn LEFT JOIN pairs USING (model_name, model_version)"
)

REGRESSION_METRICS_SQL = (
    f"WITH {EVAL_CTE} SELECT model_name, model_version, count(*) AS n,"
    " sqrt(avg((remaining_useful_life - true_rul) ^ 2)) AS rmse, avg(abs(remaining_useful_life - true_rul)) AS mae,"
    " CASE WHEN min(true_rul) <> max(true_rul) THEN 1 - sum((remaining_useful_life - true_rul) ^ 2)"
    " / (count(*) * var_pop(true_rul)) END AS r2"
    " FROM ev WHERE remaining_useful_life IS NOT NULL GROUP BY ALL"
)

RUL_SCORE_SQL = (
    f"WITH {EVAL_CTE} SELECT model_name, model_version, count(*) AS n,"
    " sum(CASE WHEN remaining_useful_life - true_rul > 0 THEN exp((remaining_useful_life - true_rul) / 10) - 1"
    " ELSE exp(-(remaining_useful_life - true_rul) / 13) - 1 END) AS nasa_score"
    " FROM ev WHERE remaining_useful_life IS NOT NULL GROUP BY ALL"
)

THRESHOLD_SWEEP_SQL = (
    f"WITH {EVAL_CTE}, g AS (SELECT k, CASE WHEN k = 99 THEN 0.99 ELSE 0.01 + k * (0.98 / 99) END AS threshold"
    " FROM range(100) t(k)),"
    " c AS (SELECT model_name, model_version, k, threshold,"
    " count(*) FILTER (WHERE y = 1 AND failure_probability >= threshold) AS tp,"
    " count(*) FILTER (WHERE y = 0 AND failure_probability >= threshold) AS fp,"
    " count(*) FILTER (WHERE y = 1) AS p FROM ev, g GROUP BY ALL),"
    " r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,"
    " CASE WHEN p = 0 THEN 0 ELSE tp / p END AS recall FROM c)"
    " SELECT model_name, model_version, k::INTEGER AS k, threshold, precision, recall,"
    " CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM r"
)

BEST_THRESHOLD_SQL = (
    f"WITH sweep AS ({THRESHOLD_SWEEP_SQL})"
    " SELECT model_name, model_version, 'f1' AS metric, threshold, f1 AS score FROM sweep"
    " QUALIFY row_number() OVER (PARTITION BY model_name, model_version ORDER BY f1 DESC, threshold) = 1"
)

CONFUSION_MATRIX_SQL = (
    f"WITH {EVAL_CTE}, v AS (SELECT DISTINCT model_name, model_version FROM ev),"
    " cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted))"
    " SELECT v.model_name, v.model_version, cells.actual, cells.predicted,"
    " (SELECT count(*) FROM ev WHERE ev.model_name = v.model_name AND ev.model_version = v.model_version"
    " AND ev.y = cells.actual AND ev.pred::INTEGER = cells.predicted) AS n FROM v, cells"
)

CLASSIFICATION_REPORT_SQL = (
    f"WITH {EVAL_CTE}, c AS (SELECT model_name, model_version, {_COUNTS} FROM ev GROUP BY ALL),"
    " k AS (SELECT model_name, model_version, n,"
    " CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0, CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,"
    " CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,"
    " tn + fp AS s0, tp + fn AS s1 FROM c),"
    " f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,"
    " CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM k)"
    " SELECT model_name, model_version, '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM f"
    " UNION ALL SELECT model_name, model_version, '1', p1, r1, f1, s1 FROM f"
    " UNION ALL SELECT model_name, model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM f"
    " UNION ALL SELECT model_name, model_version, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n,"
    " (f0 * s0 + f1 * s1) / n, n FROM f"
)

EVALUATE_MODEL_VERSIONS_SQL = (
    f"WITH c AS ({CLASSIFICATION_METRICS_SQL}), a AS ({ROC_AUC_SQL}), r AS ({REGRESSION_METRICS_SQL}), s AS ({RUL_SCORE_SQL})"
    " SELECT c.model_name, c.model_version, c.n, c.accuracy, c.precision, c.recall, c.f1, a.roc_auc, r.rmse, r.mae, r.r2,"
    " s.nasa_score FROM c LEFT JOIN a USING (model_name, model_version) LEFT JOIN r USING (model_name, model_version)"
    " LEFT JOIN s USING (model_name, model_version)"
)

_HOLDOUT_SOURCE_CTE = clean_cte(
    "holdout_cycles h", "JOIN holdout_rul r USING (unit_id)", ", r.rul AS official"
)

HOLDOUT_FEATURE_TABLE_SQL = _feature_table_sql(
    _HOLDOUT_SOURCE_CTE, "least(official + max(cycle) OVER (PARTITION BY unit_id) - cycle, 130)::DOUBLE"
)

SCORE_WITH_OWN_MODEL_SQL = (
    "WITH rows AS (SELECT DISTINCT ON (unit_id, cycle) unit_id, cycle, CASE WHEN isnan(sensor_4) THEN NULL ELSE sensor_4 END AS s FROM holdout_cycles"
    " WHERE cycle >= 1), m AS (SELECT unit_id, cycle, avg(s) OVER (PARTITION BY unit_id ORDER BY cycle ROWS 19 PRECEDING) AS m FROM rows),"
    " p AS (SELECT unit_id, cycle, 1 / (1 + exp(418.4 - 0.3 * m)) AS p FROM m)"
    " SELECT unit_id, cycle, p AS failure_probability, p >= 0.5 AS will_fail, 130 * (1 - p) AS remaining_useful_life, 'own' AS model_backend FROM p"
)

REALIZED_PREDICTION_QUALITY_SQL = (
    "WITH lines AS (SELECT DISTINCT * FROM prediction_log), last AS (SELECT unit_id, max(cycle) AS last_cycle FROM engine_cycles GROUP BY unit_id),"
    " r AS (SELECT model_backend, date_trunc('month', try_cast(logged_at AS TIMESTAMPTZ))::DATE AS month, will_fail AS p,"
    " least(last_cycle - cycle, 130) AS t, least(remaining_useful_life, 130) - least(last_cycle - cycle, 130) AS d FROM lines JOIN last USING (unit_id)"
    " WHERE cycle <= last_cycle AND try_cast(logged_at AS TIMESTAMPTZ) IS NOT NULL),"
    " c AS (SELECT model_backend, month, count(*) AS n, count(*) FILTER (p AND t <= 30) AS tp, count(*) FILTER (p) AS called,"
    " count(*) FILTER (t <= 30) AS failed, sqrt(avg(d * d)) AS rmse, avg(abs(d)) AS mae,"
    " sum(CASE WHEN d > 0 THEN exp(d / 10) - 1 ELSE exp(-d / 13) - 1 END) AS nasa_score FROM r GROUP BY ALL)"
    " SELECT model_backend, month, n, coalesce(tp / nullif(called, 0), 0) AS precision, coalesce(tp / nullif(failed, 0), 0) AS recall,"
    " coalesce(2 * tp / nullif(called + failed, 0), 0) AS f1, rmse, mae, nasa_score FROM c"
)
