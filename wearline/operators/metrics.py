"""Exact model metrics as grouped aggregates.

Every metric is computed per group (e.g. model name and version) in one
aggregation pass, combined map-side before the shuffle; nothing is collected
to the driver.  Conventions: a zero denominator gives 0; ROC AUC is null
with a single class; R² is null when the truth is constant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.expressions import safe_div
from wearline.operators.prefix import running_sums

# Metrics a threshold can be tuned for.
TUNABLE_METRICS = ("f1", "precision", "recall")


def threshold_grid(n: int = 100, low: float = 0.01, high: float = 0.99) -> list[float]:
    """``n`` evenly spaced thresholds from ``low`` to ``high``, the last exactly ``high``."""
    step = (high - low) / (n - 1)
    return [low + k * step for k in range(n - 1)] + [high]


def f1_of(precision: Column, recall: Column) -> Column:
    return safe_div(F.lit(2.0) * precision * recall, precision + recall)


def confusion_counts(df: DataFrame, group_cols: Sequence[str], y: str, predicted: Column) -> DataFrame:
    """n, tp, fp, tn, fn per group; ``predicted`` is a boolean column."""
    pos = F.col(y) == 1
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos & predicted).alias("tp"),
        F.count_if(~pos & predicted).alias("fp"),
        F.count_if(~pos & ~predicted).alias("tn"),
        F.count_if(pos & ~predicted).alias("fn"),
    )


def classification_metrics(
    df: DataFrame, group_cols: Sequence[str], y: str = "y", proba: str = "failure_probability", threshold: float = 0.5
) -> DataFrame:
    """Accuracy, precision, recall and F1 of ``proba >= threshold`` calls, per group."""
    counts = confusion_counts(df, group_cols, y, F.col(proba) >= F.lit(threshold))
    precision = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        *group_cols, "n", "tp", "fp", "tn", "fn",
        safe_div(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1_of(precision, recall).alias("f1"),
    )


def roc_auc(df: DataFrame, group_cols: Sequence[str], y: str = "y", score: str = "failure_probability") -> DataFrame:
    """Exact ROC AUC per group with tied scores counting one half.

    Rows are first reduced to (group, score) with positive and negative
    counts; the running count of positives in score order comes from the
    parallel prefix sum, so a group with many distinct scores is still
    spread over many tasks.  AUC = Σ_v neg_v·(P_above_v + pos_v/2) / (P·N).
    """
    if not group_cols:
        return roc_auc(df.withColumn("_all", F.lit(0)), ["_all"], y, score).drop("_all")
    per_score = df.groupBy(*group_cols, score).agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) != 1).alias("_neg")
    )
    cum = running_sums(per_score, group_cols, score, ["_pos"])
    totals = per_score.groupBy(*group_cols).agg(F.sum("_pos").alias("positives"), F.sum("_neg").alias("negatives"))
    pairs = cum.join(totals, list(group_cols)).groupBy(*group_cols, "positives", "negatives").agg(
        F.sum(F.col("_neg") * (F.col("positives") - F.col("cum__pos") + F.col("_pos") / 2.0)).alias("_wins")
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives")))
    return pairs.select(*group_cols, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("roc_auc"))


def regression_metrics(df: DataFrame, group_cols: Sequence[str], truth: str = "true_rul", pred: str = "remaining_useful_life") -> DataFrame:
    """n, RMSE, MAE and R² per group over rows with a prediction."""
    d = F.col(pred) - F.col(truth)
    rows = df.filter(F.col(pred).isNotNull())
    agg = rows.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(d * d).alias("_mse"),
        F.avg(F.abs(d)).alias("mae"),
        F.sum(d * d).alias("_sse"),
        F.var_pop(truth).alias("_var"),
        F.min(truth).alias("_lo"),
        F.max(truth).alias("_hi"),
    )
    r2 = F.when(F.col("_lo") != F.col("_hi"), F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("n") * F.col("_var")))
    return agg.select(*group_cols, "n", F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def rul_score_expr(d: Column) -> Column:
    """Asymmetric remaining-life penalty of one error d = predicted − true."""
    return F.when(d > 0, F.exp(d / 10.0) - 1.0).otherwise(F.exp(-d / 13.0) - 1.0)


def rul_score(df: DataFrame, group_cols: Sequence[str], truth: str = "true_rul", pred: str = "remaining_useful_life") -> DataFrame:
    """n and the summed asymmetric score per group over rows with a prediction."""
    d = F.col(pred) - F.col(truth)
    return df.filter(F.col(pred).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.sum(rul_score_expr(d)).alias("nasa_score")
    )


def threshold_sweep(
    df: DataFrame,
    group_cols: Sequence[str],
    y: str = "y",
    proba: str = "failure_probability",
    grid: Sequence[float] | None = None,
) -> DataFrame:
    """Precision, recall and F1 at every grid threshold (``proba >= t`` is positive), per group.

    Each row is binned once by the number of grid thresholds at or below its
    probability; a grid of g thresholds leaves at most g + 1 bins per group,
    so the suffix sums run over a tiny table.
    """
    grid = list(grid) if grid is not None else threshold_grid()
    g = len(grid)
    lit_grid = F.array(*[F.lit(float(t)) for t in grid])
    binned = df.withColumn("_bin", F.size(F.filter(lit_grid, lambda t: t <= F.col(proba))))
    counts = binned.groupBy(*group_cols, "_bin").agg(
        F.count_if(F.col(y) == 1).alias("_pos"), F.count_if(F.col(y) != 1).alias("_neg")
    )
    groups = counts.select(*group_cols).distinct()
    dense = groups.select(*group_cols, F.explode(F.sequence(F.lit(0), F.lit(g))).alias("_bin")).join(
        counts, [*group_cols, "_bin"], "left"
    ).fillna(0, subset=["_pos", "_neg"])
    w = Window.partitionBy(*group_cols).orderBy(F.col("_bin").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_cols)
    suffix = dense.select(
        *group_cols, "_bin",
        F.sum("_pos").over(w).alias("tp"),
        F.sum("_neg").over(w).alias("fp"),
        F.sum("_pos").over(whole).alias("_P"),
    ).filter(F.col("_bin") >= 1)
    k = (F.col("_bin") - 1).cast("int")
    precision = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = safe_div(F.col("tp"), F.col("_P"))
    return suffix.select(
        *group_cols,
        k.alias("k"),
        F.element_at(lit_grid, F.col("_bin").cast("int")).alias("threshold"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1_of(precision, recall).alias("f1"),
    )


def best_threshold(sweep: DataFrame, group_cols: Sequence[str], metric: str = "f1") -> DataFrame:
    """Per group, the lowest threshold reaching the maximum of ``metric`` (first maximum wins)."""
    if metric not in TUNABLE_METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {', '.join(TUNABLE_METRICS)}")
    w = Window.partitionBy(*group_cols).orderBy(F.col(metric).desc(), F.col("threshold").asc())
    return sweep.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(
        *group_cols, F.lit(metric).alias("metric"), "threshold", F.col(metric).alias("score")
    )


def confusion_matrix(df: DataFrame, group_cols: Sequence[str], y: str = "y", proba: str = "failure_probability", threshold: float = 0.5) -> DataFrame:
    """All four (actual, predicted) cells per group, empty cells included."""
    counts = confusion_counts(df, group_cols, y, F.col(proba) >= F.lit(threshold))
    cells = F.array(
        *[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
          for a, p, c in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    )
    return counts.select(*group_cols, F.inline(cells))


def classification_report(df: DataFrame, group_cols: Sequence[str], y: str = "y", proba: str = "failure_probability", threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages, per group."""
    c = confusion_counts(df, group_cols, y, F.col(proba) >= F.lit(threshold))
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    f1_1, f1_0 = f1_of(p1, r1), f1_of(p0, r0)
    s1, s0 = (tp + fn), (tn + fp)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.cast("long").alias("support"))

    def weighted(a, b):
        return safe_div(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("macro avg", (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f1_0 + f1_1) / 2.0, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n),
    )
    return c.select(*group_cols, F.inline(rows))
