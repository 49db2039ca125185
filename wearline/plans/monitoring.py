"""Serving-side monitoring over the append-only prediction log.

Log lines are the distinct rows of ``prediction_log``; ``logged_at`` is
ISO-8601 text with an offset and is parsed to a UTC instant ``logged_ts``.
The jobs here are the counters, histograms, quantiles and time-window rates
a serving dashboard shows, computed exactly from logged rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.config import SENSOR_COLUMNS, SETTING_COLUMNS, AlertConfig, LabelConfig
from wearline.functions.expressions import LATENCY_EDGES, le_label, parse_iso_utc, utc_day
from wearline.session import path_exists
from wearline.sources.tables import read_table

LOG_TABLE = "prediction_log"
LOG_COLUMNS = (
    "unit_id", "cycle", "failure_probability", "will_fail", "remaining_useful_life",
    "model_backend", "latency_seconds", "latest_reading",
)
LOG_SCHEMA = (
    "logged_at string, unit_id bigint, cycle int, failure_probability double, will_fail boolean, remaining_useful_life double,"
    " model_backend string, latency_seconds double, latest_reading map<string,double>"
)
PROBABILITY_EDGES = tuple(round(0.1 * i, 1) for i in range(11))
STANDARD_READING_KEYS = SETTING_COLUMNS + SENSOR_COLUMNS


def distinct_lines(df: DataFrame, map_cols: Sequence[str] = ("latest_reading",)) -> DataFrame:
    """Distinct rows of a table that may hold map columns.

    Maps cannot be compared directly, so each map is keyed by its sorted
    entries for the deduplication; the map itself is kept unchanged.
    """
    maps = [c for c in map_cols if c in df.columns]
    if not maps:
        return df.distinct()
    keyed = df.withColumns({f"_mk_{c}": F.array_sort(F.map_entries(c)) for c in maps})
    keys = [c for c in df.columns if c not in maps] + [f"_mk_{c}" for c in maps]
    return keyed.dropDuplicates(keys).drop(*[f"_mk_{c}" for c in maps])


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct log lines with ``logged_ts`` parsed from ``logged_at``."""
    raw = read_table(spark, data_dir, LOG_TABLE)
    return distinct_lines(raw).withColumn("logged_ts", parse_iso_utc("logged_at"))


def parse_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed log lines: parsed UTC time, readings kept as a map, repeated lines dropped."""
    return log_lines(spark, data_dir).select("logged_ts", *LOG_COLUMNS)


def read_prediction_log(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a JSON-lines prediction log, typed, with ``logged_ts``; every line counts.

    A log without files has no lines.  A line that is no record is an error.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA).withColumn("logged_ts", parse_iso_utc("logged_at"))
    lines = spark.read.schema(LOG_SCHEMA).option("mode", "FAILFAST").option("recursiveFileLookup", True).json(path)
    return lines.withColumn("logged_ts", parse_iso_utc("logged_at"))


def last_predictions(lines: DataFrame, n: int | None = 100) -> DataFrame:
    """The last ``n`` lines of a log (all when ``n`` is None), returned oldest first, without their readings.

    Ranking is by logged time descending, then unit and cycle ascending; a
    top-n over that order runs as a bounded per-partition heap.
    """
    lines = lines.select("logged_ts", *(c for c in LOG_COLUMNS if c != "latest_reading"))
    if n is not None:
        lines = lines.orderBy(F.col("logged_ts").desc_nulls_last(), "unit_id", "cycle").limit(n)
    return lines.orderBy(F.col("logged_ts").asc_nulls_first(), F.col("unit_id").desc(), F.col("cycle").desc())


def recent_predictions(spark: SparkSession, data_dir: str, n: int | None = 100) -> DataFrame:
    """The last ``n`` distinct predictions of the log table, oldest first."""
    return last_predictions(log_lines(spark, data_dir), n)


def warning_lead_times(spark: SparkSession, data_dir: str, alerts: AlertConfig = AlertConfig(), labels: LabelConfig = LabelConfig()) -> DataFrame:
    """How early the logged predictions warned of each unit's end, and how often they warned too early.

    A unit's highest recorded cycle counts as its end.  A warning is a line
    that meets a trigger of the threshold alerts; within the failure horizon
    it gives lead time, before it is a false alarm.  Units without lines stay.
    """
    readings = read_table(spark, data_dir, "engine_cycles").where("unit_id >= 0 and cycle >= 1")
    units = readings.groupBy("unit_id").agg(F.max("cycle").alias("last_cycle"))
    likely = (F.col("failure_probability") >= alerts.failure_probability) & ~F.isnan("failure_probability")
    warning = F.coalesce(likely, F.lit(False)) | F.coalesce(F.col("remaining_useful_life") < alerts.rul_below, F.lit(False))
    lines = distinct_lines(read_table(spark, data_dir, LOG_TABLE)).join(units, "unit_id").where("cycle between 1 and last_cycle")
    rated = lines.select("unit_id", (F.col("last_cycle") - F.col("cycle")).alias("left"), warning.alias("warning"))
    late = F.col("left") <= labels.failure_horizon
    counts = rated.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("n_scored"), F.count_if(late).alias("n_scored_late"), F.count_if(F.col("warning") & ~late).alias("false_alarms"),
        F.max(F.when(F.col("warning") & late, F.col("left"))).cast("int").alias("lead_cycles"),
    )
    return units.join(counts, "unit_id", "left").fillna(0, ["n_scored", "n_scored_late", "false_alarms"])


def reading_keys(df: DataFrame, column: str = "latest_reading") -> list[str]:
    """Distinct map keys of a column, standard reading keys first, then the rest sorted.

    The key set is schema-sized (a few dozen names), so reading it at plan
    time is cheap; the aggregation itself runs distributed.
    """
    found = {r[0] for r in df.select(F.explode(F.map_keys(column))).distinct().collect()}
    standard = [k for k in STANDARD_READING_KEYS if k in found]
    return standard + sorted(found - set(standard))


def map_to_columns(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """One double column per map key (exact key match), null where absent."""
    return df.select(*[c for c in df.columns if c != column], *[F.col(column)[k].alias(k) for k in keys])


def reading_map_to_columns(spark: SparkSession, data_dir: str, keys: Sequence[str] | None = None) -> DataFrame:
    """Log lines with the latest-reading map turned into one column per key."""
    lines = distinct_lines(read_table(spark, data_dir, LOG_TABLE))
    keys = list(keys) if keys is not None else reading_keys(lines)
    return map_to_columns(lines.select("logged_at", "unit_id", "cycle", "latest_reading"), "latest_reading", keys)


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served predictions by backend and predicted outcome."""
    return log_lines(spark, data_dir).groupBy("model_backend", "will_fail").agg(F.count(F.lit(1)).alias("n"))


def cumulative_histogram(df: DataFrame, value: str, edges: Sequence[float], labels: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """Cumulative counts ``n = rows with value <= le`` for every edge plus '+Inf' (non-null rows).

    One aggregation pass computes every bucket; the result is unpivoted to
    one row per (group, le).
    """
    counts = [F.count_if(F.col(value) <= F.lit(float(e))).alias(f"_le{i}") for i, e in enumerate(edges)]
    counts.append(F.count(value).alias(f"_le{len(edges)}"))
    agg = df.groupBy(*group_cols).agg(*counts, F.sum(value).alias("sum_seconds"), F.count(F.lit(1)).alias("count"))
    cells = F.array(*[
        F.struct(F.lit(lbl).alias("le"), F.col(f"_le{i}").alias("n")) for i, lbl in enumerate(list(labels) + ["+Inf"])
    ])
    return agg.select(*group_cols, F.inline(cells), "sum_seconds", "count")


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative histogram of failure probabilities on edges 0.0 … 1.0 and +Inf."""
    labels = [f"{e:.1f}" for e in PROBABILITY_EDGES]
    return cumulative_histogram(log_lines(spark, data_dir), "failure_probability", PROBABILITY_EDGES, labels).select("le", "n")


def latency_histogram(spark: SparkSession, data_dir: str, edges: Sequence[float] = LATENCY_EDGES) -> DataFrame:
    """Cumulative serving-latency histogram per backend, with total seconds and line count."""
    return cumulative_histogram(
        log_lines(spark, data_dir), "latency_seconds", edges, [le_label(e) for e in edges], ["model_backend"]
    )


def histogram_quantile(q: float, edges: Sequence[float], cum: F.Column, count: F.Column) -> F.Column:
    """Quantile ``q`` interpolated linearly inside the cumulative buckets.

    ``cum`` is the array of cumulative counts for ``edges`` followed by +Inf.
    The first bucket reaching rank ``q·count`` is interpolated from its lower
    edge (0 for the first bucket); the +Inf bucket gives the largest finite edge.
    """
    uppers = F.array(*[F.lit(float(e)) for e in edges])
    rank = F.lit(q) * count
    idx = F.array_position(F.transform(cum, lambda c: c >= rank), True).cast("int")
    below = F.when(idx > 1, F.element_at(cum, idx - 1)).otherwise(F.lit(0))
    lower = F.when(idx > 1, F.element_at(uppers, idx - 1)).otherwise(F.lit(0.0))
    inside = F.element_at(cum, idx) - below
    upper = F.element_at(uppers, idx)
    interp = lower + F.try_divide((upper - lower) * (rank - below), inside)
    return F.when(idx == len(edges) + 1, F.lit(float(edges[-1]))).when(idx > 0, interp)


def quantiles_from_histogram(df: DataFrame, value: str, group_cols: Sequence[str], edges: Sequence[float] = LATENCY_EDGES,
                             qs: Sequence[tuple[str, float]] = (("p50", 0.5), ("p95", 0.95))) -> DataFrame:
    counts = [F.count_if(F.col(value) <= F.lit(float(e))) for e in edges] + [F.count(value)]
    agg = df.groupBy(*group_cols).agg(F.array(*counts).alias("_cum"), F.count(value).alias("_count"))
    return agg.select(*group_cols, *[histogram_quantile(q, edges, F.col("_cum"), F.col("_count")).alias(name) for name, q in qs])


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th-percentile latency per backend, interpolated from the latency histogram."""
    return quantiles_from_histogram(log_lines(spark, data_dir), "latency_seconds", ["model_backend"])


def failure_share_windows(spark: SparkSession, data_dir: str, width: str = "15 minutes") -> DataFrame:
    """Share of failure calls per tumbling window of logged time (aligned to the hour)."""
    lines = log_lines(spark, data_dir).filter(F.col("logged_ts").isNotNull())
    agg = lines.groupBy(F.window("logged_ts", width).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("will_fail")).alias("n_fail")
    )
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "n_fail",
        (F.col("n_fail") / F.col("n")).alias("failure_share"),
    )


def prediction_rate_windows(spark: SparkSession, data_dir: str, width_seconds: int = 300, slide_seconds: int = 60) -> DataFrame:
    """Predictions per second by backend over sliding windows (5 minutes, every minute)."""
    lines = log_lines(spark, data_dir).filter(F.col("logged_ts").isNotNull())
    w = F.window("logged_ts", f"{width_seconds} seconds", f"{slide_seconds} seconds").alias("w")
    agg = lines.groupBy(w, "model_backend").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "model_backend", "n",
        (F.col("n") / float(width_seconds)).alias("per_second"),
    )


def cumulative_prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and running totals of served predictions and predicted failures.

    Lines are reduced to one row per UTC day first; the running total then
    runs over that calendar-sized table.
    """
    lines = log_lines(spark, data_dir).filter(F.col("logged_ts").isNotNull())
    daily = lines.groupBy(utc_day("logged_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("will_fail")).alias("n_fail")
    )
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", "n", "n_fail", F.sum("n").over(upto).alias("total"), F.sum("n_fail").over(upto).alias("total_fail"))


def approx_distinct_units(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct units per UTC day in training telemetry and in the prediction log (HyperLogLog++)."""
    cycles = read_table(spark, data_dir, "engine_cycles").filter(F.col("unit_id") >= 0).select(
        F.lit("engine_cycles").alias("source"), utc_day("recorded_at").alias("day"), "unit_id"
    )
    logged = read_table(spark, data_dir, LOG_TABLE).select(
        F.lit("prediction_log").alias("source"), utc_day(parse_iso_utc("logged_at")).alias("day"), "unit_id"
    ).filter(F.col("day").isNotNull())
    return cycles.unionByName(logged).groupBy("source", "day").agg(
        F.approx_count_distinct("unit_id", rsd).alias("units")
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p95 latency per backend from raw values (Greenwald–Khanna sketch)."""
    agg = log_lines(spark, data_dir).groupBy("model_backend").agg(
        F.percentile_approx("latency_seconds", [0.5, 0.95], accuracy).alias("_q")
    )
    return agg.select("model_backend", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered under their names.

LOG_LINES_CTE = "lines AS (SELECT DISTINCT * FROM prediction_log), ll AS (SELECT *, try_cast(logged_at AS TIMESTAMPTZ) AS logged_ts FROM lines)"

PARSE_PREDICTION_LOG_SQL = (
    f"WITH {LOG_LINES_CTE} SELECT logged_ts, unit_id, cycle, failure_probability, will_fail, remaining_useful_life,"
    " model_backend, latency_seconds, latest_reading FROM ll"
)

RECENT_PREDICTIONS_SQL = (
    f"WITH {LOG_LINES_CTE} SELECT logged_ts, unit_id, cycle, failure_probability, will_fail, remaining_useful_life,"
    " model_backend, latency_seconds FROM ll ORDER BY logged_ts DESC NULLS LAST, unit_id, cycle LIMIT 100"
)

READING_MAP_TO_COLUMNS_SQL = (
    "SELECT logged_at, unit_id, cycle, "
    + ", ".join(f"latest_reading['{k}'] AS {k}" for k in STANDARD_READING_KEYS)
    + " FROM (SELECT DISTINCT * FROM prediction_log)"
)

PREDICTION_COUNTS_SQL = f"WITH {LOG_LINES_CTE} SELECT model_backend, will_fail, count(*) AS n FROM ll GROUP BY ALL"

PROBABILITY_HISTOGRAM_SQL = (
    f"WITH {LOG_LINES_CTE}, e AS (SELECT * FROM (VALUES "
    + ", ".join(f"('{v:.1f}', {v})" for v in PROBABILITY_EDGES)
    + ") t(le, v)) SELECT le, (SELECT count(*) FROM ll WHERE failure_probability <= e.v) AS n FROM e"
    " UNION ALL SELECT '+Inf', count(failure_probability) FROM ll"
)

_LATENCY_EDGES_VALUES = ", ".join(f"({i}, '{le_label(v)}', {v})" for i, v in enumerate(LATENCY_EDGES)) + f", ({len(LATENCY_EDGES)}, '+Inf', 'inf'::DOUBLE)"

LATENCY_HISTOGRAM_SQL = (
    f"WITH {LOG_LINES_CTE}, e AS (SELECT * FROM (VALUES {_LATENCY_EDGES_VALUES}) t(i, le, v)),"
    " b AS (SELECT model_backend, sum(latency_seconds) AS sum_seconds, count(*) AS count FROM ll GROUP BY ALL)"
    " SELECT b.model_backend, e.le, (SELECT count(*) FROM ll WHERE ll.model_backend = b.model_backend"
    " AND ll.latency_seconds <= e.v) AS n, b.sum_seconds, b.count FROM b, e"
)

LATENCY_QUANTILES_SQL = (
    f"WITH {LOG_LINES_CTE}, e AS (SELECT * FROM (VALUES {_LATENCY_EDGES_VALUES}) t(i, le, v)),"
    " b AS (SELECT model_backend, count(*) AS count FROM ll GROUP BY ALL),"
    " h AS (SELECT b.model_backend, b.count, e.i, e.v, (SELECT count(*) FROM ll WHERE ll.model_backend = b.model_backend"
    " AND ll.latency_seconds <= e.v) AS cum FROM b, e),"
    " hp AS (SELECT *, coalesce(lag(cum) OVER (PARTITION BY model_backend ORDER BY i), 0) AS below,"
    " coalesce(lag(v) OVER (PARTITION BY model_backend ORDER BY i), 0) AS lower FROM h),"
    " q AS (SELECT * FROM (VALUES ('p50', 0.5), ('p95', 0.95)) t(name, q)),"
    " pick AS (SELECT hp.model_backend, q.name, CASE WHEN isinf(hp.v) THEN 10.0"
    " ELSE hp.lower + (hp.v - hp.lower) * (q.q * hp.count - hp.below) / (hp.cum - hp.below) END AS val"
    " FROM hp, q WHERE hp.cum >= q.q * hp.count"
    " QUALIFY row_number() OVER (PARTITION BY hp.model_backend, q.name ORDER BY hp.i) = 1)"
    " SELECT model_backend, max(val) FILTER (WHERE name = 'p50') AS p50, max(val) FILTER (WHERE name = 'p95') AS p95"
    " FROM pick GROUP BY model_backend"
)

FAILURE_SHARE_WINDOWS_SQL = (
    f"WITH {LOG_LINES_CTE}, t AS (SELECT time_bucket(INTERVAL '15 minutes', logged_ts::TIMESTAMP) AS ws, will_fail"
    " FROM ll WHERE logged_ts IS NOT NULL)"
    " SELECT ws AS window_start, ws + INTERVAL '15 minutes' AS window_end, count(*) AS n,"
    " count(*) FILTER (WHERE will_fail) AS n_fail, count(*) FILTER (WHERE will_fail) / count(*) AS failure_share"
    " FROM t GROUP BY ws"
)

PREDICTION_RATE_WINDOWS_SQL = (
    f"WITH {LOG_LINES_CTE}, t AS (SELECT date_trunc('minute', logged_ts::TIMESTAMP) - k * INTERVAL '1 minute' AS ws,"
    " model_backend FROM ll, range(5) r(k) WHERE logged_ts IS NOT NULL)"
    " SELECT ws AS window_start, ws + INTERVAL '5 minutes' AS window_end, model_backend, count(*) AS n,"
    " count(*) / 300 AS per_second FROM t GROUP BY ALL"
)

CUMULATIVE_PREDICTION_TOTALS_SQL = (
    f"WITH {LOG_LINES_CTE}, d AS (SELECT logged_ts::DATE AS day, count(*) AS n, count(*) FILTER (WHERE will_fail) AS n_fail"
    " FROM ll WHERE logged_ts IS NOT NULL GROUP BY ALL)"
    " SELECT day, n, n_fail, sum(n) OVER (ORDER BY day) AS total, sum(n_fail) OVER (ORDER BY day) AS total_fail FROM d"
)


def fleet_risk_ranking(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k units most at risk by their latest logged prediction (a top-k report for planners).

    Latest = greatest logged time, then cycle; units rank by failure
    probability (highest first), then remaining life (lowest first), then id.
    One row per unit is kept before the top-k, so the ranking reads a
    fleet-sized table, not the log.
    """
    lines = log_lines(spark, data_dir).filter(F.col("logged_ts").isNotNull())
    latest = lines.groupBy("unit_id").agg(F.max(F.struct(
        "logged_ts", "cycle", "failure_probability", "remaining_useful_life", "model_backend"
    )).alias("r")).select("unit_id", "r.*")
    order = [F.col("failure_probability").desc(), F.col("remaining_useful_life").asc_nulls_last(), F.col("unit_id").asc()]
    top = latest.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "unit_id", "cycle", "logged_ts", "failure_probability", "remaining_useful_life", "model_backend"
    )


FLEET_RISK_RANKING_SQL = (
    f"WITH {LOG_LINES_CTE}, latest AS (SELECT * FROM ll WHERE logged_ts IS NOT NULL"
    " QUALIFY row_number() OVER (PARTITION BY unit_id ORDER BY logged_ts DESC, cycle DESC, failure_probability DESC,"
    " remaining_useful_life DESC, model_backend DESC) = 1)"
    " SELECT row_number() OVER (ORDER BY failure_probability DESC, remaining_useful_life ASC NULLS LAST, unit_id) AS rank,"
    " unit_id, cycle, logged_ts, failure_probability, remaining_useful_life, model_backend FROM latest"
    " ORDER BY rank LIMIT 20"
)

WARNING_LEAD_TIMES_SQL = (
    "WITH u AS (SELECT unit_id, max(cycle) AS last_cycle FROM engine_cycles WHERE unit_id >= 0 AND cycle >= 1 GROUP BY unit_id),"
    " r AS (SELECT unit_id, last_cycle - cycle AS togo, coalesce(failure_probability >= 0.8 AND NOT isnan(failure_probability), false)"
    " OR coalesce(remaining_useful_life < 15, false) AS w FROM (SELECT DISTINCT * FROM prediction_log) JOIN u USING (unit_id) WHERE cycle BETWEEN 1 AND last_cycle)"
    " SELECT unit_id, last_cycle, count(togo) AS n_scored, count(*) FILTER (togo <= 30) AS n_scored_late, count(*) FILTER (w AND togo > 30) AS false_alarms,"
    " max(togo) FILTER (w AND togo <= 30)::INT AS lead_cycles FROM u LEFT JOIN r USING (unit_id) GROUP BY ALL"
)
