"""Alert jobs over the prediction log: threshold rules, card payloads and delivery."""

from __future__ import annotations

import json
import time
import urllib.request
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.config import AlertConfig
from wearline.functions.expressions import check_severity
from wearline.operators import alerts as al
from wearline.plans import drift as dp
from wearline.plans.monitoring import log_lines
from wearline.session import run_dir
from wearline.sources.sinks import write_and_read


def threshold_alert_rows(lines: DataFrame, cfg: AlertConfig = AlertConfig()) -> DataFrame:
    """One alert per log line and rule met: high failure probability, low remaining life."""
    check_severity(cfg.severity)
    rules = F.array(
        F.struct(
            F.lit("failure_probability").alias("rule"),
            F.col("failure_probability").alias("value"),
            (F.col("failure_probability") >= cfg.failure_probability).alias("_hit"),
            F.lit("High failure probability").alias("title"),
            F.format_string("Unit %d at cycle %d: failure probability %.2f >= %.2f",
                            "unit_id", "cycle", "failure_probability", F.lit(cfg.failure_probability)).alias("message"),
        ),
        F.struct(
            F.lit("low_rul").alias("rule"),
            F.col("remaining_useful_life").alias("value"),
            (F.col("remaining_useful_life") < cfg.rul_below).alias("_hit"),
            F.lit("Low remaining useful life").alias("title"),
            F.format_string("Unit %d at cycle %d: remaining useful life %.1f < %.1f cycles",
                            "unit_id", "cycle", "remaining_useful_life", F.lit(cfg.rul_below)).alias("message"),
        ),
    )
    hits = lines.select("unit_id", "cycle", "logged_ts", F.inline(rules)).filter(F.coalesce(F.col("_hit"), F.lit(False)))
    return hits.select(
        "unit_id", "cycle", "logged_ts", "rule", "value",
        F.lit(cfg.severity).alias("severity"), F.lit("prediction_monitor").alias("source"), "title", "message",
    )


def threshold_alerts(spark: SparkSession, data_dir: str, cfg: AlertConfig = AlertConfig()) -> DataFrame:
    """Alert rows for logged predictions with high failure probability or low remaining life."""
    return threshold_alert_rows(log_lines(spark, data_dir), cfg)


def as_alert_records(rule_alerts: DataFrame) -> DataFrame:
    """Rule alerts in the common alert shape (title, message, severity, source, details, timestamp)."""
    details = F.create_map(
        F.lit("unit_id"), F.col("unit_id").cast("string"),
        F.lit("cycle"), F.col("cycle").cast("string"),
        F.lit("rule"), F.col("rule"),
        F.lit("value"), F.format_string("%.4f", "value"),
    )
    return rule_alerts.select(
        "title", "message", "severity", "source", details.alias("details"), F.col("logged_ts").alias("timestamp")
    )


def collected_alerts(spark: SparkSession, data_dir: str, rule_severity: str = "critical", output: str | None = None) -> DataFrame:
    """Threshold alerts at ``rule_severity`` and the drift check's alert, in the common shape."""
    rules = as_alert_records(threshold_alerts(spark, data_dir, AlertConfig(severity=rule_severity)))
    base = output or run_dir(spark, "alerts")
    dp.drift_check(spark, data_dir, output=f"{base}/drift")
    try:
        drift = spark.read.parquet(f"{base}/drift/alerts")
    except Exception:  # the check was skipped and wrote no alert table
        return rules
    return rules.unionByName(drift.select(*al.ALERT_COLUMNS))


def alert_payloads(spark: SparkSession, data_dir: str, min_severity: str = "warning", rule_severity: str = "critical") -> DataFrame:
    """Gate collected alerts by the channel minimum and render the card payload of each."""
    return al.alert_payloads(collected_alerts(spark, data_dir, rule_severity), min_severity)


def webhook_sender(url: str, timeout: float = 5.0, retries: int = 2, backoff: float = 0.5,
                   post: Callable[[str, bytes, float], int] | None = None) -> Callable[[Iterable], list[bool]]:
    """A sender that posts each payload with a timeout and retries, and tells which ones arrived.

    It runs in the tasks, never by collecting alerts to the driver.  ``post`` may be replaced (for
    example by a recorder in tests); it returns the HTTP status.
    """

    def default_post(target: str, body: bytes, wait: float) -> int:
        req = urllib.request.Request(target, data=body, headers={"Content-Type": "application/json"}, method="POST")
        with urllib.request.urlopen(req, timeout=wait) as resp:
            return resp.status

    send = post or default_post

    def arrives(body: bytes) -> bool:
        for attempt in range(retries + 1):
            try:
                if 200 <= send(url, body, timeout) < 300:
                    return True
            except OSError:
                pass
            if attempt < retries:
                time.sleep(backoff * (2**attempt))
        return False

    return lambda rows: [arrives(row["payload"].encode("utf-8")) for row in rows]


def deliver(payloads: DataFrame, channel: str = "table", target: str | None = None,
            sender: Callable[[Iterable], list[bool]] | None = None) -> DataFrame:
    """Route rendered alerts: ``console`` prints, ``table`` appends to ``target``, ``webhook`` posts per partition.

    A webhook's result has one more column, ``delivered``: false where every
    attempt failed.  A task that Spark repeats posts its alerts again.
    """
    if channel == "console":
        payloads.select("header", "payload").show(truncate=False)
    elif channel == "table":
        if not target:
            raise ValueError("a table channel needs a target folder")
        payloads.write.mode("append").parquet(target)
    elif channel == "webhook":
        if sender is None:
            if not target:
                raise ValueError("a webhook channel needs a URL or a sender")
            sender = webhook_sender(target)

        def post(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
            for batch in batches:
                sent = pa.array(sender(batch.select(["payload"]).to_pylist()), pa.bool_())
                yield pa.RecordBatch.from_arrays([*batch.columns, sent], [*batch.schema.names, "delivered"])

        # The outcome is written at once, so that reading it does not post again.
        outcome = run_dir(payloads.sparkSession, "alert_outcomes")
        schema = T.StructType([*payloads.schema.fields, T.StructField("delivered", T.BooleanType())])
        payloads.mapInArrow(post, schema).write.parquet(outcome)
        return payloads.sparkSession.read.parquet(outcome)
    else:
        raise ValueError(f"unknown alert channel {channel!r}")
    return payloads


def attempt_delivery(alerts: DataFrame, send: Callable[[dict, int], bool], attempts: int = 2, undelivered: str | None = None) -> DataFrame:
    """Send every alert until it is accepted, ``attempts`` times at most, and tell how it went.

    ``send(alert, attempt)`` runs in the tasks and says whether the channel
    accepted the alert; an ``OSError`` counts as a refusal.  The result has the
    columns of ``alerts``, ``attempts`` and ``delivered``.  Refused alerts are
    appended to the table ``undelivered``, with their own columns, so they can
    be read and sent again.  Outcomes are written at once: reading them
    sends nothing.
    """

    def accepted(alert: dict, attempt: int) -> bool:
        try:
            return bool(send(alert, attempt))
        except OSError:
            return False

    def run(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            taken = [next((n for n in range(1, attempts + 1) if accepted(alert, n)), None) for alert in batch.to_pylist()]
            made, arrived = pa.array([n or attempts for n in taken], pa.int32()), pa.array([n is not None for n in taken])
            yield pa.RecordBatch.from_arrays([*batch.columns, made, arrived], [*batch.schema.names, "attempts", "delivered"])

    outcome = T.StructType([*alerts.schema.fields, T.StructField("attempts", T.IntegerType()), T.StructField("delivered", T.BooleanType())])
    result = write_and_read(alerts.mapInArrow(run, outcome), run_dir(alerts.sparkSession, "alert_attempts"))
    if undelivered:
        result.where("not delivered").drop("attempts", "delivered").write.mode("append").parquet(undelivered)
    return result


def deliver_threshold_alerts(spark: SparkSession, data_dir: str, send: Callable[[dict, int], bool], cfg: AlertConfig = AlertConfig(),
                             undelivered: str | None = None) -> DataFrame:
    """Send the alerts on logged predictions through ``send`` and report on each of them."""
    alerts = al.gate_alerts(threshold_alerts(spark, data_dir, cfg), cfg.min_severity)
    sent = attempt_delivery(alerts, send, undelivered=undelivered or run_dir(spark, "undelivered_alerts"))
    return sent.select("unit_id", "cycle", "logged_ts", "rule", "attempts", "delivered")


def deliver_alerts(spark: SparkSession, data_dir: str, channel: str = "table", min_severity: str = "warning") -> DataFrame:
    """Gate, render and deliver the collected alerts; returns the delivered rows.

    The default channel appends to an alert table below the shared folder.
    """
    payloads = alert_payloads(spark, data_dir, min_severity=min_severity)
    target = f"{run_dir(spark, 'delivered_alerts')}" if channel == "table" else None
    delivered = deliver(payloads, channel, target)
    return spark.read.parquet(target) if channel == "table" else delivered


def threshold_alerts_sql(probability: float = 0.8, rul_below: float = 15.0, severity: str = "warning") -> str:
    return (
        "WITH lines AS (SELECT DISTINCT * FROM prediction_log), ll AS (SELECT *, try_cast(logged_at AS TIMESTAMPTZ) AS logged_ts FROM lines)"
        f" SELECT unit_id, cycle, logged_ts, 'failure_probability' AS rule, failure_probability AS value, '{severity}' AS severity,"
        f" 'prediction_monitor' AS source FROM ll WHERE failure_probability >= {probability}"
        f" UNION ALL SELECT unit_id, cycle, logged_ts, 'low_rul', remaining_useful_life, '{severity}', 'prediction_monitor'"
        f" FROM ll WHERE remaining_useful_life < {rul_below}"
    )


# Reference SQL (DuckDB dialect): the threshold alert rows (wording columns aside).
THRESHOLD_ALERTS_SQL = threshold_alerts_sql()
