"""Alert rows, severity gates, channel payloads and delivery.

An alert row has ``title``, ``message``, ``severity`` (info < warning <
critical), ``source``, ``details`` (map of text) and ``timestamp`` (UTC).
Rules produce alert rows as DataFrames; a channel keeps the rows at or
above its minimum severity and renders each into a card payload.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.expressions import check_severity, iso_utc_text, severity_rank

ALERT_COLUMNS = ("title", "message", "severity", "source", "details", "timestamp")

# Background style of the card's headline per severity.
SEVERITY_STYLES = {"info": "accent", "warning": "warning", "critical": "attention"}


def gate_alerts(alerts: DataFrame, min_severity: str = "info") -> DataFrame:
    """Alerts ranked at or above the channel minimum."""
    check_severity(min_severity)
    return alerts.filter(severity_rank("severity") >= severity_rank(F.lit(min_severity)))


def card_facts(details: Column, source: Column, timestamp: Column) -> Column:
    """The alert's details as (title, value) pairs, then Source and Time (UTC)."""
    entries = F.transform(
        F.array_sort(F.map_entries(F.coalesce(details, F.create_map().cast("map<string,string>")))),
        lambda e: F.struct(e["key"].alias("title"), e["value"].alias("value")),
    )
    tail = F.array(
        F.struct(F.lit("Source").alias("title"), source.alias("value")),
        F.struct(F.lit("Time (UTC)").alias("title"), iso_utc_text(timestamp).alias("value")),
    )
    return F.concat(entries, tail)


# The card: a headline on a coloured ground, then the message and the facts. Null fields are left out of the JSON.
CARD_ELEMENT = (
    "type string, text string, wrap boolean, style string, items array<struct<type string, text string, wrap boolean>>, "
    "facts array<struct<title string, value string>>"
)


def _element(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def alert_payloads(alerts: DataFrame, min_severity: str = "info") -> DataFrame:
    """Gate alerts and render each into a card: header, facts and the JSON payload."""
    kept = gate_alerts(alerts, min_severity)
    header = F.concat(F.lit("["), F.upper("severity"), F.lit("] "), F.col("title"))
    facts = card_facts(F.col("details"), F.col("source"), F.col("timestamp"))
    styles = F.create_map(*(F.lit(x) for pair in SEVERITY_STYLES.items() for x in pair))
    text = lambda column: _element(type=F.lit("TextBlock"), text=column, wrap=F.lit(True))
    headline = _element(type=F.lit("Container"), style=styles[F.col("severity")], items=F.array(text(header)))
    parts = [headline, text(F.col("message")), _element(type=F.lit("FactSet"), facts=facts)]
    body = F.array(*(F.from_json(F.to_json(part), CARD_ELEMENT) for part in parts))
    content = _element(type=F.lit("AdaptiveCard"), version=F.lit("1.4"), body=body)
    attachment = _element(contentType=F.lit("application/vnd.microsoft.card.adaptive"), content=content)
    card = _element(type=F.lit("message"), attachments=F.array(attachment))
    return kept.select(
        "severity", "source", "title", header.alias("header"), facts.alias("facts"), F.to_json(card).alias("payload")
    )


def write_alerts(alerts: DataFrame, sink: str | Callable[[DataFrame], None], min_severity: str = "info") -> DataFrame:
    """Deliver gated alerts to a sink and return what was delivered.

    ``sink`` is ``"console"`` (rows printed by Spark), a folder path (an
    append-only alert table) or a callable receiving the gated DataFrame,
    e.g. a webhook poster used from ``foreachBatch``.
    """
    kept = gate_alerts(alerts, min_severity)
    if sink == "console":
        kept.show(truncate=False)
    elif callable(sink):
        sink(kept)
    else:
        kept.write.mode("append").parquet(sink)
    return kept
