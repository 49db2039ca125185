"""Alert rules, severity gates, card payloads and delivery."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from compare import assert_same_rows
from wearline.operators import alerts as al
from wearline.plans import alerting as ap


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_threshold_alerts_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(ap.threshold_alerts(spark, data_dir), ap.THRESHOLD_ALERTS_SQL, data_dir)


def _alerts(spark):
    ts = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [
        ("Low", "m1", "info", "s", {"a": "1"}, ts),
        ("Mid", "m2", "warning", "s", {"b": "2"}, ts),
        ("High", "m3", "critical", "s", None, ts),
    ]
    return spark.createDataFrame(rows, "title string, message string, severity string, source string, details map<string,string>, timestamp timestamp")


def test_gate_keeps_ranks_at_or_above_minimum(spark):
    alerts = _alerts(spark)
    assert al.gate_alerts(alerts, "info").count() == 3
    assert sorted(r.title for r in al.gate_alerts(alerts, "warning").collect()) == ["High", "Mid"]
    assert [r.title for r in al.gate_alerts(alerts, "critical").collect()] == ["High"]
    with pytest.raises(ValueError):
        al.gate_alerts(alerts, "urgent")


def test_payload_holds_header_message_and_facts(spark):
    rows = {r.title: r for r in al.alert_payloads(_alerts(spark), "warning").collect()}
    mid = rows["Mid"]
    assert mid.header == "[WARNING] Mid"
    assert [(f.title, f.value) for f in mid.facts] == [("b", "2"), ("Source", "s"), ("Time (UTC)", "2026-03-01T12:00:00.000000+00:00")]
    card = json.loads(mid.payload)
    body = card["attachments"][0]["content"]["body"]
    assert body[0]["items"][0]["text"] == "[WARNING] Mid" and body[0]["style"] == "warning" and body[1]["text"] == "m2"
    assert [f["title"] for f in body[2]["facts"]] == ["b", "Source", "Time (UTC)"]
    assert [(f.title) for f in rows["High"].facts] == ["Source", "Time (UTC)"]


def test_webhook_sender_retries_and_stops_on_success(spark):
    calls = []

    def flaky(url, body, timeout):
        calls.append(json.loads(body)["n"])
        if len(calls) == 1:
            raise OSError("refused")
        return 200

    # made-up endpoint and flaky poster for the test; nothing is sent
    send = ap.webhook_sender("http://alerts.invalid/hook", retries=2, backoff=0.0, post=flaky)
    assert send([{"payload": json.dumps({"n": 1})}, {"payload": json.dumps({"n": 2})}]) == [True, True]
    assert calls == [1, 1, 2]


def test_failed_deliveries_are_reported(spark):
    # made-up endpoint that refuses one alert; nothing is sent
    send = ap.webhook_sender("http://alerts.invalid/hook", retries=1, backoff=0.0, post=lambda u, body, t: 500 if b"m2" in body else 200)
    sent = ap.deliver(al.alert_payloads(_alerts(spark), "warning"), "webhook", sender=send)
    assert {r.title: r.delivered for r in sent.collect()} == {"Mid": False, "High": True}


def test_alert_payloads_job_runs_on_tables(spark, sf001):
    rows = ap.alert_payloads(spark, sf001).collect()
    assert all(r.severity in ("warning", "critical") for r in rows)
    assert all(r.header.startswith("[") for r in rows)


def test_iso_text_is_utc_in_every_session_zone(spark):
    from wearline.functions.expressions import iso_utc_text

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Berlin", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            times = spark.sql("select timestamp '2026-01-05 23:30:00.25 UTC' as t")
            assert times.select(iso_utc_text("t")).first()[0] == "2026-01-05T23:30:00.250000+00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_refused_alerts_stay_and_can_be_sent_again(spark, tmp_path):
    """Alert 1 arrives at once, 2 at the second attempt, 3 only when it is sent again; 4 fails with an error."""
    alerts = spark.createDataFrame([(i, f"m{i}") for i in (1, 2, 3, 3, 4)], "cycle int, message string").repartition(2)

    def send(alert, attempt):
        if alert["cycle"] == 4:
            raise OSError("refused")
        return alert["cycle"] <= attempt

    kept = str(tmp_path / "undelivered")
    sent = ap.attempt_delivery(alerts, send, undelivered=kept)
    assert sorted(tuple(r)[::2] + (r.delivered,) for r in sent.collect()) == [(1, 1, True), (2, 2, True), (3, 2, False), (3, 2, False), (4, 2, False)]
    left = spark.read.parquet(kept)
    assert left.columns == alerts.columns and sorted(r.cycle for r in left.collect()) == [3, 3, 4]
    again = ap.attempt_delivery(left, lambda alert, attempt: alert["cycle"] == 3, attempts=1, undelivered=str(tmp_path / "still"))
    assert sorted((r.cycle, r.delivered) for r in again.collect()) == [(3, True), (3, True), (4, False)]
    assert [r.cycle for r in spark.read.parquet(str(tmp_path / "still")).collect()] == [4]
