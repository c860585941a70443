"""The alert service: request building, routing-key handling and outcome rows, with a fake transport."""

from __future__ import annotations

import json

import pytest

from pulsewatch.plans import delivery
from pulsewatch.streaming import delivery as service


def test_requests_need_a_routing_key(spark, sf001, monkeypatch):
    monkeypatch.delenv(service.ROUTING_KEY_ENV, raising=False)
    with pytest.raises(RuntimeError):
        delivery.incident_requests(spark, sf001)
    # Made up for the test: not a real routing key.
    monkeypatch.setenv(service.ROUTING_KEY_ENV, "test-key")
    rows = delivery.incident_requests(spark, sf001)
    assert "routing_key" not in rows.columns
    r = rows.where("summary != ''").first()
    assert (r["event_action"], r["source"], r["severity"]) == ("trigger", "kafka-alert-service", "critical")


def test_outcomes_from_transport(spark):
    alerts = spark.createDataFrame(
        [(0, 1, '{"key":"a"}'), (0, 2, "ALERT:x"), (0, 3, None), (1, 4, "boom")],
        "topic_partition int, record_offset long, value string",
    )

    def fake(url, body, timeout_s):
        # Made-up webhook answers: 202 for JSON summaries, 500 for text, no response for 'boom'.
        payload = json.loads(body)
        assert payload["routing_key"] == "test-key" and payload["event_action"] == "trigger"
        summary = payload["payload"]["summary"]
        if summary == "boom":
            return None, "connection refused"
        return (202 if summary.startswith("{") or summary == "" else 500), None

    out = service.send_incidents(alerts, "http://webhook.invalid/", transport=fake, routing_key="test-key")
    got = {r["record_offset"]: (r["http_status"], r["transport_error"], r["outcome"]) for r in out.collect()}
    assert got == {
        1: (202, None, "sent"),
        2: (500, None, "failed"),
        3: (202, None, "sent"),
        4: (None, "connection refused", "failed"),
    }
    assert all("test-key" not in str(r) for r in out.collect())
