"""Incidents opened and resolved by a stream whose records land in any order; the webhook is a made-up one that keeps files."""

from __future__ import annotations

import json
import random
import uuid
from collections import Counter
from datetime import datetime, timedelta

import pytest

from pulsewatch.sources import landing
from pulsewatch.streaming import incidents

THRESHOLD = 50


def wanted(beats):
    rows = set()
    for key in {k for k, _ in beats}:
        times = sorted({ms for k, ms in beats if k == key})
        for t, u in zip(times, [*times[1:], None]):
            if u is None or u - t > THRESHOLD:
                rows.add((key, t + THRESHOLD, "trigger", t + THRESHOLD))
                if u is not None:
                    rows.add((key, t + THRESHOLD, "resolve", u))
    return rows


def test_each_request_once_in_any_order(spark, tmp_path):
    rng, posted = random.Random(8), tmp_path / "posted"
    posted.mkdir()
    folder = str(posted)

    def webhook(url, body, timeout_s):  # runs in tasks on this machine
        with open(f"{folder}/{uuid.uuid4()}", "wb") as f:
            f.write(body)
        return 202, None

    beats = [(rng.choice(["a", "b", None]), 10_000_000 + rng.randrange(9000)) for _ in range(260)]
    parts = [beats[:90], beats[90:92], beats[92:180], beats[180:] + beats[:20]]
    args = (spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/ckpt", "made-up://webhook")
    for n, part in enumerate([*parts, []]):  # the last run is a restart without new records
        if part:
            rows = [(k, "x", "events", 0, i, datetime(1970, 1, 1) + timedelta(milliseconds=ms)) for i, (k, ms) in enumerate(part)]
            spark.createDataFrame(rows, landing.HEARTBEAT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in/heartbeat_log.parquet")
        incidents.incident_lifecycle_job(*args, THRESHOLD, transport=webhook, routing_key="made-up-secret", available_now=True).awaitTermination()

    want = wanted([(k or "all", ms) for k, ms in beats])
    assert {tuple(r) for r in incidents.current_incidents(spark, f"{tmp_path}/out").collect()} == want
    sent = Counter((b["dedup_key"], b["event_action"]) for b in (json.loads(f.read_text()) for f in posted.iterdir()))
    assert set(sent.values()) == {1}
    names = {(f"{k}/{opened}", action) for k, opened, action, _ in want}
    assert names <= set(sent)
    # What turned out to be no silence was closed again.
    assert all(action == "resolve" or (name, "resolve") in sent for name, action in set(sent) - names)
    assert not any("made-up-secret" in f.read_text(errors="ignore") for f in (tmp_path / "out").rglob("*.parquet"))


def test_no_routing_key_no_request(spark, tmp_path, monkeypatch):
    monkeypatch.delenv("PULSEWATCH_ROUTING_KEY", raising=False)
    with pytest.raises(RuntimeError, match="routing key"):
        incidents.incident_lifecycle_job(spark, str(tmp_path), str(tmp_path), str(tmp_path), "made-up://webhook")
