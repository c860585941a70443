"""Silence detection on streams: any order of files gives the batch result, and timers keep to the clock."""

from __future__ import annotations

import random
import time
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from conftest import bag
from pulsewatch.operators import sessions
from pulsewatch.plans import detection
from pulsewatch.sources import landing

ALERT = ["key", "alert", "timestamp", "count"]


def test_runs_merge_whatever_their_parts(spark):
    rng = random.Random(4)
    beats = [(rng.choice("abc"), rng.randrange(400_000)) for _ in range(3000)] + [("long", ms) for ms in range(0, 400_000, 40)]
    parts = [[] for _ in range(7)]
    for b in beats:
        rng.choice(parts).append(b)
    schema = "key string, ms long"
    pieces = [sessions.gap_runs(spark.createDataFrame(p, schema), threshold_ms=50) for p in parts]
    united = pieces[0]
    for p in pieces[1:]:
        united = united.unionByName(p)
    got = sessions.merge_runs(united, 50, 60_000)
    assert bag(got.select("key", "first_ms", "last_ms", "count").collect()) == bag(
        sessions.gap_runs(spark.createDataFrame(beats, schema), threshold_ms=50).select("key", "first_ms", "last_ms", "count").collect()
    )
    ends = {}
    for r in sorted(got.collect()):
        assert r.before_ms == ends.get(r.key)
        ends[r.key] = r.last_ms


def _land(spark, folder, beats):
    rows = [(k, None, "events", 0, i, datetime.fromtimestamp(ms / 1000, timezone.utc).replace(tzinfo=None)) for i, (k, ms) in enumerate(beats)]
    spark.createDataFrame(rows, landing.HEARTBEAT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/{landing.HEARTBEAT_LOG}.parquet")


def _wait_for(found, seconds=90):
    deadline = time.time() + seconds
    while time.time() < deadline:
        if rows := found():
            return rows, time.time() * 1000
        time.sleep(0.3)
    raise AssertionError("no alert came")


def _quiet(found):
    """The rows found, none while the sink has no folder yet."""
    from pyspark.errors import AnalysisException

    try:
        return found()
    except AnalysisException:
        return []
