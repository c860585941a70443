"""The detector's rules on hand-made heartbeats (threshold 30 ms), batch and stream."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import bag
from pulsewatch.operators import sessions
from pulsewatch.plans import detection

T = 30

# (times in ms, expected alerts as (count, deadline)) for one key.
CASES = [
    ([1000], [(1, 1030)]),
    ([1000, 1020, 1040, 1060], [(4, 1090)]),
    ([1000, 1020, 1100, 1110, 1120], [(2, 1050), (3, 1150)]),
    ([1000, 1029], [(2, 1059)]),
    ([1000, 1030], [(2, 1060)]),  # a gap of exactly T continues the run
    ([1000, 1031], [(1, 1030), (1, 1061)]),
    ([1000, 1000, 1000], [(3, 1030)]),
    ([1120, 1000, 1110, 1020, 1100], [(2, 1050), (3, 1150)]),  # input order is irrelevant
]


def _beats(spark, times, key="all"):
    return spark.createDataFrame([(key, t) for t in times], "key string, ms long")


@pytest.mark.parametrize("times,expected", CASES)
def test_runs_match_the_rules(spark, times, expected):
    alerts = detection.detect_missing_events(_beats(spark, times), T)
    got = sorted((r["count"], r["timestamp"]) for r in alerts.collect())
    assert got == sorted(expected)
    assert all(r["alert"] == f"missing_event, count: {r['count']}" for r in alerts.collect())


def test_no_rows_no_alerts(spark):
    assert detection.detect_missing_events(_beats(spark, []), T).count() == 0


def _brute_runs(times, t):
    times = sorted(times)
    runs, start = [], 0
    for i in range(1, len(times) + 1):
        if i == len(times) or times[i] - times[i - 1] > t:
            runs.append((times[start], times[i - 1], i - start))
            start = i
    return runs


@pytest.mark.parametrize("bucket_ms", [7, 100, 60_000])
@pytest.mark.parametrize("threshold", [0, 30, 250])
def test_bucketed_runs_equal_brute_force(spark, bucket_ms, threshold):
    rng = random.Random(7)
    rows, expected = [], []
    for key in ["a", "b", "hot"]:
        n = 600 if key == "hot" else 40
        times = [rng.choice([0, 5, 20, 31, 400]) for _ in range(n)]
        acc, ts = 0, []
        for g in times:
            acc += g
            ts.append(acc)
        rng.shuffle(ts)
        rows += [(key, t) for t in ts]
        expected += [(key, a, b, c) for a, b, c in _brute_runs(ts, threshold)]
    df = spark.createDataFrame(rows, "key string, ms long")
    got = sessions.gap_runs(df, "key", "ms", threshold, bucket_ms=bucket_ms)
    assert bag(got.select("key", "first_ms", "last_ms", "count").collect()) == bag(expected)
    gaps = sessions.consecutive_gaps(df, "key", "ms", bucket_ms=bucket_ms)
    exp_gaps = []
    for key in ["a", "b", "hot"]:
        ts = sorted(t for k, t in rows if k == key)
        exp_gaps += [(key, p, q) for p, q in zip(ts, ts[1:])]
    assert bag(gaps.select("key", "prev_ms", "ms").collect()) == bag(exp_gaps)


def test_laws_on_landed_topic(spark, sf001):
    base = detection.missing_events_by_source(spark, sf001, 30)
    per_key = {r["key"]: r["n"] for r in base.groupBy("key").agg(F.sum("count").alias("n")).collect()}
    from pulsewatch.plans import common

    rows = {r["key"]: r["n"] for r in common.heartbeats(spark, sf001).groupBy("key").agg(F.count("*").alias("n")).collect()}
    assert per_key == rows  # counts sum to each key's rows
    wider = detection.missing_events_by_source(spark, sf001, 1000)
    assert wider.count() <= base.count()  # raising T never adds alerts


def test_error_burst_window_edges(spark, tmp_tables):
    # Five errors of one made-up source; the window is (t - 5 min, t].
    def rows(last):
        times = [0, 60000, 120000, 180000, last]
        base = 1_700_000_000_000
        return [
            ("svc.a", f'{{"type":" Error ","message":"m","timestamp":{base + t}}}', "events", 0, i,
             dt.datetime(2023, 11, 14, 22, 13, 20) + dt.timedelta(milliseconds=t))
            for i, t in enumerate(times)
        ]

    d = tmp_tables("heartbeat_log", rows(299999))
    got = detection.error_burst(spark, d).collect()
    assert [(r["record_offset"], r["errors_in_window"]) for r in got] == [(4, 5)]
    d = tmp_tables("heartbeat_log", rows(300000))
    assert detection.error_burst(spark, d).count() == 0


def test_detector_state_snapshot(spark, tmp_tables):
    base = dt.datetime(2025, 4, 9, 23, 59, 59)
    # Made-up heartbeats: key x keeps beating up to the snapshot, key y fell silent before it.
    rows = [
        ("x", "hb", "events", 0, 1, base + dt.timedelta(milliseconds=980)),
        ("x", "hb", "events", 0, 2, base + dt.timedelta(milliseconds=990)),
        ("x", "hb", "events", 0, 3, base + dt.timedelta(milliseconds=1000)),
        ("y", "hb", "events", 0, 4, base),
        ("x", "hb", "events", 0, 5, base + dt.timedelta(milliseconds=1500)),
    ]
    d = tmp_tables("heartbeat_log", rows)
    got = {r["key"]: (r["last_seen"], r["count"]) for r in detection.detector_state_snapshot(spark, d).collect()}
    as_of = 1_744_243_200_000
    assert got == {"x": (as_of, 3), "y": (as_of - 1000, 0)}
