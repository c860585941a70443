"""Audits of silences, storms and deliveries against plain Python over the same tables."""

from __future__ import annotations

import random
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import pytest

from conftest import bag
from pulsewatch.operators import windows
from pulsewatch.plans import alert_feed, delivery, detection, sequences, silences
from pulsewatch.sources import landing

EPOCH = datetime(1970, 1, 1)


def ms(t):
    return (t - EPOCH) // timedelta(milliseconds=1)


def causes(rows, threshold=30):
    """Every silence of each producer, held against each of its messages."""
    arrivals, first, sent = defaultdict(list), {}, {}
    for r in rows:
        name, a, s = (r.producer_id, r.sequence), ms(r.arrival_time), ms(r.sent_time)
        arrivals[r.producer_id].append(a)
        first[name], sent[name] = min(a, first.get(name, a)), min(s, sent.get(name, s))
    of = defaultdict(list)
    for (p, n), a in first.items():
        of[p].append((n, a, sent[p, n]))
    for p, times in arrivals.items():
        times.sort()
        landed = sorted(n for n, _, _ in of[p])
        for t, u in zip(times, times[1:]):
            if u - t > threshold:
                h = max(n for n, a, _ in of[p] if a <= t)
                after = bisect_right(landed, h)
                lost = landed[after] - h - 1 if after < len(landed) else 0
                late = sum(s <= t + threshold and a >= u for _, a, s in of[p])
                yield p, t, u, lost, late, "lost" if lost else "late" if late else "silent"


def test_causes_of_silences(spark, odd):
    got = sequences.silence_cause_audit(spark, odd)
    assert bag(got.collect()) == Counter(causes(landing.sequenced_log(spark, odd).collect()))


def test_causes_with_losses_delays_and_wrong_clocks(spark, tmp_tables):
    rng, rows = random.Random(3), []
    for producer in (1, 2, 3):
        skew, t = {1: -1500, 2: 1800, 3: 0}[producer], 1_000_000
        for n in range(400):
            t += rng.choice([5, 20, 30, 31, 400])
            if producer < 3 and rng.random() < 0.1:
                continue
            for _ in range(rng.choice([1, 1, 1, 2])):
                delay = rng.choice([0, 1, 2, 2, 3] + [900, 70_000] * (producer < 2))
                rows.append((producer, "s", n, EPOCH + timedelta(milliseconds=t + skew), 0, len(rows), EPOCH + timedelta(milliseconds=t + delay)))
    folder = tmp_tables(landing.SEQUENCED_LOG, rows)
    want = Counter(causes(landing.sequenced_log(spark, folder).collect()))
    assert bag(sequences.silence_cause_audit(spark, folder).collect()) == want and len({r[5] for r in want}) == 3


def test_loss_by_day(spark, odd):
    first, records = {}, defaultdict(set)
    for r in landing.sequenced_log(spark, odd).where("sequence >= 0").collect():
        name, rank = (r.producer_id, r.sequence), (r.arrival_time, r.topic_partition, r.record_offset)
        records[name].add(rank[1:])
        if name not in first or rank < first[name][0]:
            first[name] = rank, r.source, r.sent_time.date()
    days, last = defaultdict(lambda: [0, 0, 0]), {}
    for (p, n), (_, source, day) in sorted(first.items()):
        row = days[source, day]
        row[0], row[1], row[2] = row[0] + 1, row[1] + n - last.get(p, -1) - 1, row[2] + len(records[p, n]) - 1
        last[p] = n
    got = {(r.source, r.day): [r.landed, r.lost, r.resent] for r in sequences.message_loss_daily(spark, odd).collect()}
    assert got == days and sum(a + b for a, b, _ in days.values()) == sum(n + 1 for n in last.values())


def test_hot_key_on_the_numbered_topic(spark, odd):
    from pyspark.sql import functions as F

    rows = landing.sequenced_log(spark, odd)
    times = defaultdict(list)
    for r in rows.select(F.coalesce("source", F.lit("all")), "arrival_time").collect():
        times[r[0]].append(ms(r[1]))
    want = Counter()
    for key, t in times.items():
        t.sort()
        start = 0
        for i in range(len(t)):
            if i + 1 == len(t) or t[i + 1] - t[i] > 30:
                want[key, f"missing_event, count: {i + 1 - start}", t[i] + 30, i + 1 - start] += 1
                start = i + 1
    assert bag(sequences.missing_events_by_key_day_hot(spark, odd).select("key", "alert", "timestamp", "count").collect()) == want


def anchored(times, width):
    opened = None
    for t in sorted(times):
        if opened is None or t > opened + width:
            opened = t
        yield t, opened


@pytest.mark.parametrize("chunk_ms", [100, 1000, 86_400_000])
def test_anchored_windows_over_chunks(spark, chunk_ms):
    rng = random.Random(chunk_ms)
    rows = [(rng.choice("ab"), t) for t in range(0, 9000, 7) if rng.random() < rng.choice([0.02, 0.9])]
    df = spark.createDataFrame(rows + rows[:9], "k string, ms long")
    want = {(k, t, o) for k in "ab" for t, o in anchored([t for x, t in rows if x == k], 100)}
    got = windows.anchored_windows(df, ["k"], "ms", 100, chunk_ms).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows) + 9


def test_storms(spark, sf001):
    groups = {r.source: r.group_id for r in silences.outage_groups(spark, sf001).collect()}
    alerts = defaultdict(list)
    for r in silences.silence_starts(spark, sf001).collect():
        alerts[r.key.rsplit(".", 1)[-1], groups.get(r.key, r.key)].append((r.start_ms + 60_000, r.key))
    want = defaultdict(list)
    for name, rows in alerts.items():
        for (t, source), (_, opened) in zip(sorted(rows), anchored([t for t, _ in rows], 10_000)):
            want[(*name, opened)].append(source)
    got = {(r.zone, r.group_id, r.opened_ms): (r.alerts, r.sources) for r in silences.alert_storm_suppression(spark, sf001).collect()}
    assert got == {k: (len(v), sorted(set(v), key=str.encode)) for k, v in want.items()}


def test_degraded_hours(spark, sf001, odd):
    for folder in (sf001, odd):
        hours = defaultdict(Counter)
        for r in landing.heartbeat_log(spark, folder).collect():
            hours["all" if r.source is None else r.source][r.arrival_time.replace(minute=0, second=0, microsecond=0)] += 1
        for share, parts in ((0.1, 10), (0.5, 2)):
            want = Counter((k, h, n, float(median(c.values()))) for k, c in hours.items() for h, n in c.items() if n * parts < median(c.values()))
            assert bag(silences.degraded_source_hours(spark, folder, share).collect()) == want


def test_retry_plan(spark, sf001):
    alerts = {}
    for r in landing.alert_log(spark, sf001).collect():
        alerts.setdefault((r.topic_partition, r.record_offset), r.arrival_time)
    tries = defaultdict(list)
    for r in landing.delivery_log(spark, sf001).collect():
        tries[r.alert_partition, r.alert_offset].append((r.attempted_at, None if r.transport_error is not None else r.http_status))
    want = Counter()
    for name, arrived in alerts.items():
        answers = [a for _, a in tries[name]]
        if any(a is not None and (a < 300 or a == 400) for a in answers):
            continue
        slow = sum(a in (429, 503) for a in answers)
        wait = timedelta(minutes=min(60, 2 ** (slow - 1))) if slow else timedelta(0)
        want[(*name, len(answers), slow, max(t for t, _ in tries[name]) + wait if answers else arrived)] += 1
    assert bag(delivery.delivery_retry_plan(spark, sf001).collect()) == want and len({k[3] for k in want}) > 1


def test_reported_counts_beyond_64_bits(spark, tmp_tables):
    text = '{"key":"%s","alert":"missing_event, count: %d","timestamp":1}'  # made-up alerts
    values = [text % ("huge", 2**63 - 1), text % ("huge", 2**63 - 1), text % ("small", 3), text % ("small", 4)]
    folder = tmp_tables(landing.ALERT_LOG, [(v, "alerts", 0, i, EPOCH) for i, v in enumerate(values)])
    assert {r.key: r.reported_events for r in alert_feed.alert_key_summary(spark, folder).collect()} == {"huge": None, "small": 7}
    assert [(r.alerts, r.total_count) for r in alert_feed.alert_kind_daily(spark, folder).collect()] == [(4, None)]
