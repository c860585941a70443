"""Decoding, event-time extraction and the lateness audit against a plain-Python reading of the rules."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq

from pulsewatch.plans import topics

_INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
_I64 = (-(2**63), 2**63 - 1)


def _reject_constant(name):
    raise ValueError(name)


def python_event_time(value, field):
    """int(json[field]) as the rules read it; None means: fall back to the arrival time."""
    if value is None:
        return None
    try:
        data = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(data, dict) or field not in data:
        return None
    v = data[field]
    if isinstance(v, bool):
        out = int(v)
    elif isinstance(v, int):
        out = v
    elif isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        out = int(v)
    elif isinstance(v, str) and _INT_TEXT.match(v):
        out = int(v.strip())
    else:
        return None
    return out if _I64[0] <= out <= _I64[1] else None


def _records(tables_dir):
    t = pq.read_table(f"{tables_dir}/heartbeat_log.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault((r["topic_partition"], r["record_offset"]), r)
    return list(seen.values())


def _arrival_ms(r):
    ts = r["arrival_time"]
    return (ts - ts.__class__(1970, 1, 1)) // ts.__class__.resolution // 1000


def test_extract_event_time_matches_python(spark, odd):
    recs = _records(odd)
    got = {(r["topic_partition"], r["record_offset"]): (r["event_time"], r["fell_back"]) for r in topics.extract_event_time(spark, odd).collect()}
    assert len(got) == len(recs)
    mismatches = []
    for r in recs:
        et = python_event_time(r["value"], "ts")
        exp = (et if et is not None else _arrival_ms(r), et is None)
        if got[(r["topic_partition"], r["record_offset"])] != exp:
            mismatches.append((r["value"], got[(r["topic_partition"], r["record_offset"])], exp))
    assert not mismatches, mismatches[:5]


def test_late_events_match_python(spark, sf01):
    recs = _records(sf01)
    rows = []
    for r in recs:
        et = python_event_time(r["value"], "timestamp")
        a = _arrival_ms(r)
        rows.append((a, r["topic_partition"], r["record_offset"], et if et is not None else a, r["source"]))
    rows.sort(key=lambda x: (x[0], x[1], x[2]))
    expected, best = set(), None
    for a, p, o, et, src in rows:
        if best is not None and et < best - 5000:
            expected.add((p, o, src, et, a, best - 5000))
        best = et if best is None else max(best, et)
    got = {tuple(r) for r in topics.late_events(spark, sf01).collect()}
    assert got == expected


def python_outcome(value, string_fields, int_fields):
    if value is None:
        return "null"
    try:
        data = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(data, dict):
        return "not_object"
    for f in string_fields:
        if f in data and data[f] is not None and not isinstance(data[f], str):
            return "bad_field"
    for f in int_fields:
        v = data.get(f)
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not _I64[0] <= v <= _I64[1]):
            return "bad_field"
    return "decoded"


def test_decode_outcomes_match_python(spark, odd):
    from collections import Counter

    recs = _records(odd)
    exp = Counter((r["source"], python_outcome(r["value"], ("type", "message"), ("timestamp",))) for r in recs)
    got = Counter({(r["source"], r["outcome"]): r["records"] for r in topics.decode_reject_report(spark, odd).collect()})
    assert got == exp
    alerts = pq.read_table(f"{odd}/alert_log.parquet").to_pylist()
    seen = {(r["topic_partition"], r["record_offset"]): r for r in alerts}
    exp = Counter(python_outcome(r["value"], ("key", "alert"), ("timestamp",)) for r in seen.values())
    got = Counter({r["outcome"]: r["records"] for r in topics.alert_reject_report(spark, odd).collect()})
    assert got == exp


def test_adaptive_thresholds_match_python(spark, sf01):
    from collections import Counter, defaultdict

    from pulsewatch.plans import detection

    times = defaultdict(list)
    for r in pq.read_table(f"{sf01}/heartbeat_log.parquet", columns=["source", "arrival_time"]).to_pylist():
        times[r["source"] if r["source"] is not None else "all"].append(_arrival_ms(r))
    expected = Counter()
    for key, ts in times.items():
        ts.sort()
        gaps = sorted(b - a for a, b in zip(ts, ts[1:]))
        thr = max(30, 2 * gaps[math.ceil(0.99 * len(gaps)) - 1]) if gaps else 30
        start = 0
        for i in range(1, len(ts) + 1):
            if i == len(ts) or ts[i] - ts[i - 1] > thr:
                expected[(key, thr, i - start, ts[i - 1] + thr)] += 1
                start = i
    got = Counter(tuple(r) for r in detection.adaptive_threshold_alerts(spark, sf01).collect())
    assert got == expected


def _beats_by_key(tables_dir, drop_null=False):
    from collections import defaultdict

    times = defaultdict(list)
    for r in pq.read_table(f"{tables_dir}/heartbeat_log.parquet", columns=["source", "arrival_time"]).to_pylist():
        if r["source"] is None and drop_null:
            continue
        times[r["source"] if r["source"] is not None else "all"].append(_arrival_ms(r))
    for ts in times.values():
        ts.sort()
    return times


def test_concurrent_silences_match_python(spark, sf01):
    from collections import Counter

    per_minute = Counter()
    for ts in _beats_by_key(sf01, drop_null=True).values():
        for t, u in zip(ts, ts[1:]):
            if u - t > 300000:
                m = -(-(t + 300000) // 60000) * 60000
                while m < u:
                    per_minute[m] += 1
                    m += 60000
    got = {r["minute"]: r["silent_sources"] for r in __import__("pulsewatch.plans.silences", fromlist=["x"]).concurrent_silences(spark, sf01).collect()}
    import datetime as dt

    exp = {dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m): c for m, c in per_minute.items()}
    assert got == exp


def test_source_availability_matches_python(spark, sf01):
    import datetime as dt
    from collections import defaultdict

    from pulsewatch.plans import silences

    day = 86_400_000
    exp = {}
    for key, ts in _beats_by_key(sf01).items():
        beats = defaultdict(int)
        for t in ts:
            beats[t // day] += 1
        sil, longest, silent = defaultdict(int), {}, defaultdict(int)
        for t, u in zip(ts, ts[1:]):
            longest[u // day] = max(longest.get(u // day, -1), u - t)
            if u - t > 60000:
                s = t + 60000
                sil[s // day] += 1
                d = s // day
                while d * day < u:
                    silent[d] += max(0, min(u, (d + 1) * day) - max(s, d * day))
                    d += 1
        for d, n in beats.items():
            exp[(key, dt.date(1970, 1, 1) + dt.timedelta(days=d))] = (n, sil[d], longest.get(d), round(1 - silent[d] / day, 9))
    got = {
        (r["key"], r["day"]): (r["heartbeats"], r["silences"], r["longest_gap_ms"], round(r["availability"], 9))
        for r in silences.source_availability_daily(spark, sf01).collect()
    }
    assert got == exp


def test_flapping_matches_python(spark, sf01):
    from pulsewatch.plans import detection

    exp = {}
    for key, ts in _beats_by_key(sf01).items():
        alerts = [t + 60000 for t, u in zip(ts, ts[1:]) if u - t > 60000] + [ts[-1] + 60000]
        best, first = 0, None
        for x in alerts:
            n = sum(1 for y in alerts if x - 3600000 < y <= x)
            if n > best or (n == best and x < first):
                best, first = n, x
        if best >= 4:
            exp[key] = (best, first)
    got = {r["key"]: (r["max_alerts_per_hour"], r["first_flap_ms"]) for r in detection.flapping_sources(spark, sf01).collect()}
    assert got == exp


def test_event_time_detection_matches_python(spark, odd):
    from collections import Counter, defaultdict

    from pulsewatch.plans import detection

    times = defaultdict(list)
    for r in pq.read_table(f"{odd}/heartbeat_log.parquet").to_pylist():
        et = python_event_time(r["value"], "timestamp")
        times[r["source"] if r["source"] is not None else "all"].append(et if et is not None else _arrival_ms(r))
    exp = Counter()
    for key, ts in times.items():
        ts.sort()
        start = 0
        for i in range(1, len(ts) + 1):
            if i == len(ts) or ts[i] - ts[i - 1] > 30:
                exp[(key, f"missing_event, count: {i - start}", ts[i - 1] + 30, i - start)] += 1
                start = i
    got = Counter(tuple(r) for r in detection.missing_events_event_time(spark, odd).collect())
    assert got == exp


def _python_alerts(tables_dir):
    out = {}
    for r in pq.read_table(f"{tables_dir}/alert_log.parquet").to_pylist():
        rid = (r["topic_partition"], r["record_offset"])
        if rid in out or python_outcome(r["value"], ("key", "alert"), ("timestamp",)) != "decoded":
            continue
        d = json.loads(r["value"])
        out[rid] = (d.get("key"), d.get("alert"), d.get("timestamp"))
    return out


def test_alert_feed_reports_match_python(spark, odd):
    import datetime as dt
    from collections import defaultdict

    from pulsewatch.plans import alert_feed

    alerts = _python_alerts(odd)
    # alert_kind_daily
    exp = defaultdict(lambda: [0, 0, None])
    for key, text, ts in alerts.values():
        if ts is None or text is None:
            continue
        kind, sep, rest = text.partition(", count: ")
        n = int(rest) if sep and re.fullmatch(r"[0-9]+", rest) and int(rest) < 2**63 else None
        e = exp[(dt.date(1970, 1, 1) + dt.timedelta(milliseconds=ts), kind)]
        e[0] += 1
        if n is not None:
            e[1] += 1
            e[2] = (e[2] or 0) + n
    got = {(r["day"], r["kind"]): [r["alerts"], r["counted"], r["total_count"]] for r in alert_feed.alert_kind_daily(spark, odd).collect()}
    assert got == dict(exp)
    # alert_key_summary
    exp = defaultdict(lambda: [0, None, None, 0, None])
    for key, text, ts in alerts.values():
        e = exp[key]
        e[0] += 1
        if ts is not None:
            e[1] = ts if e[1] is None else min(e[1], ts)
            e[2] = ts if e[2] is None else max(e[2], ts)
        if text is not None and text.startswith("missing_event, count: "):
            e[3] += 1
            m = re.fullmatch(r"missing_event, count: ([0-9]+)", text)
            if m:
                e[4] = (e[4] or 0) + int(m.group(1))
    got = {r["key"]: [r["alerts"], r["first_ts"], r["last_ts"], r["missing_event_alerts"], r["reported_events"]] for r in alert_feed.alert_key_summary(spark, odd).collect()}
    assert got == dict(exp)


def test_delivery_by_key_matches_python(spark, odd):
    from collections import defaultdict

    from pulsewatch.plans import delivery

    alerts = _python_alerts(odd)
    att = defaultdict(lambda: [0, 0, None])
    for r in pq.read_table(f"{odd}/delivery_log.parquet").to_pylist():
        a = att[(r["alert_partition"], r["alert_offset"])]
        a[0] += 1
        if r["transport_error"] is None and r["http_status"] is not None and r["http_status"] < 300:
            a[1] += 1
            a[2] = r["attempted_at"] if a[2] is None else min(a[2], r["attempted_at"])
    exp = defaultdict(lambda: [0, 0, 0, 0])
    lat = defaultdict(list)
    for rid, (key, _, ts) in alerts.items():
        e = exp[key]
        e[0] += 1
        n, sent, first = att[rid] if rid in att else (0, 0, None)
        e[1] += sent > 0
        e[2] += n == 0
        e[3] += n > 0 and sent == 0
        if sent and ts is not None:
            lat[key].append(_arrival_ms({"arrival_time": first}) - ts)
    got = {r["key"]: [r["alerts"], r["delivered"], r["never_attempted"], r["failed_only"]] for r in delivery.delivery_by_alert_key(spark, odd).collect()}
    assert got == dict(exp)
    got = {r["key"]: (r["delivered"], round(r["mean_delay_ms"], 6), r["max_delay_ms"]) for r in delivery.end_to_end_alert_latency(spark, odd).collect()}
    assert got == {k: (len(v), round(sum(v) / len(v), 6), max(v)) for k, v in lat.items()}


def _python_events(tables_dir):
    """Decoded events with defaults, one per record: rid -> (source, type, message, timestamp, arrival_ms)."""
    out = {}
    for r in pq.read_table(f"{tables_dir}/heartbeat_log.parquet").to_pylist():
        rid = (r["topic_partition"], r["record_offset"])
        if rid in out or python_outcome(r["value"], ("type", "message"), ("timestamp",)) != "decoded":
            continue
        d = json.loads(r["value"])
        out[rid] = (
            r["source"],
            d.get("type") if d.get("type") is not None else "",
            d.get("message") if d.get("message") is not None else "",
            d.get("timestamp") if d.get("timestamp") is not None else -1,
            _arrival_ms(r),
        )
    return out


def _norm_type(t):
    return t.strip(" \t\n").lower()


def test_event_reports_match_python(spark, odd):
    import datetime as dt
    from collections import Counter, defaultdict

    from pulsewatch.plans import publish, topics

    events = _python_events(odd)
    epoch = dt.datetime(1970, 1, 1)
    # event_type_hourly_counts
    exp = Counter(
        (epoch + dt.timedelta(milliseconds=ts - ts % 3600000), _norm_type(t)) for _, t, _, ts, _ in events.values() if ts >= 0
    )
    got = Counter({(r["hour"], r["event_type"]): r["events"] for r in topics.event_type_hourly_counts(spark, odd).collect()})
    assert got == exp
    # ingest_lag_profile
    lags = defaultdict(list)
    for src, _, _, ts, a in events.values():
        if ts >= 0:
            lags[src].append(a - ts)
    exp = {s: (len(v), min(v), round(sum(v) / len(v), 6), max(v), sum(x > 5000 for x in v), sum(x < 0 for x in v)) for s, v in lags.items()}
    got = {
        r["source"]: (r["events"], r["min_lag_ms"], round(r["mean_lag_ms"], 6), r["max_lag_ms"], r["late"], r["ahead"])
        for r in topics.ingest_lag_profile(spark, odd).collect()
    }
    assert got == exp
    # sliding_error_rate
    win = defaultdict(lambda: [0, 0])
    for src, t, _, ts, _ in events.values():
        if ts < 0:
            continue
        step = ts - ts % 60000
        for k in range(5):
            w = win[(src, epoch + dt.timedelta(milliseconds=step - k * 60000))]
            w[0] += 1
            w[1] += _norm_type(t) == "error"
    got = {(r["source"], r["window_start"]): [r["events"], r["errors"]] for r in topics.sliding_error_rate(spark, odd).collect()}
    assert got == dict(win)
    # event_replay_publish: exact JSON round trip of the decoded fields
    got = {(r["topic_partition"], r["record_offset"]): json.loads(r["value"]) for r in publish.event_replay_publish(spark, odd).collect()}
    assert got == {rid: {"type": t, "message": m, "timestamp": ts} for rid, (_, t, m, ts, _) in events.items()}


def test_source_inventory_matches_python(spark, odd):
    from collections import defaultdict

    from pulsewatch.plans import topics

    rows = pq.read_table(f"{odd}/heartbeat_log.parquet").to_pylist()
    inv = defaultdict(lambda: {"rows": 0, "records": set(), "first": None, "last": None, "parts": set(), "ok": set()})
    for r in rows:
        e = inv[r["source"]]
        rid = (r["topic_partition"], r["record_offset"])
        e["rows"] += 1
        e["records"].add(rid)
        e["first"] = r["arrival_time"] if e["first"] is None else min(e["first"], r["arrival_time"])
        e["last"] = r["arrival_time"] if e["last"] is None else max(e["last"], r["arrival_time"])
        e["parts"].add(r["topic_partition"])
        if python_outcome(r["value"], ("type", "message"), ("timestamp",)) == "decoded":
            e["ok"].add(rid)
    exp = {s: (e["rows"], len(e["records"]), e["first"], e["last"], len(e["parts"]), len(e["ok"])) for s, e in inv.items()}
    got = {
        r["source"]: (r["rows"], r["records"], r["first_arrival"], r["last_arrival"], r["partitions"], r["decoded"])
        for r in topics.source_inventory(spark, odd).collect()
    }
    assert got == exp


def test_alert_audit_and_rates_match_python(spark, odd):
    import datetime as dt
    from collections import Counter, defaultdict

    from pulsewatch.plans import alert_feed, detection

    alerts = _python_alerts(odd)
    detected = set()
    for key, ts in _beats_by_key(odd).items():
        start = 0
        for i in range(1, len(ts) + 1):
            if i == len(ts) or ts[i] - ts[i - 1] > 30:
                detected.add((key, ts[i - 1] + 30, i - start))
                start = i
    exp = {}
    for rid, (key, text, ts) in alerts.items():
        m = re.fullmatch(r"missing_event, count: ([0-9]+)", text or "")
        if m:
            exp[rid] = (key, ts, key is not None and ts is not None and (key, ts, int(m.group(1))) in detected)
    got = {(r["topic_partition"], r["record_offset"]): (r["key"], r["timestamp"], r["reproduced"]) for r in detection.alert_audit(spark, odd).collect()}
    assert got == exp
    per_minute = defaultdict(lambda: [0, set()])
    for key, _, ts in alerts.values():
        if ts is None:
            continue
        e = per_minute[ts - ts % 60000]
        e[0] += 1
        if key is not None:
            e[1].add(key)
    exp = {dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=m): (n, len(k), n >= 5) for m, (n, k) in per_minute.items()}
    got = {r["minute"]: (r["alerts"], r["keys"], r["storm"]) for r in alert_feed.alert_rate_per_minute(spark, odd).collect()}
    assert got == exp
    assert Counter(exp) == Counter(got)


def test_snapshot_and_retention_match_python(spark, odd):
    import datetime as dt

    from pulsewatch.plans import detection, tables

    as_of = 1_744_243_200_000
    exp = {}
    for key, ts in _beats_by_key(odd).items():
        ts = [t for t in ts if t <= as_of]
        if not ts:
            continue
        i = len(ts) - 1
        while i > 0 and ts[i] - ts[i - 1] <= 30:
            i -= 1
        exp[key] = (ts[-1], len(ts) - i if ts[-1] + 30 > as_of else 0)
    got = {r["key"]: (r["last_seen"], r["count"]) for r in detection.detector_state_snapshot(spark, odd).collect()}
    assert got == exp
    events = _python_events(odd)
    cutoff = tables.AS_OF_MS - 7 * 86_400_000
    exp = {rid for rid, e in events.items() if e[3] >= cutoff}
    got = tables.retention_rewrite(spark, odd)
    assert {(r["topic_partition"], r["record_offset"]) for r in got.collect()} == exp
    assert all(r["date"] == (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["timestamp"])).date() for r in got.collect())


def test_error_burst_matches_python(spark, odd):
    from collections import defaultdict

    from pulsewatch.plans import detection

    errors = defaultdict(list)
    for rid, (src, t, _, ts, _) in _python_events(odd).items():
        if _norm_type(t) == "error" and ts >= 0:
            errors[src if src is not None else "all"].append((ts, rid))
    exp = {}
    for key, evs in errors.items():
        times = sorted(ts for ts, _ in evs)
        for ts, rid in evs:
            n = sum(1 for x in times if ts - 300000 < x <= ts)
            if n >= 5:
                exp[rid] = (key, ts, n)
    got = {(r["topic_partition"], r["record_offset"]): (r["key"], r["timestamp"], r["errors_in_window"]) for r in detection.error_burst(spark, odd).collect()}
    assert got == exp
