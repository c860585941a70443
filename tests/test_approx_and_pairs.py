"""Approximate reports within their stated error; pair and group reports against brute force."""

from __future__ import annotations

import math
from collections import defaultdict

from conftest import duck
from pulsewatch.plans import silences, topics

BEATS = "SELECT coalesce(source, 'all') AS key, epoch_us(arrival_time) // 1000 AS ms FROM heartbeat_log"


def test_distinct_sources_within_five_percent(spark, sf01):
    got = {r["hour"]: r["sources_estimate"] for r in topics.approx_distinct_sources_hourly(spark, sf01).collect()}
    exact = dict(duck(sf01).execute(
        "SELECT date_trunc('hour', arrival_time), count(DISTINCT source) FROM heartbeat_log GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    assert all(abs(got[h] - exact[h]) <= 0.05 * exact[h] for h in exact)


def test_heavy_sources(spark, sf01):
    got = {r["source"]: r["records_estimate"] for r in topics.approx_heavy_sources(spark, sf01).collect()}
    con = duck(sf01)
    n = con.execute("SELECT count(*) FROM heartbeat_log").fetchall()[0][0]
    exact = dict(con.execute("SELECT source, count(*) FROM heartbeat_log WHERE source IS NOT NULL GROUP BY 1").fetchall())
    assert all(s in got for s, c in exact.items() if c >= 0.05 * n)
    assert all(exact[s] >= 0.04 * n and abs(got[s] - exact[s]) <= 0.005 * n for s in got)


def test_gap_quantiles_rank_error(spark, sf01):
    got = {r["key"]: r for r in silences.gap_quantiles_approx(spark, sf01).collect()}
    rows = duck(sf01).execute(
        f"WITH e AS ({BEATS}) SELECT key, ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) AS g FROM e"
    ).fetchall()
    per_key = defaultdict(list)
    for k, g in rows:
        if g is not None:
            per_key[k].append(g)
    assert set(got) == set(per_key)
    for k, vals in per_key.items():
        vals.sort()
        n = len(vals)
        assert got[k]["gaps"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (k, col)


def test_correlated_silences_brute_force(spark, sf01):
    rows = duck(sf01).execute(
        """
        WITH e AS (SELECT source AS key, epoch_us(arrival_time) // 1000 AS ms FROM heartbeat_log WHERE source IS NOT NULL),
        g AS (SELECT key, ms, lead(ms) OVER (PARTITION BY key ORDER BY ms) AS nxt FROM e)
        SELECT key, ms FROM g WHERE nxt IS NULL OR nxt - ms > 60000
        """
    ).fetchall()
    starts = defaultdict(list)
    for k, ms in rows:
        starts[k].append(ms)
    keys = sorted(starts)
    expected = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            c = sum(1 for x in starts[a] for y in starts[b] if abs(x - y) <= 10000)
            if c >= 3:
                expected[(a, b)] = c
    got = {(r["source_a"], r["source_b"]): r["coincidences"] for r in silences.correlated_silences(spark, sf01).collect()}
    assert got == expected
    groups = {r["source"]: (r["group_id"], r["group_size"]) for r in silences.outage_groups(spark, sf01).collect()}
    # Union-find over the same edges.
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in expected:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in parent:
        members[find(v)].append(v)
    exp_groups = {v: (min(m), len(m)) for m in members.values() for v in m}
    assert groups == exp_groups
