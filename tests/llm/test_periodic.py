"""Periodic runs against a comparison of every text with itself, shifted by each period."""

from __future__ import annotations

import random

from pulsewatch.llm import periodic


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_all_runs_are_found():
    rng = random.Random(5)
    texts = []
    for _ in range(1500):
        kinds, words = rng.choice([1, 2, 3, 12]), []
        while len(words) < rng.choice([0, 5, 30, 150]):
            words += [str(rng.randrange(kinds)) for _ in range(rng.randrange(1, 10))] * rng.choice([1, 1, 2, 3, 4, 5, 7])
        texts.append(" ".join(words))
    for text, (runs, rest) in zip(texts, periodic.runs_of_texts(texts), strict=True):
        assert runs == all_runs(text.split()), text
        assert rest == collapsed(text.split(), runs)


def test_odd_texts(spark):
    rows = [
        (1, None, "clash"), (2, "", ""), (3, " \t\n", ""), (None, "a " * 6, ""), (None, "a " * 6, ""), (4, "a " * 5, ""),
        (5, "x\xa0y " * 7 + "é\x0bé\x0cÉ", ""), (6, "long " + "to and fro " * 30_000, ""),
    ]
    got = periodic.run_report(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r.doc_id, []).append(r)
    assert len(by_id[None]) == 2 and by_id[None][0] == by_id[None][1]
    assert by_id[None][0][1:6] == (1, 0, 6, 1, 6000)
    assert [by_id[i][0].n_runs for i in range(1, 7)] == [0, 0, 0, 0, 1, 1]
    assert by_id[1][0].start is None and by_id[1][0].collapsed_sha256 == by_id[3][0].collapsed_sha256
    assert by_id[6][0][1:6] == (1, 1, 90_000, 3, 30_000_000)
    assert periodic.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
