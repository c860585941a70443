"""Held-out accuracy of the co-trained classifier on documents whose quality is known."""

from __future__ import annotations

import random

from pulsewatch.llm import cotrain

SCHEMA = "doc_id long, text string, lang string, source string, score string"


def test_held_out_documents(spark):
    r = random.Random(10)
    rows, good = [], {}
    for i in range(900):
        good[i] = r.random() < 0.6
        words = [f"w{r.randrange(300)}" for _ in range(r.randrange(20, 60))]
        source = r.choice(["a", "b"] if good[i] == (r.random() < 0.9) else ["c", "d"])
        rows.append((i, " ".join(w if good[i] else w + r.choice(["###", ""]) for w in words), "en", source, "clash"))
    rows += [(None, None, None, None, None), (5000, "", "en", "a", ""), (5000, "", "en", "a", "")]
    df = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(300)] + [(1, None), (None, 1), (99999, 1)], "doc_id long, good int")
    got = cotrain.score_documents(df, labels).collect()
    assert len(got) == len(rows)
    held = [x for x in got if x.doc_id is not None and 300 <= x.doc_id < 900]
    assert sum(x.kept == good[x.doc_id] for x in held) > 0.95 * len(held)


def test_without_labels_all_are_kept(spark):
    df = spark.createDataFrame([(1, "a", "en", "x", "")], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, good int")
    assert [(x.score, x.kept) for x in cotrain.score_documents(df, labels).collect()] == [(None, True)]
    assert cotrain.score_documents(df.limit(0), labels).count() == 0
