"""Exact duplicates against the same question in SQL, with odd rows, and against an earlier corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pulsewatch.llm import copies, perfect_hash
from tests.conftest import bag


def test_numbers_are_perfect_and_minimal():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(0, 2**63, (n, 2), np.uint64), axis=0)
        assert sorted(perfect_hash.numbers(perfect_hash.build(keys), keys)) == list(range(len(keys)))
    with pytest.raises(ValueError):
        perfect_hash.build(np.zeros((2, 1), np.uint64))


@pytest.mark.parametrize("part", [3, 4096])
def test_same_as_sql(spark, sf001, monkeypatch, part):
    import duckdb

    monkeypatch.setattr(copies, "PART", part)  # many parts, and rows of one part in several tasks
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert bag(copies.document_copies(spark, sf001).collect()) == bag(con.execute(copies.DOCUMENT_COPIES_SQL).fetchall())


def test_odd_rows(spark):
    rows = [(1, "Ab"), (2, "aB"), (3, "ÄB"), (4, "äb"), (5, None), (6, ""), (None, "ab"), (None, "alone"), (None, "alone"), (7, "x" * 200_000), (8, "X" * 200_000), (2**62 + 1, "é"), (9, "twice"), (9, "twice")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, row string")
    got = copies.find_copies(docs).collect()
    found = {(r.doc_id, r.text_sha256): r for r in got}
    of = lambda i, t: found[i, hashlib.sha256(t.encode()).hexdigest()]
    assert len(got) == len(rows) and sum(r.kept for r in got) == 8
    assert of(1, "ab")[1:4] == (2, 3, False) and of(2, "ab").kept and not of(None, "ab").kept
    assert of(3, "Äb").kept and of(4, "äb").kept and of(5, "").keep_id == 6
    assert of(7, "x" * 200_000).keep_id == 8 and of(2**62 + 1, "é").keep_id == 2**62 + 1
    assert [r.kept for r in got if r.doc_id == 9].count(True) == 1
    assert of(None, "alone").group_size == 2 and of(None, "alone").keep_id is None
    assert copies.find_copies(docs.limit(0)).count() == 0


def test_texts_of_an_earlier_corpus_go(spark):
    earlier = spark.createDataFrame([(1, "old"), (2, "OLD"), (3, "other")], "doc_id long, text string")
    docs = spark.createDataFrame([(10, "Old"), (11, "new"), (12, "New"), (13, None)], "doc_id long, text string")
    index = copies.build_index(copies.digests(earlier))
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in copies.find_copies(docs, index).collect()}
    assert got == {10: (2, 2, False), 11: (12, 2, False), 12: (12, 2, True), 13: (13, 1, True)}
    assert copies.find_copies(docs, index.limit(0)).where("kept").count() == 3
