"""Shards: shares, gapless slots, and movement confined to what changed."""

from __future__ import annotations

import zlib
from collections import Counter

from pulsewatch.llm import sharding

SCHEMA = "doc_id long, text string, shard string"


def test_every_document_has_a_shard_and_a_slot(spark):
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), "clash") for i in range(4000)] + [(None, "x", ""), (None, None, ""), (7, "é", "")]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows)
    assert Counter(tuple(x)[:3] for x in got) == want
    shards = Counter(x.shard for x in got)
    assert set(shards) == set(range(16)) and max(shards.values()) < 1.4 * 250
    for s, n in shards.items():
        assert sorted(x.slot for x in got if x.shard == s) == list(range(n))
    moved = [x for x in got if x.grown_shard != x.shard]
    assert {x.grown_shard for x in moved} == {16} and 150 < len(moved) < 330


def test_one_more_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "'x' AS text")
    before = None
    for shards in (16, 17, 18, 19):
        rows = {x.doc_id: (x.shard, x.grown_shard) for x in sharding.shard_documents(docs, shards).collect()}
        if before:
            assert all(rows[i][0] == grown and grown in (shard, shards - 1) for i, (shard, grown) in before.items())
        before = rows


def test_a_changed_weight_moves_rows_only_through_its_subtree(spark):
    tree = sharding.even_tree(16)
    heavier = [(a, b, s, 3.0 if s == 5 else w) for a, b, s, w in tree]
    df = sharding.assign(sharding.assign(spark.range(4000), "id", tree), "id", heavier, "later")
    moved = df.where("shard <> later").collect()
    region, rack = {s: a for a, _, s, _ in tree}, {s: b for _, b, s, _ in tree}
    assert moved
    for x in moved:
        assert region[x.later] == region[5]
        if region[x.shard] == region[5]:
            assert rack[x.later] == rack[5]
            assert rack[x.shard] != rack[5] or x.later == 5


def test_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], SCHEMA)).count() == 0
