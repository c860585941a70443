"""Fingerprints bit by bit, and groups against comparing every pair."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from pulsewatch.llm import simhash
from pulsewatch.operators.graph import connected_components


def plain_fingerprint(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints, distance):
    root = {p: p for p in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sorted(root), 2):
        if (a ^ b).bit_count() <= distance:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {p: find(p) for p in root}


def test_every_document_has_its_group(spark):
    r = random.Random(1)
    words = ["Ä", "ein", "Zwei", "drei\x0b", "vier\xa0x", "z", "😀"]
    texts = [None, "", " \n", "one", "one two", "ONE two three"]
    for _ in range(12):
        base = [r.choice(words) + str(r.randrange(50)) for _ in range(r.randrange(5, 400))]
        texts += [" ".join(base), " ".join(base)] + [" ".join(base[:-k]) for k in (1, 2, 3)]
    rows = [(100 + i, t, "clash") for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {x.doc_id: x.fingerprint for x in got} == {i: f"{p:016x}" for i, p in prints.items()}
    root = groups_of(prints.values(), 3)
    first = {}
    for i, p in sorted(prints.items(), reverse=True):
        first[root[p]] = i
    assert {x.doc_id: x.component_id for x in got} == {i: first[root[p]] for i, p in prints.items()}


@pytest.mark.parametrize("dense", [1, 1000])
def test_links_connect_all_within_the_distance(spark, dense):
    r = random.Random(2)
    prints = set()
    for _ in range(6):
        centre = r.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in r.sample(range(64), r.randrange(5))) for _ in range(40)}
    signed = lambda p: p - (1 << 64) if p >> 63 else p
    df = spark.createDataFrame([(signed(p),) for p in prints], "fp long")
    found = simhash.links(df, 3, dense)
    assert all((x.src ^ x.dst).bit_count() <= 3 if x.src * x.dst >= 0 else True for x in found.collect())
    got = {x.vertex: x.component for x in connected_components(spark, found).collect()}
    want = groups_of(prints, 3)
    same = lambda m: {frozenset(k for k in m if m[k] == v) for v in m.values()}
    assert {g for g in same({signed(p): signed(v) for p, v in want.items()}) if len(g) > 1} == same(got)


def test_long_text_counts_in_blocks(monkeypatch):
    text = " ".join(str(i % 97) for i in range(1000))
    whole = simhash.simhash(text)
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert simhash.simhash(text) == whole


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
