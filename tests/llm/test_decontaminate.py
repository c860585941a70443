"""Benchmark passages found in documents, against trying every place."""

from __future__ import annotations

import random
import re
from collections import Counter

from pulsewatch.llm import decontaminate

DOCS = "doc_id long, text string, item_id string, words string, key string"
ITEMS = "item_id long, text string, doc_id string"


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def similarity(a, b):
    a, b = (Counter(tuple(x[i : i + 5]) for i in range(len(x) - 4)) for x in (a, b))
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_copies_are_found_at_any_place(spark):
    r = random.Random(4)
    prose = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    items = [prose(n) for n in (3, 7, 8, 11, 15, 23, 38, 59, 120)] + [["a", "b"] * 10]
    docs, planted = [(0, None), (1, ""), (2, "one")], set()
    for i, item in enumerate(items):
        for lead in (0, 1, 2, 3, 250, 255, 257, 1021):
            d = len(docs)
            text = " ".join(prose(lead)) + "\n" + ", ".join(item).upper() + ".\n" + " ".join(prose(r.choice((0, 40))))
            docs.append((d, text))
            if i:
                planted.add((d, i, lead))
    docs += [(5000 + i, " ".join(prose(400))) for i in range(50)]
    d = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in docs], DOCS)
    b = spark.createDataFrame([(i, " ".join(x), "q") for i, x in enumerate(items)] + [(90, None, ""), (91, "", "")], ITEMS)
    got = decontaminate.find_passages(d, b).collect()
    texts, by_item = dict(docs), dict(enumerate(items))
    assert {(x.doc_id, x.item_id, x.first_word) for x in got} == planted
    for x in got:
        place = words(texts[x.doc_id])[x.first_word :][: len(by_item[x.item_id])]
        assert abs(x.similarity - similarity(place, by_item[x.item_id])) < 1e-9


def test_edited_copies_count_by_similarity(spark):
    r = random.Random(6)
    item = [f"w{r.randrange(3000)}" for _ in range(60)]
    docs = {1: [*item[:-1], "other"], 2: item[:55], 3: [w if i % 7 else "x" for i, w in enumerate(item)], 4: item[:30]}
    d = spark.createDataFrame([(i, " ".join(w)) for i, w in docs.items()], "doc_id long, text string")
    got = decontaminate.find_passages(d, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert {x.doc_id for x in got.collect()} == {1, 2}


def test_items_edited_anywhere_are_found(spark):
    r = random.Random(3)
    prose = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    items, docs, expected = [prose(r.randrange(50, 101)) for _ in range(60)], [], {}
    for i, item in enumerate(items):
        for edit in ([], ["new"], ["new", "words"]):  # a word that is missing, changed, or became two
            at = r.randrange(len(item))
            text = prose(30) + item[:at] + edit + item[at + 1 :] + prose(30)
            best = max(similarity(text[k : k + len(item)], item) for k in range(len(text) - len(item) + 1))
            if best >= 0.8:
                expected[len(docs), i] = best
            docs.append((len(docs), " ".join(text)))
    b = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(x.doc_id, x.item_id): x.similarity for x in decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), b).collect()}
    assert len(expected) > 150 and set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-9 for k in got)


def test_long_items_and_documents_of_one_word(spark):
    r = random.Random(2)
    prose = lambda n: [f"w{r.randrange(3000)}" for _ in range(n)]
    items = {1: prose(2000), 2: prose(300), 3: ["again"] * 250}
    docs = {1: prose(700) + items[1] + prose(2500), 2: ["again"] * 5000, 3: prose(10) + items[2][:290]}
    made = lambda x, kind: spark.createDataFrame([(i, " ".join(w)) for i, w in x.items()], kind)
    got = decontaminate.find_passages(made(docs, "doc_id long, text string"), made(items, "item_id long, text string")).collect()
    assert {(x.doc_id, x.item_id, x.first_word) for x in got} == {(1, 1, 700), (2, 3, 0), (3, 2, 10)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f g h i j")], "item_id long, text string")
    assert decontaminate.find_passages(docs, items.limit(0)).count() == 0
    assert decontaminate.find_passages(docs.limit(0), items).count() == 0
    assert decontaminate.find_passages(docs, items).count() == 1
