"""Groups of repeated paragraphs against comparing all pairs."""

from __future__ import annotations

import random
from itertools import combinations

from pulsewatch.llm import passages


def test_groups_match_all_pairs(spark):
    r = random.Random(9)
    prose = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    lines, docs = [], {0: None, 1: "", 2: "short\nshort\nshort"}
    for g in range(12):
        base = prose(r.randrange(50, 120))
        for _ in range(r.randrange(1, 8)):  # chains of edits: the ends of a group may differ much
            lines.append(" ".join(base))
            base = base[r.randrange(3) :] + prose(r.randrange(4))
    lines += [" ".join(prose(29)), " ".join(["again"] * 9000), lines[0].upper() + " \t", lines[3]]
    for line in lines:
        docs[len(docs)] = " ".join(prose(5)) + "\n" + line + "\n"
    got = passages.repeated_passages(spark.createDataFrame([(i, t, "clash") for i, t in docs.items()], "doc_id long, text string, line string")).collect()
    sets = {i: set(passages.shingles(t.split("\n")[1]).tolist()) for i, t in docs.items() if i > 2 and len(t.split("\n")[1].split()) >= 30}
    root = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = {k: low if v == high else v for k, v in root.items()}
    groups = {i: v for i, v in root.items() if list(root.values()).count(v) > 1}
    assert {x.doc_id: x.first_doc_id for x in got} == groups and len(got) == len(groups)
    assert all(x.removed == (x.doc_id != x.first_doc_id) and x.line == 1 for x in got)


def test_passage_inside_other_text(spark):
    r = random.Random(4)
    prose = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    shared = prose(50)
    texts = ["\n" + prose(60 + 5 * i) + " " + shared + " " + prose(40) for i in range(20)] + [prose(200), shared[: len(shared) // 2] + " " + prose(90)]
    got = {x.doc_id: x for x in passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sorted(got) == list(range(20)) and [i for i, x in got.items() if not x.removed] == [0]
    for i, x in got.items():
        assert (x.first_doc_id, x.first_line, x.line) == (0, 1, 1)
        assert 60 + 5 * i <= x.from_word and x.from_word + x.n_words <= 110 + 5 * i and x.n_words >= 40


def test_first_copy_of_a_group_loses_passages_that_stood_earlier(spark):
    r = random.Random(5)
    prose = lambda n: " ".join(f"w{r.randrange(5000)}" for _ in range(n))
    shared = prose(60)
    repeated = f"{prose(70)} {shared} {prose(70)}"
    texts = [f"{prose(90)} {shared} {prose(20)}", repeated, repeated]
    got = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    whole = {(x.doc_id, x.first_doc_id, x.removed) for x in got if x.n_words == 200}
    assert whole == {(1, 1, False), (2, 1, True)}
    assert {(x.doc_id, x.first_doc_id, x.removed) for x in got if x.n_words < 200} == {(0, 0, False), (1, 0, True)}


def test_passage_over_short_lines(spark):
    r = random.Random(8)
    prose = lambda n: [f"w{r.randrange(5000)}" for _ in range(n)]
    shared, texts = prose(64), []
    for i, sizes in enumerate([(7, 25, 25, 3, 4), (20, 20, 24), (64,)]):
        cut = [" ".join(shared[sum(sizes[:k]) : sum(sizes[: k + 1])]) for k in range(len(sizes))]
        texts.append("\n\n".join([" ".join(prose(12 + i)), *cut, " ".join(prose(9))]))
    docs = [(None, texts[0]), (5, texts[1]), (5, texts[2])]
    found = {}
    for x in passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect():
        assert x.removed == (x.doc_id is not None) and x.first_doc_id is None
        words = texts[0 if x.doc_id is None else 2 if x.n_words > 24 else 1].split("\n")[x.line].split()
        assert set(words[x.from_word :][: x.n_words]) <= set(shared)
        found[x.doc_id] = found.get(x.doc_id, 0) + x.n_words
    assert 44 <= found[None] <= 64 and 88 <= found[5] <= 128


def test_short_lines_repeat_if_equal(spark):
    r = random.Random(6)
    lines = [" ".join(f"w{r.randrange(5000)}" for _ in range(n)) for n in (7, 8, 12, 29)]
    texts = ["\n".join(r.choice([x, x.upper(), x.replace(" ", " \t")]) for x in r.choices(lines, k=3)) for _ in range(30)]
    first, expected = {}, {}
    for i, text in enumerate(texts):
        for j, line in enumerate(text.split("\n")):
            if len(line.split()) >= 8:
                expected[i, j] = first.setdefault(tuple(line.lower().split()), (i, j))
    found = passages.repeated_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("from_word = 0").collect()
    assert {(x.doc_id, x.line): (x.first_doc_id, x.first_line) for x in found if x.removed} == {k: v for k, v in expected.items() if k != v}


def test_near_copies_edited_at_different_places_are_not_all_compared(spark, monkeypatch):
    r, compared, verified = random.Random(3), [], passages._verified
    base = [f"w{i}" for i in range(100)]
    docs = []
    for i in range(300):  # made-up edits: most pairs are a little less similar than asked for
        words = list(base)
        for place in r.sample(range(5, 95), r.choice([1, 2, 2, 3])):
            words[place] = f"edit{i}at{place}"
        docs.append((i, " ".join(words)))
    monkeypatch.setattr(passages, "_verified", lambda pairs, *a: compared.append(pairs.distinct().count()) or verified(pairs, *a))
    got = {x.doc_id: x.first_doc_id for x in passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).where("from_word = 0 and n_words = 100").collect()}
    sets, root = [set(passages.shingles(t).tolist()) for _, t in docs], list(range(300))
    for a, b in combinations(range(300), 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if v == high else v for v in root]
    assert got == {i: v for i, v in enumerate(root) if root.count(v) > 1}
    assert sum(compared) < 300 * 299 / 2 / 10


def test_empty_table(spark):
    assert passages.repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert passages.bands_for(0.8) == 14
