"""Quality counts against plain Python, and limits that follow language and source."""

from __future__ import annotations

import random
import re

from pulsewatch.llm import quality

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_counts_match_plain_python(spark):
    r = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b \x0b c\r\nd", "ab " * 40, "x\ny\nx\n\nx", "😀 é" * 9, "a b c d e f g h " * 2]
    texts += [" ".join(r.choice("ab") for _ in range(r.randrange(60))) + r.choice(["", "\n#|", "<p>\n"]) for _ in range(60)]
    texts += [" ".join(str(r.randrange(900)) for _ in range(5000))]
    rows = [(i, t, "en", None, "clash") for i, t in enumerate(texts)]
    got = quality.judge(spark.createDataFrame(rows, SCHEMA), keep=["doc_id"]).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row)[1:7] == counts(texts[row.doc_id]), texts[row.doc_id]
        assert not (row.base_failed and row.kept)


def test_limits_follow_the_source(spark):
    r = random.Random(5)
    prose = lambda mark: " ".join(f"w{r.randrange(10**4)}" + (mark if r.random() < 0.5 else "") for _ in range(50))
    # One source writes with many symbols as a rule, the other doesn't: only the odd one out goes.
    rows = [(i, prose("##"), "en", "code", "") for i in range(250)] + [(1000 + i, prose(""), "en", "news", "") for i in range(250)]
    rows += [(5000, prose("##"), "en", "news", ""), (5001, prose(""), None, None, "")]
    kept = {x.doc_id: x.kept for x in quality.judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(kept) == len(rows)
    assert [i for i, k in kept.items() if not k] == [5000]


def test_empty_table(spark):
    assert quality.judge(spark.createDataFrame([], SCHEMA)).count() == 0
