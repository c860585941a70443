"""Round trips, and sampled segmentations against their exact probabilities."""

from __future__ import annotations

import os
from collections import Counter

from pulsewatch.llm import pieces

TEXTS = [None, "", " ", "  a  b ", "Hello world\n\n\tx", "▁ literal ▁mark", "😀é́ ß\x00\r\n", "x" * 5000, "the " * 3000, "<s> </s> <unk> <0x41>", "ab\xa0cd　"]


def test_round_trip(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no key", ""), (3, TEXTS[3], "repeated")]
    encoded = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string, pieces string"))
    got = pieces.decode(encoded, into="again").collect()
    assert len(got) == len(rows)
    for x in got:
        assert x.again == x.text and x.lossless == (None if x.text is None else True)
        assert x.n_pieces == (None if x.text is None else len(x.pieces))
    assert len({tuple(x.pieces) for x in got if x.doc_id == 3}) == 1
    again = {x.doc_id: x.pieces for x in encoded.repartition(3).collect()}
    assert all(again[x.doc_id] == x.pieces for x in got)
    assert pieces.encode(encoded.select("doc_id", "text").limit(0)).count() == 0


def test_draws_follow_the_lattice():
    p = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), 0.5)

    def ways(rest):
        if not rest:
            yield (), 1.0
        for n in range(1, len(rest) + 1):
            if (found := p.vocabulary.get(rest[:n])) is not None:
                for ids, weight in ways(rest[n:]):
                    yield (found, *ids), p.weight[found] * weight

    for word in (" there", " internationalised", "      "):
        weights = dict(ways(word))
        total, n = sum(weights.values()), 20_000
        drawn = Counter(tuple(x.tolist()) for x in p.encode([word] * n, range(n)))
        assert set(drawn) <= set(weights)
        for ids, w in weights.items():
            assert abs(drawn[ids] / n - w / total) < 0.02


def test_neighbours_do_not_matter(monkeypatch):
    p = pieces.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL), 1.0)
    texts = ["a b", None, "", "tail 😀", " x" * 70]
    together = p.encode(texts, range(5))
    for i, t in enumerate(texts):
        alone = p.encode([t], [i])[0]
        assert (alone is None and together[i] is None) or alone.tolist() == together[i].tolist()
    monkeypatch.setattr(pieces, "PART", 7)
    assert [None if x is None else p.decode(x) for x in p.encode(texts, range(5))] == texts
