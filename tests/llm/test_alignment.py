"""Token alignment against whole texts encoded by both tokenizers, and counts against a plain count."""

from __future__ import annotations

import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from pulsewatch.llm import alignment


def aligned(texts):
    """Per text its tokens, groups and links, from the encoded whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_MODEL))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_MODEL))
    letters = alignment._byte_letters()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelled_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
        spelled_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(spelled_a) != (" " + text).encode() or b"".join(spelled_b) != (" " + text).encode():
            yield 0, 0, "", []
            continue
        groups, links, i, j, left, right = [], [], 0, 0, 0, 0
        start = (0, 0)
        while i < len(ids_a) or j < len(ids_b):
            if left <= right:
                left, i = left + len(spelled_a[i]), i + 1
            else:
                right, j = right + len(spelled_b[j]), j + 1
            if left == right:
                groups.append(",".join(map(str, ids_a[start[0] : i])) + "|" + ",".join(map(str, ids_b[start[1] : j])))
                links.append((ids_a[i - 1], ids_b[j - 1]))
                start = (i, j)
        yield len(ids_a), len(ids_b), ";".join(groups), links


ODD = [None, "", " ", "  two  spaces ", "tab\t and\n\n new line\r\n", "▁ mark", "a▁b", "<|endoftext|> <s> </s> <unk> <0x41>", "😀é́ ß\x00 \x1c x\xa0 y　z",
       "it's we'll 12 345,6 ...!? ", "x" * 3000 + " end", "the " * 5000, "  a \x85 b", "漢字かな 漢字"]


def test_same_as_whole_texts(spark, sf001):
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "the end", ""), (3, texts[3], "repeated")]
    want = list(aligned([t for _, t, _ in rows]))
    count = Counter(link for w in want for link in w[3])
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    expect = Counter(
        (doc_id, n_a, n_b, len(links), len(links), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links), groups)
        for (doc_id, _, _), (n_a, n_b, groups, links) in zip(rows, want, strict=True)
    )
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(5)
    assert Counter(tuple(r) for r in alignment.align_tokenizers(docs).drop("text").collect()) == expect
    assert alignment.align_tokenizers(docs.limit(0)).count() == 0
