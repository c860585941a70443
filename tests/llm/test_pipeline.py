"""The corpus pipeline on documents whose fate is known. The credential is made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from pulsewatch.llm import pieces

TOKEN = "9b0b3c6a43eb78aa99cbd7049c572391524f37a8"  # made up


def test_known_documents(spark, tmp_path):
    r = random.Random(8)
    prose = lambda n: " ".join(f"word{r.randrange(9999)}" for _ in range(n))
    item, copied = prose(40), prose(200)
    texts = {i: prose(100) for i in range(30)}
    texts |= {100: None, 101: "", 102: "short", 103: "junk### " * 50, 104: copied, 105: copied, 106: copied + " end"}
    texts |= {107: prose(60) + "\n" + item + "\n" + prose(60), 108: prose(60) + f' token = "{TOKEN}" ' + prose(20)}
    rows = [(i, t, "en" if i % 9 else None, "web", len(t or "")) for i, t in texts.items()]
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, docs).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = pieces.decode(corpus_pipeline.run(spark, str(tmp_path))).collect()
    got = {x.doc_id: x.text for x in out}
    assert len(out) == len(got) and set(got) == {*range(30), 104, 108}
    assert all(got[i] == texts[i] for i in [*range(30), 104]) and all(x.lossless for x in out)
    assert got[108] == texts[108].replace(TOKEN, "[secret]")


def test_rows_are_dropped_one_by_one(spark, tmp_path):
    """Ids that are NULL or repeat neither save a row nor drop another."""
    r = random.Random(5)
    prose = lambda n: " ".join(f"word{r.randrange(9999)}" for _ in range(n))
    item, copied, twice, clean = prose(40), prose(200), prose(200), prose(100)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    made = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    docs = made([(None, copied), (None, copied), (3, copied), (4, twice), (4, twice), (4, clean)])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, kept)) == sorted([(3, copied), (4, twice), (4, clean)])
    docs = made([(None, prose(50) + " " + item), (None, copied), (4, item + " " + prose(50)), (4, clean)])
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path)).collect()
    assert {tuple(x) for x in kept} == {(None, copied), (4, clean)} and len(kept) == 2


def test_stages_take_an_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() == 0
        docs = out if "text" in out.columns else docs
