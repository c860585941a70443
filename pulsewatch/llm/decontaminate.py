"""Benchmark decontamination: rare shingles choose the items to look for, then every place is compared exactly.

An item and a place in a document are compared as bags of 5-word shingles, by
weighted Jaccard similarity. A place that is similar enough lacks only a known
share of the item's shingles, so it has at least one of any larger choice. The
choice are those that fewest documents hold; an item is compared only with
documents that hold one. No similar place is lost by this, wherever it was edited.

For an item, each equal shingle in a document counts for the places that begin
in one interval: up to the shingle itself, and after the last place that has
enough others of its kind. The number of intervals over a place is what it
shares with the item, so one running sum compares all places of a document.

All of it is DataFrame expressions. Documents are exploded with the outer
variant: for the plain one Spark adds a filter on the array's size and computes
the whole array a second time for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import store

SHINGLE = 5
LEAST_WORDS = 7


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words, where letters and digits make a word."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _shingles(words: str) -> Column:
    """Digests of the 5-word shingles, none for a shorter text."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]))


def _rarest(items: DataFrame, hits: DataFrame, min_similarity: float) -> DataFrame:
    """(key, shingle): of each item, the shingles of which every similar place has one, if any document does."""
    spread = hits.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))
    order = Window.partitionBy("key").orderBy(F.coalesce("docs", F.lit(0)), "shingle")
    before = F.coalesce(F.sum("times").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = items.join(spread, "shingle", "left").withColumn("before", before)
    spare = F.col("n") - F.ceil(F.col("n") * min_similarity - 1e-6)
    return ranked.where((F.col("before") <= spare) & F.col("docs").isNotNull()).select("key", "shingle")


def find_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", min_similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): benchmark items that stand in a document, with their best place.

    Searches whole texts, NULL texts as empty. A place is as long as the item,
    and ``first_word``, where its first shared words begin, counts the
    document's words from 0. Items of under 7 words are too short to tell a
    copy from common speech and are never reported; equal items and repeated
    documents are each reported.
    """
    items = benchmark.select(F.col(item_id).alias("item"), word_hashes(F.col(item_text)).alias("words"))
    items = items.where(F.size("words") >= LEAST_WORDS).select("item", F.xxhash64("item", "words").alias("key"), _shingles("words").alias("s")).distinct()
    items = items.select("item", "key", F.size("s").alias("n"), F.explode("s").alias("shingle"))
    # Stored tables have a known size: Spark broadcasts them only while they are small.
    items = store(items.groupBy("item", "key", "n", "shingle").agg(F.count(F.lit(1)).cast("int").alias("times")), "benchmark-items")
    known = store(items.select("shingle").distinct(), "benchmark-shingles")

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), word_hashes(F.col(text)).alias("words"))
    rows = rows.select("row", "doc_id", (F.size("words") - (SHINGLE - 1)).alias("size"), _shingles("words").alias("s"))
    hits = rows.select("row", "doc_id", "size", F.posexplode_outer("s").alias("at", "shingle")).join(known, "shingle")
    hits = store(hits.groupBy("row", "doc_id", "size", "shingle").agg(F.sort_array(F.collect_list("at")).alias("places")), "benchmark-hits")

    pairs = hits.select("row", "shingle").join(_rarest(items, hits, min_similarity), "shingle").select("row", "key").distinct()
    both = pairs.join(items, "key").join(hits, ["row", "shingle"])
    # Of equal shingles, a place counts only as many as the item has.
    since = F.transform("places", lambda at, i: F.struct(at.alias("at"), F.when(i >= F.col("times"), F.get("places", i - F.col("times"))).alias("back")))
    both = both.select("row", "doc_id", "size", "item", "key", "n", F.explode(since).alias("x")).select("*", "x.*")
    begin = F.greatest(F.col("back") + 1, F.col("at") - F.col("n") + 1, F.lit(0))
    change = lambda at, by: F.struct(at.alias("first_word"), F.lit(by).alias("by"))
    changes = F.array(change(begin, 1), change(F.col("at"), 0), change(F.col("at") + 1, -1))
    places = both.select("row", "doc_id", "size", "item", "key", "n", F.explode(changes).alias("x")).select("*", "x.*")
    shared = F.sum("by").over(Window.partitionBy("row", "key").orderBy("first_word"))
    # The best place begins with a shared shingle: moved there from any earlier word, a place loses nothing.
    places = places.withColumn("shared", shared).where("by = 0")
    similarity = F.col("shared") / (F.least("n", F.col("size") - F.col("first_word")) + F.col("n") - F.col("shared"))
    best = places.groupBy("row", "doc_id", "item").agg(F.max(F.struct(similarity.alias("s"), (-F.col("first_word")).alias("f"))).alias("x"))
    return best.where(F.col("x.s") >= min_similarity).select(
        "doc_id", F.col("item").alias("item_id"), (-F.col("x.f")).cast("long").alias("first_word"), F.col("x.s").alias("similarity")
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents of the corpus."""
    return find_passages(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
