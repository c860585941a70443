"""Near-duplicates by SimHash: an inverted index over fingerprint bytes with count filtering.

Two 64-bit fingerprints that differ in at most d bits differ in at most d of
their 8 bytes, so they share at least 8 - d bytes at the same positions. The
index lists fingerprints under combinations of positional bytes, chosen so
that any 8 - d shared positions contain one whole combination: a list then
holds only fingerprints that already share several bytes, and stays short.
Pairs that meet in a list have their shared bytes counted, pairs below the
guaranteed count are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.operators.graph import connected_components
from pulsewatch.session import ship_by_value, store

ship_by_value(__name__)

HASH_SEED = 42
BLOCK = 1 << 16  # shingles whose bits are counted at once, to bound memory for very long texts
DENSE = 1000  # fingerprints of one list beyond which they meet at nearby values, not pairwise


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit fingerprint, signed: a bit is set if it is set in over half the shingle hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: ASCII case and white space only
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    n, counts, part = 0, np.zeros(64, np.int64), []

    def add() -> None:
        bits = np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64)
        np.add(counts, bits.sum(0, dtype=np.int64), out=counts)

    for s in shingles:
        part.append(xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED))
        n += 1
        if len(part) == BLOCK:
            add()
            part.clear()
    if part:
        add()
    return int(np.packbits(2 * counts > n).view(">i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Fingerprint column; a text without words, or NULL, gives 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t, shingle)).astype("int64")

    return of(text)


def byte_groups(max_distance: int) -> list[int]:
    """Masks of positional byte combinations: one lies within any 8 - max_distance positions."""
    shared = 8 - max_distance
    size = max(shared - 1, 1)
    open_sets = set(combinations(range(8), shared))
    groups = []
    while open_sets:
        best = max(combinations(range(8), size), key=lambda g: sum(set(g) <= set(s) for s in open_sets))
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
        groups.append(sum(0xFF << 8 * p for p in best))
    return [m - (1 << 64) if m >> 63 else m for m in groups]


def _near_masks(max_distance: int) -> list[int]:
    """All bit patterns of up to half the distance, rounded up."""
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    return [sum(c) for k in range((max_distance + 1) // 2 + 1) for c in combinations(bits, k)]


def links(prints: DataFrame, max_distance: int = 3, dense: int = DENSE) -> DataFrame:
    """Edges (src, dst) between distinct fingerprints ``fp``, enough to connect all within the distance.

    Lists of up to ``dense`` fingerprints are compared pairwise. In a longer
    list every fingerprint visits the values near it, and those that meet at
    one are linked to one of them: two fingerprints within the distance always
    meet halfway, and each link made is a true one, so the groups are the same
    while the work grows only with the length of the list.
    """
    masks = F.array(*[F.lit(m) for m in byte_groups(max_distance)])
    listed = prints.select("fp", F.explode(masks).alias("mask")).withColumn("shared", F.col("fp").bitwiseAND(F.col("mask")))
    sizes = listed.groupBy("mask", "shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    lists = store(listed.join(sizes, ["mask", "shared"]), "simhash-lists")
    short, long = lists.where(F.col("n") <= dense), lists.where(F.col("n") > dense)

    a, b = short.alias("a"), short.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    equal_bytes = sum(F.when(differ.bitwiseAND(F.lit(m)) == 0, 1).otherwise(0) for m in _byte_masks())
    same_list = (F.col("a.mask") == F.col("b.mask")) & (F.col("a.shared") == F.col("b.shared"))
    near = (F.col("a.fp") < F.col("b.fp")) & (equal_bytes >= 8 - max_distance) & (F.bit_count(differ) <= max_distance)
    pairs = a.join(b, same_list & near).select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst"))
    if long.isEmpty():
        return pairs.distinct()

    # Both ends keep the listed bytes, so only the other bits can differ.
    steps = F.filter(F.array(*[F.lit(m) for m in _near_masks(max_distance)]), lambda m: m.bitwiseAND(F.col("mask")) == 0)
    visits = long.select("mask", "fp", F.explode(steps).alias("step"))
    visits = visits.withColumn("at", F.col("fp").bitwiseXOR(F.col("step")))
    close = F.bit_count("step") <= max_distance // 2
    hosts = visits.groupBy("mask", "at").agg(F.min(F.when(close, F.col("fp"))).alias("src"), F.count(F.lit(1)).alias("n"))
    met = visits.join(hosts.where("n > 1 AND src IS NOT NULL"), ["mask", "at"]).where("src <> fp")
    return pairs.unionByName(met.select("src", F.col("fp").alias("dst"))).distinct()


def _byte_masks() -> list[int]:
    return [0xFF << 8 * p for p in range(7)] + [-(1 << 56)]


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``fingerprint`` has 16 hex digits; ``component_id`` is the smallest id of
    all documents reachable over fingerprints at most ``max_distance`` bits
    apart. Documents without words share fingerprint zero and are linked like
    any other. Rows that repeat an id stay; a group whose ids are all NULL has
    a NULL component. Groups of copies count once in the search.
    """
    d = store(tables.small_batches(docs).select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "simhash")
    prints = store(d.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    groups = connected_components(d.sparkSession, links(prints, max_distance))
    linked = prints.join(groups.withColumnRenamed("vertex", "fp"), "fp", "left").withColumn("root", F.coalesce("component", "fp"))
    smallest = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = linked.join(smallest, "root").select("fp", "component_id")
    hexed = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return d.join(labels, "fp").select("doc_id", hexed.alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the whole corpus."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
