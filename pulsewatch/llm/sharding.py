"""Shards by a hierarchical weighted hash tree: region, then rack, then shard.

At each level every child draws a number from the row's key and its own name,
scaled by its weight, and the smallest wins: children get shares in proportion
to their weights. A changed weight only moves rows into or out of the subtree
that it belongs to; all other draws stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.llm import tables
from pulsewatch.session import store

# (region, rack, shard number, weight)
Tree = list[tuple[str, str, int, float]]
BUCKETS = 1024  # parts of a shard numbered side by side


def even_tree(shards: int = 16, founded: int = 16, per_rack: int = 4, per_region: int = 8) -> Tree:
    """Equal shards: the first ``founded`` ones fill racks and regions, each later one has a region of its own.

    So one more shard draws rows from everywhere, and no row moves between the others.
    """
    first = [(f"region{s // per_region}", f"rack{s // per_rack}", s, 1.0) for s in range(min(shards, founded))]
    return first + [(f"region-of-{s}", f"rack-of-{s}", s, 1.0) for s in range(founded, shards)]


def _draw(key: Column, children: Column) -> Column:
    """The child that wins the weighted draw."""
    part = lambda c: (F.shiftrightunsigned(F.xxhash64(key, c["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return F.array_min(F.transform(children, lambda c: F.struct((-F.ln(part(c)) / c["weight"]).alias("time"), c["name"].alias("name"))))["name"]


def _children(weights: dict[str, float]) -> Column:
    return F.array(*[F.struct(F.lit(n).alias("name"), F.lit(float(w)).alias("weight")) for n, w in sorted(weights.items())])


def assign(df: DataFrame, key: str, tree: Tree, into: str = "shard") -> DataFrame:
    """Add the shard number of every row; the key and the tree alone decide. NULL keys share one shard."""
    levels: dict[str, dict[str, float]] = {}
    for region, rack, shard, weight in tree:
        path = ["", region, f"{region}/{rack}", f"{region}/{rack}/{shard}"]
        for above, node in zip(path, path[1:]):
            levels.setdefault(above, {}).setdefault(node, 0.0)
            levels[above][node] += weight
    below = F.create_map(*[x for n, c in levels.items() if n for x in (F.lit(n), _children(c))])
    out = df.withColumn("_at", _draw(F.col(key), _children(levels[""])))
    for _ in range(2):
        out = out.withColumn("_at", _draw(F.col(key), F.element_at(below, F.col("_at"))))
    return out.withColumn(into, F.element_at(F.split("_at", "/"), -1).cast("int")).drop("_at")


def number_rows(df: DataFrame, shard: str, spread: list[str], into: str = "slot") -> DataFrame:
    """Number each shard's rows from 0 without gaps, in parts, so that no task holds a whole shard."""
    parts = store(df.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(BUCKETS)).cast("int")), "shards")
    sizes = parts.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = store(sizes.select(shard, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")), "shard-parts")
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(*spread)) - 1
    numbered = parts.withColumn("_place", place).join(starts, [shard, "_part"])
    return numbered.withColumn(into, (F.col("_start") + F.col("_place")).cast("long")).drop("_part", "_place", "_start")


def shard_documents(docs: DataFrame, shards: int = 16, founded: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard) for every document.

    The law is ``key``: id and shard count decide. ``size`` is the text's UTF-8
    length plus 1, a NULL text counting as empty. ``slot`` numbers the rows of a
    shard; ``grown_shard`` is the shard if there were one more. ``founded`` is the
    number of shards that the corpus began with, and stays the same as shards are added.
    """
    data = F.coalesce(F.col(text), F.lit(""))
    d = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(data) + 1).cast("long").alias("size"),
        F.crc32(data.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    if shards < founded:
        raise ValueError("founded is the number of shards at the start; it can't exceed their number now")
    d = assign(assign(d, "doc_id", even_tree(shards, founded)), "doc_id", even_tree(shards + 1, founded), "grown_shard")
    d = number_rows(d, "shard", ["doc_id", "text_crc32", "size"])
    return d.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents of the corpus in 16 shards."""
    return shard_documents(tables.read(spark, tables_dir, "documents"))
