"""Exact duplicates, looked up in a perfect hash over the digests of known texts.

The index has parts, each with a perfect hash over some thousand digests. The
slot of a digest holds the whole digest, which is compared byte by byte, and
says which row of its text stays. Rows meet the part that their digest belongs
to; the rows of a part with a frequent text are dealt over several tasks, each
with a copy of the part. Texts that the index doesn't know are grouped among
themselves, by an index of their own, which can join the first one.
"""

from __future__ import annotations

import pickle
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import perfect_hash, tables
from pulsewatch.session import ship_by_value, store

ship_by_value(__name__)

PART = 4096  # digests of a part of the index, and rows that meet it in one task, on average
INDEX = "part bigint, parts bigint, hash binary, digests binary, keep_id array<string>, keep_row array<bigint>, group_size array<bigint>"


def _keys(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint64).reshape(-1, 4)


def digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, row, digest): a number for each row and the SHA-256 of its text, A-Z lower-cased; NULL counts as empty."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    found = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.unhex(F.sha2(plain, 256)).alias("digest"))
    return store(found, "digests")


def build_index(rows: DataFrame) -> DataFrame:
    """The index over the distinct digests of ``rows``, with a row for each part.

    Of equal texts the row with the largest doc_id stays, one of them if several
    have it; rows without an id come last. Ids are kept as strings, whatever their type.
    """
    last = F.max(F.struct("doc_id", "row"))
    groups = store(rows.groupBy("digest").agg(last.alias("last"), F.count(F.lit(1)).alias("group_size")), "distinct-digests")
    parts = groups.count() // PART + 1

    def build(key: tuple, slots: pd.DataFrame) -> pd.DataFrame:
        keys = _keys(b"".join(slots["digest"]))
        found = perfect_hash.build(keys)
        slots = slots.iloc[np.argsort(perfect_hash.numbers(found, keys))]
        held = {c: [slots[c].tolist()] for c in ("keep_id", "keep_row", "group_size")}
        return pd.DataFrame({"part": [key[0]], "parts": [parts], "hash": [pickle.dumps(found)], "digests": [b"".join(slots["digest"])], **held})

    slots = groups.select("digest", F.col("last.doc_id").cast("string").alias("keep_id"), F.col("last.row").alias("keep_row"), "group_size")
    part = F.pmod(F.xxhash64("digest"), F.lit(parts)).alias("part")
    return store(slots.groupBy(part).applyInPandas(build, INDEX), "digest-index")


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Add keep_id, keep_row and group_size as the index has them; NULL where it doesn't know the digest.

    Ids come back as strings.
    """
    known = index.select("parts").first()
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("digest"), F.lit(known.parts if known else 1)))
    # Parts that many rows ask for are searched by several tasks.
    crowded = dealt.groupBy("part").agg(F.floor(F.count(F.lit(1)) / (2 * PART)).alias("more")).where("more > 0")
    crowded = store(crowded, "crowded-parts")
    more = F.coalesce("more", F.lit(0))
    dealt = dealt.join(crowded, "part", "left").withColumn("share", F.pmod("row", more + 1))
    copies = index.join(crowded, "part", "left").withColumn("share", F.explode(F.sequence(F.lit(0).cast("bigint"), more)))

    def search(asked: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        answers = {c: np.full(len(asked), None, object) for c in ("keep_id", "keep_row", "group_size")}
        if len(part) and len(asked):
            slots, keys = part.iloc[0], _keys(b"".join(asked["digest"]))
            at = perfect_hash.numbers(pickle.loads(slots["hash"]), keys)
            same = np.flatnonzero((at >= 0) & (_keys(slots["digests"])[at] == keys).all(1))
            for c, values in answers.items():
                values[same] = np.array(slots[c], object)[at[same]]
        return asked[["doc_id", "row", "digest"]].assign(**answers)

    asked = dealt.select(F.col("doc_id").cast("string").alias("doc_id"), "row", "digest", "part", "share")
    return asked.groupBy("part", "share").cogroup(copies.groupBy("part", "share")).applyInPandas(
        search, "doc_id string, row bigint, digest binary, keep_id string, keep_row bigint, group_size bigint"
    )


def find_copies(docs: DataFrame, history: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every document, copies included.

    Texts are equal if they are the same after lower-casing A-Z. Of equal texts,
    the row with the largest doc_id stays; if several rows have it, one of them
    does. A NULL text counts as empty. With the index of an earlier corpus as
    ``history``, texts that it knows are all removed in favour of its row, and
    group_size is the size of the group there.
    """
    rows = digests(docs, doc_id, text)
    of_type = dict(rows.dtypes)["doc_id"]
    parts = []
    if history is not None:
        found = store(look_up(rows, history), "history-answers")
        parts.append(found.where("keep_row IS NOT NULL").withColumn("kept", F.lit(False)))
        rows = found.where("keep_row IS NULL").select("doc_id", "row", "digest")
    parts.append(look_up(rows, build_index(rows.withColumn("doc_id", F.col("doc_id").cast(of_type)))).withColumn("kept", F.col("row") == F.col("keep_row")))
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return found.select(
        F.col("doc_id").cast(of_type).alias("doc_id"),
        F.col("keep_id").cast(of_type).alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return find_copies(tables.read(spark, tables_dir, "documents"))


# One row per document: of texts equal but for the case of A-Z, the largest doc_id stays.
DOCUMENT_COPIES_SQL = """
WITH d AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
