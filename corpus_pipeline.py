"""From raw documents to training pieces: each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.llm import decontaminate, pieces, quality, secrets, simhash, tables
from pulsewatch.session import store

ROW = "_row"


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.judge(docs).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows, ROW).select(F.col("doc_id").alias(ROW), "component_id")
    groups = store(groups.join(rows.select(ROW, "doc_id"), ROW), "pipeline-groups")
    firsts = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW].alias(ROW))
    return _without(rows, groups.join(firsts, ROW, "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    rows = _numbered(docs)
    found = decontaminate.find_passages(rows, tables.read(spark, tables_dir, "benchmark"), ROW)
    return _without(rows, found.select(F.col("doc_id").alias(ROW)))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their secrets replaced."""
    clean = secrets.redact(docs, secrets.train(spark, secrets.labelled_findings()))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def cut_into_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids in place of the text, which decoding gives back."""
    return pieces.encode(docs).drop("text")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, as ids may be NULL or repeat; stored, so that it stays the same."""
    return store(docs.withColumn(ROW, F.monotonically_increasing_id()), "pipeline-rows")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    # Stored, the list has a known size: Spark broadcasts it only while it is small.
    return rows.join(store(found.select(ROW).distinct(), "dropped"), ROW, "left_anti").drop(ROW)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("piece encoding", cut_into_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = tables.read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), "pipeline")
    return docs
