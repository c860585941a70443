"""The events and alerts tables: date-partitioned Parquet with retention applied on read.

The streaming ingest jobs write the tables through Spark's file sink, which
lists its files in ``_spark_metadata``; deleting old partitions under it
would break readers. Retention is therefore logical: the views filter on the
time column, and also on the ``date`` partition column so the scan prunes
whole partitions. :func:`rewrite_retained` compacts the surviving rows into a
new location when the old ones should really go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.functions.timecols import MS_PER_DAY, utc_date

# Retention of the tables, in days: events 7, alerts 30.
EVENTS_RETENTION_DAYS = 7
ALERTS_RETENTION_DAYS = 30

EVENTS_SCHEMA = "topic_partition int, record_offset bigint, type string, message string, timestamp bigint, date date"
ALERTS_SCHEMA = "topic_partition int, record_offset bigint, key string, alert string, timestamp bigint, date date"


def retained(table: DataFrame, as_of_ms: int, days: int) -> DataFrame:
    """Rows with ``timestamp >= as_of - days`` (cutoff kept, later rows kept, NULL and -1 never).

    The extra predicate on ``date`` is implied by the first one; it lets the
    scan skip every date partition wholly before the cutoff.
    """
    cutoff = as_of_ms - days * MS_PER_DAY
    return table.where(
        (F.col("date") >= utc_date(F.lit(cutoff))) & (F.col("timestamp") >= F.lit(cutoff)) & (F.col("timestamp") >= 0)
    )


def read_events_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EVENTS_SCHEMA).parquet(path)


def read_alerts_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ALERTS_SCHEMA).parquet(path)


def register_retained_views(spark: SparkSession, events: DataFrame, alerts: DataFrame, as_of_ms: int) -> None:
    """Register views ``events`` and ``alerts`` that apply retention, for ad hoc SQL."""
    retained(events, as_of_ms, EVENTS_RETENTION_DAYS).createOrReplaceTempView("events")
    retained(alerts, as_of_ms, ALERTS_RETENTION_DAYS).createOrReplaceTempView("alerts")


def rewrite_retained(spark: SparkSession, table_path: str, new_path: str, as_of_ms: int,
                     days: int = EVENTS_RETENTION_DAYS, view: str = "events") -> DataFrame:
    """Write only the rows inside retention to ``new_path`` (partitioned by date) and point ``view`` at it.

    The source folder, including a streaming sink's ``_spark_metadata``, is
    left untouched.
    """
    kept = retained(read_events_table(spark, table_path), as_of_ms, days)
    # Dealt by date into files of the size that adaptive execution aims at.
    kept.hint("rebalance", "date").write.mode("errorifexists").partitionBy("date").parquet(new_path)
    out = read_events_table(spark, new_path)
    out.createOrReplaceTempView(view)
    return out


# Partitions that are named one by one in a merge; rows that touch more of them are held against the whole table.
MOST_PARTITIONS = 1000


def touched_partitions(table: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """The part of a partitioned table that can hold any of ``rows``, by literal values that the scan prunes with."""
    touched = rows.select(*columns).distinct().limit(MOST_PARTITIONS + 1).collect()
    if len(touched) > MOST_PARTITIONS:
        return table
    first, *others = columns
    found = F.lit(False)
    for value in {r[first] for r in touched}:
        here = F.col(first).isNull() if value is None else F.col(first) == F.lit(value)
        for c in others:
            values = {r[c] for r in touched if r[first] == value}
            some = F.col(c).isin([v for v in values if v is not None])
            here = here & (some | F.col(c).isNull() if None in values else some)
        found = found | here
    return table.where(found)


def insert_new(rows: DataFrame, path: str, schema: str, record_id: list[str], partition_by: list[str]) -> int:
    """Append the rows whose ``record_id`` the table does not hold yet and return their number.

    A record must always fall into the same partition: only partitions that ``rows`` touch are read and get new
    files. A load that is run again, or overlaps with another, adds nothing. ``rows`` are read several times: store
    them first if they take long to compute.
    """
    spark = rows.sparkSession
    if session.exists(spark, path):
        table = touched_partitions(spark.read.schema(schema).parquet(path), rows, partition_by)
        # Stored before the table is written to, which the search reads.
        rows = rows.repartition(session.parts_for(rows), *record_id)
        rows = session.store(rows.join(table.select(*record_id), record_id, "left_anti"), "new-rows")
    rows.write.mode("append").partitionBy(*partition_by).parquet(path)
    return rows.count()
