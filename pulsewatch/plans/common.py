"""Inputs shared by the plans: heartbeats, decoded events and alerts, attempts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.functions import delivery as dl
from pulsewatch.functions.keys import source_key
from pulsewatch.functions.timecols import epoch_ms
from pulsewatch.operators import records
from pulsewatch.sources import landing


def heartbeats(spark: SparkSession, tables_dir: str, key: Column | None = None) -> DataFrame:
    """Every landed event row as one heartbeat: (key, ms).

    Repeated rows, NULL and non-JSON values all count: the detector never
    looks at the value. ``key`` defaults to the source, 'all' when missing.
    """
    hb = landing.heartbeat_log(spark, tables_dir)
    key_col = source_key("source") if key is None else key
    return hb.select(key_col.alias("key"), epoch_ms("arrival_time").alias("ms"))


def source_heartbeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heartbeats of rows that name a source: (key, ms); keyless rows left out."""
    hb = landing.heartbeat_log(spark, tables_dir)
    return hb.where(F.col("source").isNotNull()).select(
        F.col("source").alias("key"), epoch_ms("arrival_time").alias("ms")
    )


def event_rows(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("source", "arrival_time")) -> DataFrame:
    """Decoded events, one per broker record, defaults applied (the events table rows + ``keep``)."""
    session.prepare(spark)
    hb = landing.heartbeat_log(spark, tables_dir)
    return records.decode_events(records.distinct_records(hb), keep=keep)


def alert_rows(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded alerts, one per broker record, no defaults (the alerts table rows + ``keep``)."""
    session.prepare(spark)
    al = landing.alert_log(spark, tables_dir)
    return records.decode_alerts(records.distinct_records(al), keep=keep)


def alert_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per broker record of the alert topic: (topic_partition, record_offset, arrival_time)."""
    al = landing.alert_log(spark, tables_dir)
    return al.groupBy(*landing.RECORD_ID).agg(F.min("arrival_time").alias("arrival_time"))


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery attempts with a boolean ``sent``."""
    return landing.delivery_log(spark, tables_dir).withColumn("sent", dl.is_sent())


def normalized_type(type_col: str = "type") -> Column:
    """Event type with outer blanks (space, tab, newline) removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(type_col), r"^[ \t\n]+|[ \t\n]+$", ""))


def is_error(type_col: str = "type") -> Column:
    return normalized_type(type_col) == "error"
