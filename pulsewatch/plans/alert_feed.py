"""Reports on the alert topic: volume by key, kind, day and minute; display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import alerts as al
from pulsewatch.functions.timecols import MS_PER_MINUTE, floor_ms, ms_to_timestamp, utc_date
from pulsewatch.plans import common
from pulsewatch.sources import landing

STORM_MIN_ALERTS = 5



# DuckDB statement of the display text over the landed alert_log view.
ALERT_PREFIX_SQL = """
SELECT 'ALERT:' || value AS line FROM alert_log
"""


def _total(count: Column) -> Column:
    """Sum of reported counts; NULL if it exceeds 64 bits, as alerts may report anything."""
    return F.sum(count.cast("decimal(38,0)")).try_cast("bigint")


def alert_key_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert key: alerts, first/last alert time, missing-event alerts and the events they report."""
    rows = common.alert_rows(spark, tables_dir)
    return rows.groupBy("key").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("alert").startswith(al.MISSING_EVENT + al.COUNT_SEPARATOR)).alias("missing_event_alerts"),
        _total(al.missing_event_count("alert")).alias("reported_events"),
    )


def alert_kind_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and alert kind: alerts, alerts with a count, and the summed counts."""
    rows = common.alert_rows(spark, tables_dir).where(F.col("timestamp").isNotNull() & F.col("alert").isNotNull())
    n = al.alert_count("alert")
    return rows.groupBy(utc_date("timestamp").alias("day"), al.alert_kind("alert").alias("kind")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(n).alias("counted"),
        _total(n).alias("total_count"),
    )


def alert_rate_per_minute(spark: SparkSession, tables_dir: str, storm_min_alerts: int = STORM_MIN_ALERTS) -> DataFrame:
    """Alerts per UTC minute of their timestamp, distinct keys, and a storm flag."""
    rows = common.alert_rows(spark, tables_dir).where(F.col("timestamp").isNotNull())
    per_minute = rows.groupBy(floor_ms("timestamp", MS_PER_MINUTE).alias("_m")).agg(
        F.count(F.lit(1)).alias("alerts"), F.countDistinct("key").alias("keys")
    )
    return per_minute.select(
        ms_to_timestamp("_m").alias("minute"),
        F.col("alerts").cast("bigint").alias("alerts"),
        F.col("keys").cast("bigint").alias("keys"),
        (F.col("alerts") >= storm_min_alerts).alias("storm"),
    )


def alert_prefix(spark: SparkSession, tables_dir: str, prefix: str = al.DISPLAY_PREFIX) -> DataFrame:
    """Every alert row as display text: the prefix, then the value as stored (NULL stays NULL)."""
    return landing.alert_log(spark, tables_dir).select(al.prefixed("value", prefix).alias("line"))
