"""Building and serving the events and alerts tables in batch.

* :func:`merge_records` loads landed event records into the events table,
  inserting only records the table does not hold yet, so re-runs and
  overlaps with the streaming ingest add nothing; only the date partitions
  that receive new records get new files.
* :func:`backfill_alert_days` re-runs the detector over stored events one
  UTC arrival day at a time. Each day keeps its local runs ("pieces") in a
  store partitioned by day, overwritten when the day is re-run; the alerts
  table is derived from the pieces by joining runs that cross midnight, so
  any order of days and any re-run give each alert once, with its full count.
* :func:`retained_tables_service` serves both tables to SQL with retention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.functions import alerts as al
from pulsewatch.functions.timecols import MS_PER_DAY, floor_ms, utc_date
from pulsewatch.operators import records, sessions
from pulsewatch.plans import common
from pulsewatch.sources import landing, tables

AS_OF_MS = 1_744_675_200_000  # 2025-04-15 00:00:00 UTC


# --------------------------------------------------------------------------- events table merge


QUARANTINE_SCHEMA = "topic_partition int, record_offset bigint, value string, reason string"
RECOVERED = "recovered"  # the reason of a row that takes a record out of quarantine


def merge_records(spark: SparkSession, landed: DataFrame, table_path: str, quarantine_path: str, kind: str = "event") -> int:
    """Insert the decoded records of ``landed`` that ``table_path`` does not hold yet.

    A record's date comes from its own timestamp, so a record always lands
    in the same partition; appending only new records adds files to the
    changed date partitions and leaves every other partition as it was.
    Rejected records go to ``quarantine_path`` the same way. Returns the
    number of inserted rows.
    """
    session.prepare(spark)
    schema = {"event": tables.EVENTS_SCHEMA, "alert": tables.ALERTS_SCHEMA}[kind]
    columns = [c.split()[0] for c in schema.split(", ")]
    # Parsed and stored once, for both tables.
    rows = session.store(records.decode_or_reject(records.distinct_records(landed), kind), "merge-rows")
    inserted = tables.insert_new(rows.where("reason IS NULL").select(*columns), table_path, schema, landing.RECORD_ID, ["date"])
    bad = rows.where("reason IS NOT NULL").select(*landing.RECORD_ID, "value", "reason")
    if session.exists(spark, quarantine_path):
        held = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
        bad = session.store(bad.join(held.select(*landing.RECORD_ID), landing.RECORD_ID, "left_anti"), "quarantine-rows")
    bad.write.mode("append").parquet(quarantine_path)
    return inserted


def recover_quarantined(spark: SparkSession, table_path: str, quarantine_path: str, kind: str = "event") -> DataFrame:
    """Repair quarantined records, move those that now decode to their table, and return what became of each.

    See :func:`pulsewatch.operators.records.decode_repaired` for the repairs. Records enter the table
    first and then leave quarantine through a row with the reason 'recovered', so a run that
    stopped in between can be repeated, and a second run moves nothing.
    Columns: topic_partition, record_offset, recovered, timestamp.
    """
    session.prepare(spark)
    held = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    gone = held.where(F.col("reason") == RECOVERED).select(*landing.RECORD_ID)
    waiting = held.where(F.col("reason") != RECOVERED).join(gone, landing.RECORD_ID, "left_anti")
    found = session.store(records.decode_repaired(waiting, kind), "repaired-records")
    schema = {"event": tables.EVENTS_SCHEMA, "alert": tables.ALERTS_SCHEMA}[kind]
    good = found.where("recovered")
    tables.insert_new(good.select(*[c.split()[0] for c in schema.split(", ")]), table_path, schema, landing.RECORD_ID, ["date"])
    moved = good.select(*landing.RECORD_ID, F.lit(None).cast("string").alias("value"), F.lit(RECOVERED).alias("reason"))
    moved.write.mode("append").parquet(quarantine_path)
    return found.select(*landing.RECORD_ID, "recovered", "timestamp")


def quarantine_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both tables from the landed topics, then recover what they rejected: a row for each rejected record."""
    base = session.scratch_path(spark, "quarantine_recovery")
    found = []
    for kind, topic, landed in (("event", "events", landing.heartbeat_log), ("alert", "alerts", landing.alert_log)):
        merge_records(spark, landed(spark, tables_dir), f"{base}/{topic}", f"{base}/{topic}_quarantine", kind)
        rows = recover_quarantined(spark, f"{base}/{topic}", f"{base}/{topic}_quarantine", kind)
        found.append(rows.select(F.lit(topic).alias("topic"), "*"))
    return found[0].unionByName(found[1])


def events_table_backfill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed event topic into a fresh events table, then load it again.

    The second load must insert nothing; the result is the table after both.
    """
    base = session.scratch_path(spark, "events_backfill")
    landed = landing.heartbeat_log(spark, tables_dir)
    merge_records(spark, landed, f"{base}/events", f"{base}/quarantine")
    merge_records(spark, landed, f"{base}/events", f"{base}/quarantine")
    return tables.read_events_table(spark, f"{base}/events")


# --------------------------------------------------------------------------- alerts backfill


def day_pieces(beats: DataFrame, threshold_ms: int) -> DataFrame:
    """Runs of each key inside each UTC arrival day: key, day_ms, first_ms, last_ms, count.

    The (key, day) pair is the run key, so the bucketed run operator spreads
    even one key's busy day over many tasks.
    """
    kd = beats.select(F.struct("key", floor_ms("ms", MS_PER_DAY).alias("day_ms")).alias("_kd"), "ms")
    runs = sessions.gap_runs(kd, "_kd", "ms", threshold_ms)
    return runs.select(F.col("_kd.key").alias("key"), F.col("_kd.day_ms").alias("day_ms"), "first_ms", "last_ms", "count")


def backfill_alert_days(spark: SparkSession, tables_dir: str, store: str, days_ms: list[int] | None = None,
                        threshold_ms: int = 30) -> None:
    """Recompute the pieces of the given UTC arrival days (all days when None) into ``store``.

    Dynamic partition overwrite replaces exactly those days, so re-running a
    day leaves the store as it was. A whole-history backfill runs all days in
    one job; each day's pieces are the same as when it is run alone.
    """
    beats = common.heartbeats(spark, tables_dir)
    if days_ms is not None:
        beats = beats.where(floor_ms("ms", MS_PER_DAY).isin(list(days_ms)))
    pieces = day_pieces(beats, threshold_ms)
    (
        pieces.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day_ms")
        .parquet(store)
    )


def alerts_from_pieces(pieces: DataFrame, threshold_ms: int = 30) -> DataFrame:
    """Join day pieces into runs: a day's first piece continues the previous day's last one when the gap is <= T."""
    summary = pieces.groupBy("key", "day_ms").agg(
        F.min("first_ms").alias("_first"),
        F.max("first_ms").alias("_last_start"),
        F.max("last_ms").alias("_day_last"),
        F.count(F.lit(1)).alias("_pieces"),
    )
    by_day = Window.partitionBy("key").orderBy("day_ms")
    prev_last = F.lag("_day_last").over(by_day)
    summary = summary.withColumn("_cont", prev_last.isNotNull() & (F.col("_first") - prev_last <= threshold_ms))
    summary = summary.withColumn("_true", F.when((F.col("_pieces") > 1) | ~F.col("_cont"), F.col("_last_start")))
    summary = summary.withColumn(
        "_carried", F.last("_true", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    )
    cont = summary.where("_cont").select("key", "day_ms", F.col("_first").alias("_cf"), "_carried")
    resolved = pieces.join(cont, ["key", "day_ms"], "left").select(
        "key",
        F.when(F.col("first_ms") == F.col("_cf"), F.col("_carried")).otherwise(F.col("first_ms")).alias("_run"),
        "last_ms",
        "count",
    )
    runs = resolved.groupBy("key", "_run").agg(F.max("last_ms").alias("last_ms"), F.sum("count").alias("count"))
    return runs.select(
        "key",
        al.alert_text(al.MISSING_EVENT, F.col("count")).alias("alert"),
        (F.col("last_ms") + threshold_ms).cast("bigint").alias("timestamp"),
        F.col("count").cast("bigint").alias("count"),
    )


def publish_alerts_table(spark: SparkSession, store: str, table: str, threshold_ms: int = 30) -> DataFrame:
    """Merge the pieces store into the alerts table, keyed by (key, timestamp).

    The table is a function of the store alone, so writing it again after a
    re-run day gives the same rows.
    """
    pieces = spark.read.parquet(store)
    alerts = alerts_from_pieces(pieces, threshold_ms).withColumn("date", utc_date("timestamp"))
    alerts.write.mode("overwrite").partitionBy("date").parquet(table)
    return spark.read.parquet(table).select("key", "alert", "timestamp", "count")


def alerts_backfill_merge(spark: SparkSession, tables_dir: str, threshold_ms: int = 30) -> DataFrame:
    """Backfill the alerts table from all stored events, then re-run the busiest day: one row per run."""
    base = session.scratch_path(spark, "alerts_backfill")
    store = f"{base}/pieces"
    backfill_alert_days(spark, tables_dir, store, threshold_ms=threshold_ms)
    busiest = (
        spark.read.parquet(store).groupBy("day_ms").agg(F.sum("count").alias("n")).orderBy(F.col("n").desc()).limit(1)
    )
    days = [r["day_ms"] for r in busiest.collect()]
    backfill_alert_days(spark, tables_dir, store, days_ms=days, threshold_ms=threshold_ms)
    return publish_alerts_table(spark, store, f"{base}/alerts", threshold_ms)


# --------------------------------------------------------------------------- serving


def build_tables(spark: SparkSession, tables_dir: str, base: str) -> tuple[DataFrame, DataFrame]:
    """Write both tables, partitioned by date, from the landed topics; returns them read back."""
    session.prepare(spark)
    common.event_rows(spark, tables_dir, keep=()).write.partitionBy("date").parquet(f"{base}/events")
    common.alert_rows(spark, tables_dir).write.partitionBy("date").parquet(f"{base}/alerts")
    return tables.read_events_table(spark, f"{base}/events"), tables.read_alerts_table(spark, f"{base}/alerts")


# The probe the service answers: retained rows per table and date.
RETAINED_PROBE_SQL = """
SELECT 'events' AS table_name, date, count(*) AS row_count FROM events GROUP BY date
UNION ALL
SELECT 'alerts' AS table_name, date, count(*) AS row_count FROM alerts GROUP BY date
"""


def retained_tables_service(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Register the retained ``events`` (7 days) and ``alerts`` (30 days) views and answer the probe query."""
    base = session.scratch_path(spark, "tables")
    events, alerts = build_tables(spark, tables_dir, base)
    tables.register_retained_views(spark, events, alerts, as_of_ms)
    return spark.sql(RETAINED_PROBE_SQL).select(
        "table_name", "date", F.col("row_count").cast("bigint").alias("row_count")
    )


def retention_rewrite(spark: SparkSession, tables_dir: str, as_of_ms: int = AS_OF_MS) -> DataFrame:
    """Compact the events table: rewrite only rows inside the 7-day retention to a new location."""
    base = session.scratch_path(spark, "retention")
    build_tables(spark, tables_dir, base)
    return tables.rewrite_retained(spark, f"{base}/events", f"{base}/events_retained", as_of_ms)
