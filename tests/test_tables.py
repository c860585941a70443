"""Tables: retention, re-runnable merges and day-by-day backfill."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import bag
from pulsewatch import session
from pulsewatch.plans import common, detection, tables
from pulsewatch.sources import landing
from pulsewatch.sources import tables as tbl


def test_retention_keeps_cutoff_and_drops_defaults(spark):
    rows = [(0, 1, "a", "", 1_000_000, None), (0, 2, "b", "", 999_999, None), (0, 3, "c", "", -1, None)]
    df = spark.createDataFrame(rows, tbl.EVENTS_SCHEMA).withColumn("date", F.to_date(F.lit("1970-01-01")))
    kept = tbl.retained(df, as_of_ms=1_000_000 + 7 * 86_400_000, days=7)
    assert [r["record_offset"] for r in kept.collect()] == [1]


def test_events_merge_is_idempotent(spark, sf001):
    base = session.scratch_path(spark, "test_merge")
    landed = landing.heartbeat_log(spark, sf001)
    first = tables.merge_records(spark, landed, f"{base}/t", f"{base}/q")
    again = tables.merge_records(spark, landed, f"{base}/t", f"{base}/q")
    assert first > 0 and again == 0
    table = tbl.read_events_table(spark, f"{base}/t")
    exp = common.event_rows(spark, sf001, keep=())
    assert bag(table.collect()) == bag(exp.select(*table.columns).collect())


def test_alert_backfill_by_day_equals_detector(spark, sf001):
    base = session.scratch_path(spark, "test_backfill")
    store = f"{base}/pieces"
    beats = common.heartbeats(spark, sf001)
    days = sorted({r["d"] for r in beats.select((F.col("ms") - F.pmod("ms", F.lit(86_400_000))).alias("d")).distinct().collect()})
    # Days in reverse order, the middle one twice.
    for d in list(reversed(days)) + [days[len(days) // 2]]:
        tables.backfill_alert_days(spark, sf001, store, days_ms=[d])
    got = tables.publish_alerts_table(spark, store, f"{base}/alerts")
    exp = detection.missing_events_by_source(spark, sf001)
    assert bag(got.collect()) == bag(exp.collect())


def test_retained_service_counts(spark, sf001):
    got = tables.retained_tables_service(spark, sf001)
    events = common.event_rows(spark, sf001, keep=())
    cutoff = tables.AS_OF_MS - 7 * 86_400_000
    exp = events.where((F.col("timestamp") >= cutoff)).groupBy("date").count().collect()
    got_events = {r["date"]: r["row_count"] for r in got.where("table_name = 'events'").collect()}
    assert got_events == {r["date"]: r["count"] for r in exp}
