"""Merging into partitioned tables: each record once, whatever lands when, and only touched partitions are read."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date

from pyspark.sql import functions as F

from conftest import bag
from pulsewatch.plans import tables as jobs_on_tables
from pulsewatch.sources import landing, tables


def _landed(rows):
    return {(r.topic, r.topic_partition, r.record_offset): (r["source"] if "source" in r else None, r.value, r.arrival_time) for r in rows}


def test_merge_reads_only_touched_dates(spark, tmp_path):
    days = spark.range(60).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"), F.lit("").alias("type"), F.lit("").alias("message"),
        (F.col("id") * 86_400_000).alias("timestamp"), F.date_add(F.lit(date(1970, 1, 1)), F.col("id").cast("int")).alias("date"),
    )
    path, new = f"{tmp_path}/t", days.where("record_offset in (3, 58)")
    args = (path, tables.EVENTS_SCHEMA, landing.RECORD_ID, ["date"])
    assert tables.insert_new(days, *args) == 60
    part = tables.touched_partitions(spark.read.schema(tables.EVENTS_SCHEMA).parquet(path), new, ["date"])
    plan = part._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan and "PartitionFilters: [" in plan
    assert len(part.inputFiles()) == 60 and part.select(F.input_file_name()).distinct().count() == 2
    more = new.unionByName(new.withColumn("record_offset", F.col("record_offset") + 100))
    assert [tables.insert_new(more, *args) for _ in range(2)] == [2, 0]
    no_date = new.withColumn("date", F.lit(None).cast("date")).withColumn("topic_partition", F.lit(9))
    assert [tables.insert_new(no_date, *args) for _ in range(2)] == [2, 0]


def test_compaction_leaves_few_files(spark, tmp_path):
    rows = spark.range(0, 4000, 1, 40).select(
        F.lit(0).alias("topic_partition"), F.col("id").alias("record_offset"), F.lit("").alias("type"), F.lit("").alias("message"),
        (F.col("id") % 4 * 86_400_000).alias("timestamp"), F.date_add(F.lit(date(1970, 1, 1)), (F.col("id") % 4).cast("int")).alias("date"),
    )
    rows.write.partitionBy("date").parquet(f"{tmp_path}/t")
    before = sorted(p.name for p in (tmp_path / "t").rglob("*.parquet"))
    out = tables.rewrite_retained(spark, f"{tmp_path}/t", f"{tmp_path}/new", 4 * 86_400_000, 3, "compacted")
    assert out.count() == 3000 and len(list((tmp_path / "new").rglob("*.parquet"))) == 3 < len(before)
    assert sorted(p.name for p in (tmp_path / "t").rglob("*.parquet")) == before


# Made-up values: what is wrong with each, and the timestamp that its repaired record gets.
EVENTS = [
    ('{"type":"a","timestamp":" 12 "}', 12), ('{"timestamp":true}', 1), ('{"timestamp":1.9e3}', 1900), ('{"timestamp":"1.5"}', "no"),
    ('{"timestamp":[1]}', "no"), ('{"type":5,"timestamp":"7"}', "no"), ("hello", "no"), (None, "no"), ('ALERT:{"timestamp":"1"}', "no"), ("[1]", "no"),
]
ALERTS = [
    ('ALERT:{"key":"k","alert":"a","timestamp":5}', 5), ('ALERT:{"key":"k"}', None), ('ALERT:ALERT:{"key":"k"}', "no"),
    (' ALERT:{"key":"k"}', "no"), ('{"key":"k","timestamp":"-3"}', -3), ('{"key":{},"timestamp":3}', "no"), ('alert:{"key":"k"}', "no"),
]


def test_quarantined_records_are_repaired_once(spark, tmp_tables, tmp_path):
    when = date(2025, 3, 1)
    events = [("s", v, "events", 0, i, when) for i, (v, _) in enumerate(EVENTS)] + [("s", '{"timestamp":4}', "events", 1, 0, when)]
    alerts = [(v, "alerts", 0, i, when) for i, (v, _) in enumerate(ALERTS)] + [('{"key":"fine"}', "alerts", 1, 0, when)]
    from datetime import datetime

    at = datetime(2025, 3, 1)
    folder = tmp_tables(landing.HEARTBEAT_LOG, [(*r[:-1], at) for r in events])
    tmp_tables(landing.ALERT_LOG, [(*r[:-1], at) for r in alerts])
    want = Counter(
        (topic, 0, i, t != "no", None if t == "no" else t) for topic, cases in (("events", EVENTS), ("alerts", ALERTS)) for i, (_, t) in enumerate(cases)
    )
    assert bag(jobs_on_tables.quarantine_recovery_job(spark, folder).collect()) == want

    table, bad = f"{tmp_path}/table", f"{tmp_path}/bad"
    landed = landing.heartbeat_log(spark, folder)
    jobs_on_tables.merge_records(spark, landed, table, bad)
    runs = [jobs_on_tables.recover_quarantined(spark, table, bad).collect() for _ in range(2)]
    assert [sum(r.recovered for r in rows) for rows in runs] == [3, 0] and len(runs[1]) == len(EVENTS) - 3
    assert jobs_on_tables.merge_records(spark, landed, table, bad) == 0
    rows = tables.read_events_table(spark, table).collect()
    assert sorted((r.record_offset, r.type, r.timestamp) for r in rows if r.topic_partition == 0) == [(0, "a", 12), (1, "", 1), (2, "", 1900)]
    assert len(rows) == 4
