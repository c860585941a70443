"""Rows are dealt into more parts as they grow, so that the memory of a task does not."""

from __future__ import annotations

from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.operators import records, sessions
from pulsewatch.plans import detection, silences, tables
from pulsewatch.sources import landing
from pulsewatch.streaming import incidents, runs


def test_runs_of_many_rows_are_found_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    beats = spark.range(40_000).select((F.col("id") % 7).cast("string").alias("key"), (F.col("id") * 50).alias("ms"))
    runs = sessions.gap_runs(beats, threshold_ms=400)
    assert runs.rdd.getNumPartitions() == 40
    assert {(r.key, r["count"]) for r in runs.collect()} == {(str(k), 5715 if k < 2 else 5714) for k in range(7)}


def _landed(spark, n):
    """Made-up event records, one each 50 ms."""
    value = F.format_string('{"type":"ok","message":"m","timestamp":%d}', F.col("id"))
    return spark.range(n).select(
        F.lit("a.b").alias("source"), value.alias("value"), F.lit("events").alias("topic"), F.lit(0).alias("topic_partition"),
        F.col("id").alias("record_offset"), F.timestamp_millis(F.col("id") * 50).cast("timestamp_ntz").alias("arrival_time"),
    )


def test_copies_of_records_are_found_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    landed = _landed(spark, 10_000)
    once = records.distinct_records(landed.unionByName(landed))
    assert once.rdd.getNumPartitions() == 20 and once.count() == 10_000


def test_a_load_is_parsed_once(spark, monkeypatch, tmp_path):
    parsed, parse = [], records.with_outcome
    monkeypatch.setattr(records, "with_outcome", lambda *a: parsed.append(a) or parse(*a))
    assert tables.merge_records(spark, _landed(spark, 20), f"{tmp_path}/t", f"{tmp_path}/q") == 20
    assert len(parsed) == 1


def test_runs_are_merged_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    at = (F.col("id") * 50).alias("first_ms")
    runs = spark.range(40_000).select(F.lit("a").alias("key"), at, at.alias("last_ms"), F.lit(1).cast("bigint").alias("count"))
    merged = sessions.merge_runs(runs, threshold_ms=50)
    assert ", 40), REPARTITION_BY_NUM" in merged._jdf.queryExecution().toString()
    assert [r["count"] for r in merged.collect()] == [40_000]


def test_silences_are_found_once_for_both_sides_of_a_pair(spark, tmp_path):
    _landed(spark, 20).write.parquet(landing.table_path(str(tmp_path), landing.HEARTBEAT_LOG))
    files = silences.correlated_silences(spark, str(tmp_path)).inputFiles()
    assert files and not [f for f in files if landing.HEARTBEAT_LOG in f]


def test_alerts_are_audited_in_small_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    landed = _landed(spark, 20_000)
    landed.write.parquet(landing.table_path(str(tmp_path), landing.HEARTBEAT_LOG))
    value = F.format_string('{"key":"a.b","alert":"missing_event, count: 1","timestamp":%d}', F.col("record_offset") * 50 + 30 + F.col("record_offset") % 2)
    landed.withColumn("value", value).drop("source").write.parquet(landing.table_path(str(tmp_path), landing.ALERT_LOG))
    with session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        audit = detection.alert_audit(spark, str(tmp_path))
        assert audit.rdd.getNumPartitions() == 20
        assert audit.where("reproduced").count() == 10_000 == audit.where("NOT reproduced").count()


def test_sparse_heartbeats_are_joined_in_wide_buckets():
    day = 86_400_000
    assert runs.bucket_width(500_000, 0, 45 * day) == day  # few pieces are left to join
    assert runs.bucket_width(540_000_000, 0, 45 * day) == day // 24  # no task gets more rows than others do
    assert runs.bucket_width(500_000, 0, 1000) == runs.bucket_width(0, None, None) == 60_000


def test_current_incidents_are_found_without_sorting_the_log(spark, tmp_path):
    rows = [("a", 30, "trigger", 30, True, 0, 0), ("a", 30, "resolve", 90, True, 0, 0), ("a", 30, "resolve", 70, True, 0, 1), ("b", 5, "trigger", 5, False, 0, 1)]
    log = spark.createDataFrame(rows, incidents.REQUEST_SCHEMA + ", holds boolean, day bigint, batch bigint")
    log.write.partitionBy("day", "batch").parquet(f"{tmp_path}/requests")
    current = incidents.current_incidents(spark, str(tmp_path))
    assert "SortAggregate" not in current._jdf.queryExecution().toString()
    assert sorted(map(tuple, current.collect())) == [("a", 30, "resolve", 70), ("a", 30, "trigger", 30)]
