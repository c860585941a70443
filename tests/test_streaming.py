"""Each streaming job, replayed over a landed topic, equals its batch plan."""

from __future__ import annotations

from pyspark.sql import functions as F
from pulsewatch.streaming import detector


def test_heartbeats_of_one_key_are_reduced_in_parallel(spark):
    # One key, a heartbeat every 10 ms, and a silence of a second after each 50,000.
    beats = spark.range(200_000).select(F.lit("all").alias("key"), (F.col("id") * 10 + F.floor(F.col("id") / 50_000) * 1000).alias("ms"))
    # Batch plans put small partitions together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs = detector.bucket_runs(beats, 30).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(x["count"] for x in runs) == 200_000 and len(runs) <= 34 + 4
    assert len({x.task for x in runs}) > 1
