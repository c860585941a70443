"""Publishing decoded events back as producer messages, to replay history into the detector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.plans import common


def encode_events(events: DataFrame) -> DataFrame:
    """The producer's message for each decoded event: {"type", "message", "timestamp"} as JSON.

    Strings keep their exact text (non-ASCII is written as UTF-8); the
    timestamp is an integer.
    """
    return events.select(
        "topic_partition",
        "record_offset",
        F.to_json(
            F.struct(F.col("type").alias("type"), F.col("message").alias("message"), F.col("timestamp").cast("bigint").alias("timestamp"))
        ).alias("value"),
    )


def publish(df: DataFrame, sink: str, kafka_servers: str | None = None, topic: str = "events") -> None:
    """Append message values to a folder (Parquet with the record ids) or, given brokers, to a topic."""
    if kafka_servers:
        df.select("value").write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
    else:
        df.write.mode("append").parquet(sink)


def event_replay_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every decoded event record of the landed topic, append them to a replay folder, return them."""
    sink = session.scratch_path(spark, "event_replay")
    publish(encode_events(common.event_rows(spark, tables_dir, keep=())), sink)
    return spark.read.schema("topic_partition int, record_offset bigint, value string").parquet(sink)
