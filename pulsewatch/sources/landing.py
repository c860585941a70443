"""The landed topics: Parquet copies of the broker records, one table per topic.

``tables_dir`` is a folder that holds ``heartbeat_log.parquet`` (topic
``events``), ``alert_log.parquet`` (topic ``alerts``) and
``delivery_log.parquet`` (webhook delivery attempts). Each may be a single
file or a folder of files. Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

HEARTBEAT_LOG = "heartbeat_log"
ALERT_LOG = "alert_log"
DELIVERY_LOG = "delivery_log"

# A broker record: (topic, partition, offset) identifies it; a row repeating
# those columns is a re-landed copy of the same record.
RECORD_ID = ["topic_partition", "record_offset"]

HEARTBEAT_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("arrival_time", TimestampNTZType()),
    ]
)

ALERT_LOG_SCHEMA = StructType(
    [
        StructField("value", StringType()),
        StructField("topic", StringType()),
        StructField("topic_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("arrival_time", TimestampNTZType()),
    ]
)

DELIVERY_SCHEMA = StructType(
    [
        StructField("attempt_id", LongType()),
        StructField("alert_partition", IntegerType()),
        StructField("alert_offset", LongType()),
        StructField("attempted_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("transport_error", StringType()),
        StructField("latency_ms", IntegerType()),
    ]
)

# A second event topic, whose producers number their messages.
SEQUENCED_LOG = "sequenced_log"
SEQUENCED_SCHEMA = StructType(
    [
        StructField("producer_id", LongType()),
        StructField("source", StringType()),
        StructField("sequence", LongType()),
        StructField("sent_time", TimestampNTZType()),
        StructField("topic_partition", IntegerType()),
        StructField("record_offset", LongType()),
        StructField("arrival_time", TimestampNTZType()),
    ]
)

# Application events of users (one row per event), another stream whose
# silences are worth watching: a user who stops producing events.
USER_EVENTS = "events"
USER_EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType()),
        StructField("ts", TimestampNTZType()),
        StructField("user_id", LongType()),
        StructField("event_type", StringType()),
        StructField("props", StringType()),
    ]
)

SCHEMAS = {
    HEARTBEAT_LOG: HEARTBEAT_SCHEMA,
    ALERT_LOG: ALERT_LOG_SCHEMA,
    DELIVERY_LOG: DELIVERY_SCHEMA,
    SEQUENCED_LOG: SEQUENCED_SCHEMA,
    USER_EVENTS: USER_EVENTS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def heartbeat_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HEARTBEAT_LOG)


def alert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ALERT_LOG)


def delivery_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, DELIVERY_LOG)


def sequenced_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SEQUENCED_LOG)


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, USER_EVENTS)


# Files of a landed topic that a micro-batch takes at most, so that the first one is not the whole backlog.
FILES_PER_TRIGGER = 1000


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A landed topic as a stream of its new files.

    A table that is a folder is watched itself, whatever its files are called.
    Otherwise files named like the table are picked up below ``tables_dir``, so
    several topics can land in one folder. With Kafka instead of files, use
    :func:`kafka_topic_stream`.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger)
    table = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    files = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(table) and files.getFileStatus(table).isDirectory():
        return reader.parquet(table_path(tables_dir, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir)


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int = 50_000_000) -> DataFrame:
    """A broker topic in the landed layout (needs the Kafka connector on the classpath).

    The record key becomes ``source`` and the broker append time
    ``arrival_time``, so every job runs unchanged on either source.
    """
    from pyspark.sql import functions as F

    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        .load()
    )
    return raw.select(
        F.col("key").cast("string").alias("source"),
        F.col("value").cast("string").alias("value"),
        F.col("topic"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("arrival_time"),
    )
