"""Reports over producers that number their messages, so that lost messages can be told from silence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions.keys import source_key
from pulsewatch.functions.timecols import epoch_ms
from pulsewatch.operators import sessions, windows
from pulsewatch.plans import detection
from pulsewatch.sources import landing

# Numbers of one producer that are ordered in one task.
SEQUENCE_BUCKET = 1 << 17


def silence_cause_audit(spark: SparkSession, tables_dir: str, threshold_ms: int = 30) -> DataFrame:
    """Whether a producer's messages were lost, came late or were never sent, for each silence it recovered from.

    Columns: producer_id, silence_start_ms (t), recovered_ms (u), lost, late, cause.
    ``lost`` counts the numbers after the highest one that arrived by t which never land,
    up to the next one that does. ``late`` counts the messages sent by t + threshold that
    arrived at u or later.

    No message meets a silence in a join. A message is on its way from ``sent - threshold``
    to its arrival, so ``late`` is the number of messages on their way at t: a running
    sum of one at each such start and minus one at each arrival. Messages that arrived
    sooner than their producer's clock allows were never late.
    """
    rows = landing.sequenced_log(spark, tables_dir).select("producer_id", "sequence", epoch_ms("arrival_time").alias("ms"), epoch_ms("sent_time").alias("sent"))
    silences = sessions.consecutive_gaps(rows, "producer_id").where(F.col("gap_ms") > threshold_ms)
    messages = rows.groupBy("producer_id", "sequence").agg(F.min("ms").alias("ms"), F.min("sent").alias("sent"))
    due, none = F.col("sent") - threshold_ms, F.lit(None).cast("bigint")
    on_way = due < F.col("ms")
    changes = F.array(
        F.struct(F.col("ms").alias("ms"), F.when(on_way, -1).otherwise(0).alias("late"), F.col("sequence").alias("highest")),
        F.struct(F.when(on_way, due).alias("ms"), F.lit(1).alias("late"), none.alias("highest")),
    )
    changes = messages.select("producer_id", F.explode(changes).alias("c")).select("producer_id", "c.*", none.alias("recovered_ms"))
    asked = silences.select("producer_id", F.col("prev_ms").alias("ms"), F.lit(0).alias("late"), none.alias("highest"), F.col("ms").alias("recovered_ms"))
    found = windows.running(changes.where("ms IS NOT NULL").unionByName(asked), "producer_id", "ms", "late", "highest").where("recovered_ms IS NOT NULL")

    holes = sessions.consecutive_gaps(messages, "producer_id", "sequence", SEQUENCE_BUCKET).where("gap_ms > 1")
    holes = holes.select("producer_id", F.col("prev_ms").alias("highest"), (F.col("gap_ms") - 1).alias("lost"))
    found = found.join(holes, ["producer_id", "highest"], "left").withColumn("lost", F.coalesce("lost", F.lit(0).cast("bigint")))
    cause = F.when(F.col("lost") > 0, "lost").when(F.col("late") > 0, "late").otherwise("silent")
    return found.select("producer_id", F.col("ms").alias("silence_start_ms"), "recovered_ms", "lost", F.col("late").cast("bigint").alias("late"), cause.alias("cause"))


def missing_events_by_key_day_hot(spark: SparkSession, tables_dir: str, threshold_ms: int = 30) -> DataFrame:
    """One alert per silence of a source on the numbered topic, most of whose records come from one source.

    The hot source sits on one topic partition; its rows are dealt out by minute, so no task follows that partition.
    """
    rows = landing.sequenced_log(spark, tables_dir).select(source_key("source").alias("key"), epoch_ms("arrival_time").alias("ms"))
    return detection.detect_missing_events(rows, threshold_ms)


def message_loss_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and UTC day of sending: messages landed, lost and sent again, and the share lost.

    A producer numbers its messages from 0. Numbers that never land count for the source
    and day of its next higher message that does. Copies of a record change nothing.
    """
    rows = landing.sequenced_log(spark, tables_dir).where("sequence >= 0")
    records = rows.groupBy("producer_id", "sequence", *landing.RECORD_ID).agg(F.min(F.struct("arrival_time", *landing.RECORD_ID, "source", "sent_time")).alias("r"))
    messages = records.groupBy("producer_id", "sequence").agg(F.min("r").alias("r"), F.count(F.lit(1)).alias("sent"))
    numbers = messages.select("producer_id", "sequence")
    before_first = numbers.select("producer_id").distinct().withColumn("sequence", F.lit(-1).cast("bigint"))
    steps = sessions.consecutive_gaps(numbers.unionByName(before_first), "producer_id", "sequence", SEQUENCE_BUCKET)
    counted = messages.join(steps.select("producer_id", "sequence", (F.col("gap_ms") - 1).alias("lost")), ["producer_id", "sequence"])
    days = counted.groupBy(F.col("r.source").alias("source"), F.to_date("r.sent_time").alias("day")).agg(
        F.count(F.lit(1)).alias("landed"), F.sum("lost").alias("lost"), F.sum(F.col("sent") - 1).alias("resent")
    )
    return days.withColumn("loss_share", F.col("lost") / (F.col("landed") + F.col("lost")))
