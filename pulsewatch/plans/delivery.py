"""Reports on webhook delivery: outcomes, latency, failures and gaps in coverage.

An alert is a broker record of the alert topic, (topic_partition,
record_offset); attempts name it by (alert_partition, alert_offset). An
attempt is sent when a response came without transport error and its status
is below 300.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch.functions import delivery as dl
from pulsewatch.functions.timecols import epoch_ms
from pulsewatch.operators import records, windows
from pulsewatch.plans import common
from pulsewatch.sources import landing



# DuckDB statements of the reports over the landed tables (views named after
# them); the tests check the Spark plans against them.
_SENT = "transport_error IS NULL AND http_status IS NOT NULL AND http_status < 300"

DELIVERY_OUTCOMES_SQL = f"""
SELECT attempt_id, alert_partition, alert_offset,
       CASE WHEN {_SENT} THEN 'sent' ELSE 'failed' END AS outcome
FROM delivery_log
"""

UNDELIVERED_ALERTS_SQL = f"""
WITH a AS (SELECT DISTINCT topic_partition, record_offset FROM alert_log),
d AS (
  SELECT alert_partition, alert_offset, count(*) AS attempts, max(attempted_at) AS last_attempt_at,
         count(*) FILTER (WHERE {_SENT}) AS sent
  FROM delivery_log GROUP BY 1, 2
)
SELECT a.topic_partition, a.record_offset, coalesce(d.attempts, 0) AS attempts, d.last_attempt_at
FROM a LEFT JOIN d ON a.topic_partition = d.alert_partition AND a.record_offset = d.alert_offset
WHERE coalesce(d.sent, 0) = 0
"""

DELIVERY_DAILY_REPORT_SQL = f"""
WITH d AS (SELECT *, ({_SENT}) AS ok FROM delivery_log)
SELECT CAST(attempted_at AS DATE) AS day, count(*) AS attempts, count(*) FILTER (WHERE ok) AS sent,
       count(*) FILTER (WHERE NOT ok) AS failed,
       count(DISTINCT (alert_partition, alert_offset)) AS alerts,
       count(DISTINCT (alert_partition, alert_offset)) FILTER (WHERE ok) AS delivered,
       (count(*) FILTER (WHERE ok))::DOUBLE / count(*) AS success_share
FROM d GROUP BY 1
"""

DUPLICATE_DELIVERIES_SQL = f"""
SELECT alert_partition, alert_offset, count(*) AS sent_attempts,
       min(attempted_at) AS first_sent_at, max(attempted_at) AS last_sent_at
FROM delivery_log WHERE {_SENT}
GROUP BY 1, 2 HAVING count(*) >= 2
"""

ORPHAN_ATTEMPTS_SQL = """
SELECT attempt_id, alert_partition, alert_offset, attempted_at FROM delivery_log d
WHERE NOT EXISTS (
  SELECT 1 FROM alert_log a WHERE a.topic_partition = d.alert_partition AND a.record_offset = d.alert_offset
)
"""

DELIVERY_ERROR_BREAKDOWN_SQL = f"""
SELECT coalesce(transport_error, 'http ' || CAST(http_status AS VARCHAR), 'no response') AS cause,
       count(*) AS attempts, count(DISTINCT (alert_partition, alert_offset)) AS alerts,
       count(*) FILTER (WHERE latency_ms IS NULL) AS not_sent
FROM delivery_log WHERE NOT ({_SENT}) GROUP BY 1
"""


WEBHOOK_OUTAGES_SQL = f"""
WITH d AS (SELECT *, ({_SENT}) AS ok FROM delivery_log),
parts AS (
  SELECT *, coalesce(sum(ok::INT) OVER (ORDER BY attempted_at, attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS part FROM d
)
SELECT arg_min(attempt_id, (attempted_at, attempt_id)) FILTER (WHERE NOT ok) AS first_attempt_id,
       min(attempted_at) FILTER (WHERE NOT ok) AS started_at, max(attempted_at) FILTER (WHERE ok) AS ended_at,
       count(*) FILTER (WHERE NOT ok) AS attempts,
       count(DISTINCT (alert_partition, alert_offset)) FILTER (WHERE NOT ok) AS alerts
FROM parts GROUP BY part HAVING count(*) FILTER (WHERE NOT ok) >= 3
"""


def _by_alert(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("alert_partition", "topic_partition").withColumnRenamed("alert_offset", "record_offset")


def _attempt_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per attempted alert: attempts, sent attempts, last attempt."""
    return _by_alert(common.attempts(spark, tables_dir)).groupBy("topic_partition", "record_offset").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("sent").alias("sent_attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
    )


def delivery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attempt classified as sent or failed."""
    return landing.delivery_log(spark, tables_dir).select(
        "attempt_id", "alert_partition", "alert_offset", dl.outcome().alias("outcome")
    )


def undelivered_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with no sent attempt, never-attempted ones included."""
    alerts = common.alert_ids(spark, tables_dir)
    stats = _attempt_stats(spark, tables_dir)
    j = alerts.join(stats, ["topic_partition", "record_offset"], "left")
    return j.where(F.coalesce(F.col("sent_attempts"), F.lit(0)) == 0).select(
        "topic_partition",
        "record_offset",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        "last_attempt_at",
    )


def _first_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert with a sent attempt: the first one (earliest, ties by smallest id) and failures before it."""
    att = _by_alert(common.attempts(spark, tables_dir))
    first = att.where("sent").groupBy("topic_partition", "record_offset").agg(
        F.min(F.struct("attempted_at", "attempt_id")).alias("_f")
    ).select("topic_partition", "record_offset", F.col("_f.attempted_at").alias("first_sent_at"), F.col("_f.attempt_id").alias("first_sent_id"))
    failed_before = (
        att.where(~F.col("sent"))
        .join(first, ["topic_partition", "record_offset"])
        .where(F.col("attempted_at") < F.col("first_sent_at"))
        .groupBy("topic_partition", "record_offset")
        .agg(F.count(F.lit(1)).alias("failures_before"))
    )
    return first.join(failed_before, ["topic_partition", "record_offset"], "left").withColumn(
        "failures_before", F.coalesce(F.col("failures_before"), F.lit(0)).cast("bigint")
    )


def alert_delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered alert: its first sent attempt, failures before it, and ms from arrival to it."""
    alerts = common.alert_ids(spark, tables_dir)
    first = _first_sent(spark, tables_dir)
    j = alerts.join(first, ["topic_partition", "record_offset"])
    return j.select(
        "topic_partition",
        "record_offset",
        F.col("first_sent_id").cast("bigint").alias("first_sent_id"),
        "failures_before",
        (epoch_ms("first_sent_at") - epoch_ms("arrival_time")).cast("bigint").alias("latency_ms"),
    )


def delivery_daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of attempt: attempts, sent, failed, alerts attempted and delivered, success share."""
    att = common.attempts(spark, tables_dir).withColumn("day", F.to_date("attempted_at"))
    alert = F.struct("alert_partition", "alert_offset")
    return att.groupBy("day").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if("sent").alias("sent"),
        F.count_if(~F.col("sent")).alias("failed"),
        F.countDistinct(alert).alias("alerts"),
        F.countDistinct(F.when(F.col("sent"), alert)).alias("delivered"),
        (F.count_if("sent") / F.count(F.lit(1))).cast("double").alias("success_share"),
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts the webhook accepted more than once."""
    att = common.attempts(spark, tables_dir).where("sent")
    g = att.groupBy("alert_partition", "alert_offset").agg(
        F.count(F.lit(1)).alias("sent_attempts"),
        F.min("attempted_at").alias("first_sent_at"),
        F.max("attempted_at").alias("last_sent_at"),
    )
    return g.where(F.col("sent_attempts") >= 2)


def orphan_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts naming an alert that is not on the landed alert topic."""
    att = landing.delivery_log(spark, tables_dir)
    alerts = landing.alert_log(spark, tables_dir).select(
        F.col("topic_partition").alias("alert_partition"), F.col("record_offset").alias("alert_offset")
    )
    return att.join(alerts, ["alert_partition", "alert_offset"], "left_anti").select(
        "attempt_id", "alert_partition", "alert_offset", "attempted_at"
    )


def delivery_error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts by cause: transport error text, 'http <status>' or 'no response'."""
    att = common.attempts(spark, tables_dir).where(~F.col("sent"))
    return att.groupBy(dl.failure_cause().alias("cause")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct(F.struct("alert_partition", "alert_offset")).alias("alerts"),
        F.count_if(F.col("latency_ms").isNull()).alias("not_sent"),
    )


def end_to_end_alert_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert key: delivered alerts, mean and max ms from the missed deadline to first delivery."""
    alerts = common.alert_rows(spark, tables_dir).where(F.col("timestamp").isNotNull())
    att = _by_alert(common.attempts(spark, tables_dir)).where("sent")
    first = att.groupBy("topic_partition", "record_offset").agg(F.min("attempted_at").alias("_first"))
    j = alerts.join(first, ["topic_partition", "record_offset"]).withColumn(
        "_delay", epoch_ms("_first") - F.col("timestamp")
    )
    return j.groupBy("key").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.avg("_delay").cast("double").alias("mean_delay_ms"),
        F.max("_delay").cast("bigint").alias("max_delay_ms"),
    )


def delivery_by_alert_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per alert key: alerts raised, delivered, never attempted, and attempted but never sent."""
    alerts = common.alert_rows(spark, tables_dir)
    stats = _attempt_stats(spark, tables_dir)
    j = alerts.join(stats, ["topic_partition", "record_offset"], "left")
    return j.groupBy("key").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("sent_attempts") > 0).alias("delivered"),
        F.count_if(F.col("attempts").isNull()).alias("never_attempted"),
        F.count_if((F.col("attempts") > 0) & (F.col("sent_attempts") == 0)).alias("failed_only"),
    )


def incident_requests(spark: SparkSession, tables_dir: str, routing_key: str | None = None) -> DataFrame:
    """The incident request of each alert record (the routing key stays out of the rows).

    Fails before building anything when no routing key is configured; the
    key itself is added only at send time (see
    :mod:`pulsewatch.streaming.delivery`).
    """
    from pulsewatch.streaming import delivery as sd

    sd.require_routing_key(routing_key)
    recs = records.distinct_records(landing.alert_log(spark, tables_dir))
    return recs.select(
        "topic_partition",
        "record_offset",
        F.lit(dl.INCIDENT_ACTION).alias("event_action"),
        F.coalesce(F.col("value"), F.lit("")).alias("summary"),
        F.lit(dl.INCIDENT_SOURCE).alias("source"),
        F.lit(dl.INCIDENT_SEVERITY).alias("severity"),
    )


def delivery_retry_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which undelivered alerts to send again, and when at the earliest.

    An alert that the webhook refused with 400 would be refused again and is left
    out. One never tried can go at once. Otherwise the last attempt is followed by a wait if the
    webhook asked for one (429 or 503): a minute, doubled for each further such answer,
    an hour at most. Columns: topic_partition, record_offset, attempts, throttled, retry_at.
    """
    tried = _by_alert(common.attempts(spark, tables_dir))
    answer = F.when(F.col("transport_error").isNull(), F.col("http_status"))
    stats = tried.groupBy(*landing.RECORD_ID).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(answer.isin(429, 503)).alias("throttled"),
        F.count_if(F.col("sent") | (answer == 400)).alias("settled"),
        F.max("attempted_at").alias("last"),
    )
    open_alerts = common.alert_ids(spark, tables_dir).join(stats, list(landing.RECORD_ID), "left").where(F.coalesce("settled", F.lit(0)) == 0)
    throttled = F.coalesce("throttled", F.lit(0))
    minutes = F.when(throttled == 0, 0).otherwise(F.least(F.lit(60), F.pow(F.lit(2), F.least(throttled - 1, F.lit(6))))).cast("int")
    retry_at = F.coalesce(F.timestamp_add("MINUTE", minutes, F.col("last")), "arrival_time")
    return open_alerts.select(*landing.RECORD_ID, F.coalesce("attempts", F.lit(0)).alias("attempts"), throttled.alias("throttled"), retry_at.alias("retry_at"))


def webhook_outages(spark: SparkSession, tables_dir: str, min_attempts: int = 3) -> DataFrame:
    """Periods in which no alert got through: series of at least ``min_attempts`` failed attempts without a sent one between.

    ``ended_at`` is the time of the sent attempt that ends the outage, NULL
    while it lasts. Attempts are ordered within each hour, and hours by one
    summary row each, so no task sorts the whole log.
    """
    at = F.struct("attempted_at", "attempt_id")
    sent = dl.is_sent()
    log = landing.delivery_log(spark, tables_dir).select(
        "attempt_id", "attempted_at", sent.alias("ok"), F.when(sent, at).alias("sent_at"),
        F.when(~sent, at).alias("failed_at"), F.when(~sent, F.struct("alert_partition", "alert_offset")).alias("alert"),
        F.date_trunc("hour", "attempted_at").alias("hour"),
    )
    # All attempts after one success, up to and including the next, have the same success before them.
    parts = windows.running_max_before(log, "sent_at", ["attempted_at", "attempt_id"], "hour", "sent_before")
    found = parts.groupBy("sent_before").agg(
        F.min("failed_at").alias("first"), F.max("sent_at")["attempted_at"].alias("ended_at"),
        F.count("failed_at").alias("attempts"), F.count_distinct("alert").alias("alerts"),
    )
    return found.where(F.col("attempts") >= min_attempts).select(
        F.col("first.attempt_id").alias("first_attempt_id"), F.col("first.attempted_at").alias("started_at"), "ended_at", "attempts", "alerts"
    )
