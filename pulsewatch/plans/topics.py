"""Reports on the landed event topic: decoding health, traffic, lateness, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.functions import json_codec as jc
from pulsewatch.functions.timecols import MS_PER_HOUR, MS_PER_MINUTE, MS_PER_SECOND, epoch_ms, floor_ms, ms_to_timestamp
from pulsewatch.operators import records, windows
from pulsewatch.plans import common
from pulsewatch.sources import landing

LATE_AFTER_MS = 5_000



# DuckDB statements of some reports over the landed views; the tests check
# the Spark plans against them.
HOURLY_ACTIVE_SOURCES_SQL = """
SELECT date_trunc('hour', arrival_time) AS hour, count(*) AS records, count(DISTINCT source) AS sources,
       count(*) FILTER (WHERE source IS NULL) AS keyless
FROM heartbeat_log GROUP BY 1
"""

TOP_SOURCES_SQL = """
WITH c AS (SELECT source, count(*) AS records FROM heartbeat_log WHERE source IS NOT NULL GROUP BY 1),
n AS (SELECT count(*) AS total FROM heartbeat_log)
SELECT CAST(row_number() OVER (ORDER BY records DESC, source) AS INTEGER) AS rank, source, records,
       records::DOUBLE / total AS share
FROM c, n ORDER BY rank LIMIT 20
"""

OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT 'events' AS topic, topic_partition, record_offset FROM heartbeat_log
  UNION ALL
  SELECT DISTINCT 'alerts' AS topic, topic_partition, record_offset FROM alert_log
),
g AS (
  SELECT topic, topic_partition, record_offset AS r,
         lag(record_offset) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset) AS p
  FROM o
)
SELECT topic, topic_partition, p + 1 AS first_missing, r - 1 AS last_missing, r - p - 1 AS missing
FROM g WHERE r - p > 1
"""

DUPLICATE_RECORDS_REPORT_SQL = """
WITH r AS (
  SELECT topic_partition, record_offset, count(*) AS n, any_value(source) AS source, any_value(value) AS value
  FROM heartbeat_log GROUP BY 1, 2
),
p AS (SELECT topic_partition, source, value, count(*) AS recs, sum(n) AS n FROM r GROUP BY 1, 2, 3)
SELECT topic_partition, sum(n) AS rows, sum(recs) AS records, sum(n) - sum(recs) AS copies,
       sum(recs) - count(*) AS resent
FROM p GROUP BY 1
"""

PARTITION_LOAD_REPORT_SQL = """
WITH c AS (SELECT topic_partition, source, count(*) AS n FROM heartbeat_log GROUP BY 1, 2),
t AS (SELECT topic_partition, sum(n) AS rows, count(source) AS sources FROM c GROUP BY 1),
b AS (
  SELECT topic_partition, source, n,
         row_number() OVER (PARTITION BY topic_partition ORDER BY n DESC, source) AS r
  FROM c WHERE source IS NOT NULL
)
SELECT t.topic_partition, t.rows, t.sources, b.source AS top_source, b.n::DOUBLE / t.rows AS top_share
FROM t LEFT JOIN b ON t.topic_partition = b.topic_partition AND b.r = 1
"""


def decode_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event records by source and decoding outcome (decoded, null, not_json, not_object, bad_field)."""
    session.prepare(spark)
    recs = records.distinct_records(landing.heartbeat_log(spark, tables_dir))
    out = records.with_outcome(recs, "event")
    return out.groupBy("source", "outcome").agg(F.count(F.lit(1)).alias("records"))


def alert_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert records by decoding outcome."""
    session.prepare(spark)
    recs = records.distinct_records(landing.alert_log(spark, tables_dir))
    out = records.with_outcome(recs, "alert")
    return out.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))


def source_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: rows, records, first/last arrival, partitions used and records that decode."""
    session.prepare(spark)
    hb = landing.heartbeat_log(spark, tables_dir)
    # Row-level facts straight from the landed rows (partial aggregation) ...
    per_source = hb.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("arrival_time").alias("first_arrival"),
        F.max("arrival_time").alias("last_arrival"),
        F.countDistinct("topic_partition").alias("partitions"),
    )
    # ... and record-level facts from one row per broker record.
    recs = records.with_outcome(records.distinct_records(hb), "event")
    per_record = recs.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("outcome") == jc.OUTCOME_DECODED).alias("decoded")
    )
    # Both sides have one row per source; grouping keeps NULL as a source, so join null-safely.
    j = per_source.join(per_record, per_source["source"].eqNullSafe(per_record["source"]))
    return j.select(
        per_source["source"],
        F.col("rows").cast("bigint").alias("rows"),
        F.col("records").cast("bigint").alias("records"),
        "first_arrival",
        "last_arrival",
        F.col("partitions").cast("bigint").alias("partitions"),
        F.col("decoded").cast("bigint").alias("decoded"),
    )


def partition_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct sources, and the share of its busiest source."""
    hb = landing.heartbeat_log(spark, tables_dir)
    per_source = hb.groupBy("topic_partition", "source").agg(F.count(F.lit(1)).alias("_n"))
    named = per_source.where(F.col("source").isNotNull())
    top = named.groupBy("topic_partition").agg(F.count(F.lit(1)).alias("sources"))
    # Busiest source, ties to the smallest name. One row per (partition,
    # source), so the window holds a partition's sources, not its rows.
    best = named.withColumn(
        "_r",
        F.row_number().over(Window.partitionBy("topic_partition").orderBy(F.col("_n").desc(), F.col("source").asc())),
    ).where(F.col("_r") == 1).select("topic_partition", F.col("source").alias("top_source"), F.col("_n").alias("_top_n"))
    totals = per_source.groupBy("topic_partition").agg(F.sum("_n").alias("rows"))
    return (
        totals.join(top.select("topic_partition", "sources"), "topic_partition", "left")
        .join(best, "topic_partition", "left")
        .select(
            "topic_partition",
            F.col("rows").cast("bigint").alias("rows"),
            F.coalesce(F.col("sources"), F.lit(0)).cast("bigint").alias("sources"),
            "top_source",
            (F.col("_top_n") / F.col("rows")).cast("double").alias("top_share"),
        )
    )


def duplicate_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, records, re-landed copies, and producer re-sends.

    A re-send is a record whose (source, value) another record of the
    partition already carried; NULL equals NULL here.
    """
    hb = landing.heartbeat_log(spark, tables_dir)
    # Copies of a record are whole-row copies: grouping by the payload too
    # keeps this a hash aggregation with a count.
    per_record = hb.groupBy("topic_partition", "record_offset", "source", "value").agg(F.count(F.lit(1)).alias("_rows"))
    # Grouping treats NULLs as equal, as the report wants.
    per_payload = per_record.groupBy("topic_partition", "source", "value").agg(
        F.count(F.lit(1)).alias("_records"), F.sum("_rows").alias("_rows")
    )
    return per_payload.groupBy("topic_partition").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_records").cast("bigint").alias("records"),
        (F.sum("_rows") - F.sum("_records")).cast("bigint").alias("copies"),
        (F.sum("_records") - F.count(F.lit(1))).cast("bigint").alias("resent"),
    )


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each partition's offset sequence, for the event and alert topics.

    Consecutive distinct offsets come from the bucketed gap operator, so a
    busy partition is still spread over many tasks.
    """
    from pulsewatch.operators import sessions

    def holes(df: DataFrame, topic: str) -> DataFrame:
        offs = df.select(F.col("topic_partition").alias("key"), F.col("record_offset").alias("ms")).distinct()
        gaps = sessions.consecutive_gaps(offs, "key", "ms", bucket_ms=1_000_000).where(F.col("gap_ms") > 1)
        return gaps.select(
            F.lit(topic).alias("topic"),
            F.col("key").cast("int").alias("topic_partition"),
            (F.col("prev_ms") + 1).cast("bigint").alias("first_missing"),
            (F.col("ms") - 1).cast("bigint").alias("last_missing"),
            (F.col("gap_ms") - 1).cast("bigint").alias("missing"),
        )

    return holes(landing.heartbeat_log(spark, tables_dir), "events").unionByName(
        holes(landing.alert_log(spark, tables_dir), "alerts")
    )


def extract_event_time(spark: SparkSession, tables_dir: str, field: str = "ts") -> DataFrame:
    """Each record's event time: ``int(json[field])``, else the arrival time (``fell_back``)."""
    session.prepare(spark)
    recs = records.distinct_records(landing.heartbeat_log(spark, tables_dir))
    et = records.with_event_time(recs, field, "_et")
    return et.select(
        "topic_partition",
        "record_offset",
        F.coalesce(F.col("_et"), epoch_ms("arrival_time")).alias("event_time"),
        F.col("_et").isNull().alias("fell_back"),
    )


def late_events(spark: SparkSession, tables_dir: str, delay_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Records whose event time lies more than ``delay_ms`` behind the highest event time before them.

    "Before" is arrival order (arrival, partition, offset). The running
    maximum is computed per 10-second arrival chunk and stitched across
    chunks, so no task orders the whole topic.
    """
    session.prepare(spark)
    recs = records.distinct_records(landing.heartbeat_log(spark, tables_dir))
    ev = records.with_event_time(recs, "timestamp", "_et").select(
        "topic_partition",
        "record_offset",
        "source",
        F.coalesce(F.col("_et"), epoch_ms("arrival_time")).alias("event_time"),
        epoch_ms("arrival_time").alias("arrival_ms"),
    ).withColumn("_chunk", floor_ms("arrival_ms", 10 * MS_PER_SECOND))
    with_max = windows.running_max_before(
        ev, "event_time", ["arrival_ms", "topic_partition", "record_offset"], "_chunk", "_max_before"
    )
    late = with_max.withColumn("watermark_ms", F.col("_max_before") - delay_ms).where(
        F.col("event_time") < F.col("watermark_ms")
    )
    return late.select("topic_partition", "record_offset", "source", "event_time", "arrival_ms", "watermark_ms")


def _lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = common.event_rows(spark, tables_dir, keep=("source", "arrival_time"))
    return ev.where(F.col("timestamp") >= 0).select(
        "source", (epoch_ms("arrival_time") - F.col("timestamp")).alias("lag")
    )


def ingest_lag_profile(spark: SparkSession, tables_dir: str, late_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per source: how far broker arrival trails the producer's timestamp."""
    return _lags(spark, tables_dir).groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("lag").cast("bigint").alias("min_lag_ms"),
        F.avg("lag").cast("double").alias("mean_lag_ms"),
        F.max("lag").cast("bigint").alias("max_lag_ms"),
        F.count_if(F.col("lag") > late_ms).alias("late"),
        F.count_if(F.col("lag") < 0).alias("ahead"),
    )


def ingest_lag_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p99 arrival lag per source (mergeable summaries)."""
    q = _lags(spark, tables_dir).groupBy("source").agg(
        F.count(F.lit(1)).alias("events"), F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_q")
    )
    return q.select(
        "source",
        F.col("events").cast("bigint").alias("events"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p99"),
    )


def event_type_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour (of their own timestamp) and normalized type."""
    ev = common.event_rows(spark, tables_dir, keep=()).where(F.col("timestamp") >= 0)
    return ev.groupBy(
        ms_to_timestamp(floor_ms("timestamp", MS_PER_HOUR)).alias("hour"),
        common.normalized_type("type").alias("event_type"),
    ).agg(F.count(F.lit(1)).alias("events"))


def hourly_active_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: records, distinct named sources, keyless records."""
    hb = landing.heartbeat_log(spark, tables_dir)
    hour = ms_to_timestamp(floor_ms(epoch_ms("arrival_time"), MS_PER_HOUR)).alias("hour")
    return hb.groupBy(hour).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("source").alias("sources"),
        F.count_if(F.col("source").isNull()).alias("keyless"),
    )


def approx_distinct_sources_hourly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sources per arrival hour (HyperLogLog++, relative error ``rsd``)."""
    hb = landing.heartbeat_log(spark, tables_dir)
    hour = ms_to_timestamp(floor_ms(epoch_ms("arrival_time"), MS_PER_HOUR)).alias("hour")
    return hb.groupBy(hour).agg(F.approx_count_distinct("source", rsd).cast("double").alias("sources_estimate"))


def top_sources(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` sources by records, with their share of all rows (keyless rows in the total)."""
    hb = landing.heartbeat_log(spark, tables_dir)
    counts = hb.groupBy("source").agg(F.count(F.lit(1)).alias("records"))
    total = counts.agg(F.sum("records").alias("_total"))
    best = counts.where(F.col("source").isNotNull()).orderBy(F.col("records").desc(), F.col("source").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("source").asc())))
    # A one-row total: a cross product with a single row is a broadcast of one value.
    return ranked.crossJoin(F.broadcast(total)).select(
        F.col("rank").cast("int").alias("rank"),
        "source",
        F.col("records").cast("bigint").alias("records"),
        (F.col("records") / F.col("_total")).cast("double").alias("share"),
    )


def approx_heavy_sources(spark: SparkSession, tables_dir: str, share: float = 0.05, max_items: int = 1_000) -> DataFrame:
    """Sources sending at least ``share`` of all records, from a bounded-memory frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items`` counters per partial
    aggregate (a mergeable frequent-items sketch) however many sources exist;
    with that many counters the count error is far below 0.5% of all rows.
    """
    hb = landing.heartbeat_log(spark, tables_dir)
    k = int(1 / share) + 1
    sketch = hb.agg(
        F.expr(f"approx_top_k(source, {k}, {max_items})").alias("_top"), F.count(F.lit(1)).alias("_n")
    )
    items = sketch.select(F.explode("_top").alias("_i"), "_n").select(
        F.col("_i.item").alias("source"), F.col("_i.count").cast("bigint").alias("records_estimate"), "_n"
    )
    # Report at 90% of the share: with estimates within 0.5% of all rows,
    # every source at the share is kept and none far below it.
    return items.where(F.col("source").isNotNull() & (F.col("records_estimate") >= F.lit(0.9 * share) * F.col("_n"))).select(
        "source", "records_estimate"
    )


def sliding_error_rate(spark: SparkSession, tables_dir: str, width_ms: int = 300_000, slide_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Per source, the error share in windows of ``width_ms`` sliding by ``slide_ms`` (event time).

    Events are first counted per source and slide step, then each step's
    counts are spread to the windows that contain it, so the spread works on
    aggregates rather than rows.
    """
    ev = common.event_rows(spark, tables_dir, keep=("source",)).where(F.col("timestamp") >= 0)
    steps = ev.groupBy("source", floor_ms("timestamp", slide_ms).alias("_step")).agg(
        F.count(F.lit(1)).alias("_events"), F.count_if(common.is_error("type")).alias("_errors")
    )
    n = width_ms // slide_ms
    spread = steps.select(
        "source",
        "_events",
        "_errors",
        F.explode(F.sequence(F.col("_step") - (n - 1) * slide_ms, F.col("_step"), F.lit(slide_ms))).alias("_start"),
    )
    win = spread.groupBy("source", "_start").agg(F.sum("_events").alias("events"), F.sum("_errors").alias("errors"))
    return win.select(
        "source",
        ms_to_timestamp("_start").alias("window_start"),
        F.col("events").cast("bigint").alias("events"),
        F.col("errors").cast("bigint").alias("errors"),
        (F.col("errors") / F.col("events")).cast("double").alias("error_share"),
    )
