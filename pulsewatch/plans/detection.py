"""Silence detection over stored history (batch replay of the detector).

The live detector keeps, per key, the last arrival time and the number of
heartbeats since its last alert, and arms a timer at ``last + T``. When the
timer fires with no newer heartbeat, it emits ``missing_event, count: N``
stamped with the missed deadline and resets the count. Replayed over
history, one alert is exactly one gap-based run (see
:mod:`pulsewatch.operators.sessions`): ``count`` is the run's size and
``timestamp`` its last arrival plus T. The end of the input counts as
silence, so the last run alerts too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.functions import alerts as al
from pulsewatch.functions import json_codec as jc
from pulsewatch.functions.keys import source_key
from pulsewatch.functions.timecols import MS_PER_MINUTE, epoch_ms
from pulsewatch.operators import records, sessions, windows
from pulsewatch.plans import common
from pulsewatch.sources import landing

DEFAULT_THRESHOLD_MS = 30
# Candidate thresholds of the tuning sweep: 30 ms, 1 s, 1 min, 5 min, 1 h.
SWEEP_THRESHOLDS_MS = (30, 1_000, 60_000, 300_000, 3_600_000)


# DuckDB statement of missing_events_by_source (T = 30 ms), used by the tests
# as an independent statement of the rule over the landed heartbeat_log view.
MISSING_EVENTS_BY_SOURCE_SQL = """
WITH e AS (
  SELECT coalesce(source, 'all') AS key, epoch_us(arrival_time) // 1000 AS ms FROM heartbeat_log
), g AS (
  SELECT key, ms,
         lead(ms) OVER (PARTITION BY key ORDER BY ms) AS next_ms,
         row_number() OVER (PARTITION BY key ORDER BY ms) AS rn
  FROM e
), ends AS (
  SELECT key, ms, rn - coalesce(lag(rn) OVER (PARTITION BY key ORDER BY rn), 0) AS n
  FROM g WHERE next_ms IS NULL OR next_ms - ms > 30
)
SELECT key, 'missing_event, count: ' || n AS alert, ms + 30 AS "timestamp", n AS "count" FROM ends
"""



THRESHOLD_SWEEP_SQL = """
WITH e AS (SELECT coalesce(source, 'all') AS key, epoch_us(arrival_time) // 1000 AS ms FROM heartbeat_log),
g AS (SELECT key, ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) AS gap FROM e),
t AS (SELECT unnest([30, 1000, 60000, 300000, 3600000]) AS threshold_ms)
SELECT key, CAST(threshold_ms AS BIGINT) AS threshold_ms, 1 + count(*) FILTER (WHERE gap > threshold_ms) AS alerts,
       count(*) AS events
FROM g, t GROUP BY key, threshold_ms
"""


def detect_missing_events(beats: DataFrame, threshold_ms: int | str = DEFAULT_THRESHOLD_MS, among: DataFrame | None = None) -> DataFrame:
    """Alerts of a heartbeat frame (key, ms): key, alert, timestamp, count.

    ``threshold_ms`` may name a per-key threshold column of ``beats``; the
    result then also carries ``threshold_ms``. ``among`` as in :func:`sessions.gap_runs`.
    """
    runs = sessions.gap_runs(beats, "key", "ms", threshold_ms, among=among)
    t = F.col("threshold_ms") if isinstance(threshold_ms, str) else F.lit(threshold_ms)
    out = runs.select(
        "key",
        al.alert_text(al.MISSING_EVENT, F.col("count")).alias("alert"),
        (F.col("last_ms") + t).cast("bigint").alias("timestamp"),
        F.col("count").cast("bigint").alias("count"),
        *([t.cast("bigint").alias("threshold_ms")] if isinstance(threshold_ms, str) else []),
    )
    return out


def missing_events_by_source(
    spark: SparkSession,
    tables_dir: str,
    threshold_ms: int = DEFAULT_THRESHOLD_MS,
    key: Column | None = None,
) -> DataFrame:
    """One alert per silence longer than ``threshold_ms`` after a run of heartbeats, per key.

    Every landed row is a heartbeat (NULL, non-JSON and repeated rows too);
    the clock is the broker arrival time. ``key`` defaults to the source
    ('all' for keyless records); pass ``F.lit('all')`` for the single-key
    detector.
    """
    return detect_missing_events(common.heartbeats(spark, tables_dir, key), threshold_ms)


# DuckDB statement of missing_events_by_user (users silent for over a day).
MISSING_EVENTS_BY_USER_SQL = """
WITH e AS (
  SELECT CAST(user_id AS VARCHAR) AS key, epoch_us(ts) // 1000 AS ms
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
g AS (
  SELECT key, ms, lead(ms) OVER (PARTITION BY key ORDER BY ms) AS next_ms,
         row_number() OVER (PARTITION BY key ORDER BY ms) AS rn
  FROM e
),
ends AS (
  SELECT key, ms, rn - coalesce(lag(rn) OVER (PARTITION BY key ORDER BY rn), 0) AS n
  FROM g WHERE next_ms IS NULL OR next_ms - ms > 86400000
)
SELECT key, 'missing_event, count: ' || n AS alert, ms + 86400000 AS "timestamp", n AS "count" FROM ends
"""


def missing_events_by_user(spark: SparkSession, tables_dir: str, threshold_ms: int = 86_400_000) -> DataFrame:
    """Users who went silent for longer than ``threshold_ms`` (default a day), and after how many events.

    The same detector over the application events table, keyed by user.
    Events without a user or a time cannot be attributed and are skipped.
    """
    ev = landing.user_events(spark, tables_dir).where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    beats = ev.select(F.col("user_id").cast("string").alias("key"), epoch_ms("ts").alias("ms"))
    return detect_missing_events(beats, threshold_ms)


def missing_events_event_time(
    spark: SparkSession,
    tables_dir: str,
    field: str = "timestamp",
    threshold_ms: int = DEFAULT_THRESHOLD_MS,
) -> DataFrame:
    """Detection on the time each event carries (``int(json[field])``), falling back to arrival.

    Replays history by event time; nothing is dropped for lateness, so the
    result is the same whatever order the records arrived in.
    """
    session.prepare(spark)
    hb = records.with_event_time(landing.heartbeat_log(spark, tables_dir), field, "_et")
    beats = hb.select(
        source_key("source").alias("key"),
        F.coalesce(F.col("_et"), epoch_ms("arrival_time")).alias("ms"),
    )
    return detect_missing_events(beats, threshold_ms)


def threshold_sweep(spark: SparkSession, tables_dir: str, thresholds_ms: tuple[int, ...] = SWEEP_THRESHOLDS_MS) -> DataFrame:
    """Per key and candidate threshold: how many alerts detection would raise.

    A key's runs under T are one more than its gaps longer than T, so all
    thresholds come from a single pass over the consecutive gaps.
    """
    beats = common.heartbeats(spark, tables_dir)
    gaps = sessions.consecutive_gaps(beats)
    over = gaps.groupBy("key").agg(
        *[F.count_if(F.col("gap_ms") > F.lit(t)).alias(f"over_{t}") for t in thresholds_ms]
    )
    bounds = sessions.key_bounds(beats)
    per_key = bounds.join(over, "key", "left")
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(t).cast("bigint").alias("threshold_ms"), (F.coalesce(F.col(f"over_{t}"), F.lit(0)) + 1).alias("alerts"))
                for t in thresholds_ms
            ]
        )
    ).alias("s")
    return per_key.select("key", F.col("n").alias("events"), rows).select(
        "key",
        F.col("s.threshold_ms").alias("threshold_ms"),
        F.col("s.alerts").cast("bigint").alias("alerts"),
        F.col("events").cast("bigint").alias("events"),
    )


def adaptive_threshold_alerts(
    spark: SparkSession, tables_dir: str, quantile: float = 0.99, factor: int = 2, floor_ms: int = DEFAULT_THRESHOLD_MS
) -> DataFrame:
    """Detection with a per-key threshold learned from history.

    threshold = max(floor, factor * p), p the key's nearest-rank ``quantile``
    of its gaps (``percentile_disc``, which keeps a count per distinct gap
    value, so memory follows distinct values, not rows). Keys without gaps
    use the floor.
    """
    beats = common.heartbeats(spark, tables_dir)
    gaps = sessions.consecutive_gaps(beats)
    learned = gaps.groupBy("key").agg(
        F.expr(f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY gap_ms)").alias("_p")
    )
    keys = beats.select("key").distinct()
    thresholds = keys.join(learned, "key", "left").select(
        "key",
        F.greatest(F.lit(floor_ms).cast("bigint"), F.coalesce(F.col("_p").cast("bigint") * factor, F.lit(floor_ms).cast("bigint"))).alias("threshold_ms"),
    )
    # A shuffle join on key; adaptive execution splits a hot key's partition.
    beats_t = beats.join(thresholds, "key")
    alerts = detect_missing_events(beats_t, "threshold_ms", among=beats)
    return alerts.select("key", "threshold_ms", "count", "timestamp")


def detector_state_snapshot(
    spark: SparkSession,
    tables_dir: str,
    as_of_ms: int = 1_744_243_200_000,
    threshold_ms: int = DEFAULT_THRESHOLD_MS,
) -> DataFrame:
    """The detector's keyed state at ``as_of_ms``: last arrival and the count since the last alert.

    The count is the size of the key's last run, or 0 once the alert due at
    ``last_seen + T`` has fired (it resets the count).
    """
    beats = common.heartbeats(spark, tables_dir).where(F.col("ms") <= F.lit(as_of_ms))
    runs = sessions.gap_runs(beats, "key", "ms", threshold_ms)
    last = runs.groupBy("key").agg(
        F.max("last_ms").alias("last_seen"), F.max_by("count", "last_ms").alias("_last_count")
    )
    return last.select(
        "key",
        F.col("last_seen").cast("bigint").alias("last_seen"),
        F.when(F.col("last_seen") + F.lit(threshold_ms) > F.lit(as_of_ms), F.col("_last_count"))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("count"),
    )


def alert_audit(spark: SparkSession, tables_dir: str, threshold_ms: int = DEFAULT_THRESHOLD_MS) -> DataFrame:
    """Which missing-event alerts on the alert topic the source-keyed detector reproduces exactly.

    One row per decoded feed alert whose text is 'missing_event, count: N':
    reproduced when a detected alert has the same key, deadline and count.
    """
    feed = common.alert_rows(spark, tables_dir).withColumn("_n", al.missing_event_count("alert"))
    feed = feed.where(F.col("alert").rlike(r"^missing_event, count: [0-9]+\z"))
    detected = missing_events_by_source(spark, tables_dir, threshold_ms).select(
        F.col("key").alias("_k"), F.col("timestamp").alias("_ts"), F.col("count").alias("_c"), F.lit(True).alias("_hit")
    )
    # There may be nearly as many alerts as heartbeats.
    detected = detected.repartition(session.parts_for(common.heartbeats(spark, tables_dir)), "_k", "_ts", "_c")
    joined = feed.join(
        detected,
        (feed["key"] == detected["_k"]) & (feed["timestamp"] == detected["_ts"]) & (feed["_n"] == detected["_c"]),
        "left",
    )
    return joined.select(
        "topic_partition",
        "record_offset",
        "key",
        "timestamp",
        F.coalesce(F.col("_hit"), F.lit(False)).alias("reproduced"),
    )


def flapping_sources(
    spark: SparkSession,
    tables_dir: str,
    threshold_ms: int = MS_PER_MINUTE,
    window_ms: int = 3_600_000,
    min_alerts: int = 4,
) -> DataFrame:
    """Keys whose one-minute-silence alerts flap: at least ``min_alerts`` within an hour.

    For each alert x, in_hour(x) counts the key's alerts in (x - 1 h, x].
    Reports the largest in_hour and the earliest alert reaching it.
    """
    alerts = detect_missing_events(common.heartbeats(spark, tables_dir), threshold_ms)
    counted = windows.trailing_count(alerts.select("key", "timestamp"), "key", "timestamp", window_ms, "in_hour")
    best = counted.groupBy("key").agg(F.max("in_hour").alias("max_alerts_per_hour"))
    first = (
        counted.join(best, "key")
        .where(F.col("in_hour") == F.col("max_alerts_per_hour"))
        .groupBy("key", "max_alerts_per_hour")
        .agg(F.min("timestamp").alias("first_flap_ms"))
    )
    return first.where(F.col("max_alerts_per_hour") >= min_alerts).select(
        "key", F.col("max_alerts_per_hour").cast("bigint").alias("max_alerts_per_hour"), F.col("first_flap_ms").cast("bigint").alias("first_flap_ms")
    )


def error_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded error events with a valid time: key, topic_partition, record_offset, timestamp.

    Records whose raw text cannot spell 'error' are dropped before the
    de-duplication shuffle and the JSON parse (an exact pre-filter).
    """
    session.prepare(spark)
    return find_errors(landing.heartbeat_log(spark, tables_dir))


def find_errors(landed: DataFrame) -> DataFrame:
    """Error events among landed event records, once per record: key, topic_partition, record_offset, timestamp."""
    ev = records.decode_events(records.distinct_records(landed.where(jc.may_contain_text("value", "error")), among=landed), keep=("source",))
    return ev.where(common.is_error("type") & (F.col("timestamp") >= 0)).select(
        source_key("source").alias("key"), "topic_partition", "record_offset", "timestamp"
    )


def find_bursts(errors: DataFrame, min_errors: int = 5, window_ms: int = 300_000) -> DataFrame:
    """The errors whose key has at least ``min_errors`` errors in the window ``(t - window_ms, t]`` ending at them."""
    counted = windows.trailing_count(errors, "key", "timestamp", window_ms, "errors_in_window")
    return counted.where(F.col("errors_in_window") >= min_errors).select(
        "key", "topic_partition", "record_offset", "timestamp", F.col("errors_in_window").cast("bigint").alias("errors_in_window")
    )


def error_burst(spark: SparkSession, tables_dir: str, min_errors: int = 5, window_ms: int = 300_000) -> DataFrame:
    """Each error event whose key has at least ``min_errors`` errors in the ``window_ms`` ending at it.

    The window is (t - W, t] on the event's own timestamp, ties included.
    """
    return find_bursts(error_events(spark, tables_dir), min_errors, window_ms)


def error_burst_alerts(spark: SparkSession, tables_dir: str, min_errors: int = 5, window_ms: int = 300_000) -> DataFrame:
    """The error-burst rule as alert records: 'error_burst, count: n' plus the JSON message."""
    bursts = error_burst(spark, tables_dir, min_errors, window_ms)
    alert = al.alert_text(al.ERROR_BURST, F.col("errors_in_window"))
    return bursts.select(
        "topic_partition",
        "record_offset",
        "key",
        "timestamp",
        alert.alias("alert"),
        al.alert_json(F.col("key"), alert, F.col("timestamp")).alias("value"),
    )


def with_alert_json(alerts: DataFrame) -> DataFrame:
    """Add ``value``: the alert message as JSON with key, alert and timestamp."""
    return alerts.withColumn("value", al.alert_json(F.col("key"), F.col("alert"), F.col("timestamp")))


def silence_alerts_single_key(spark: SparkSession, tables_dir: str, threshold_ms: int = DEFAULT_THRESHOLD_MS) -> DataFrame:
    """The deployed detector's rule: every record under the one key 'all'."""
    alerts = missing_events_by_source(spark, tables_dir, threshold_ms, key=F.lit("all"))
    return with_alert_json(alerts)


__all__ = [
    "adaptive_threshold_alerts",
    "alert_audit",
    "detect_missing_events",
    "detector_state_snapshot",
    "error_burst",
    "error_burst_alerts",
    "flapping_sources",
    "missing_events_by_source",
    "missing_events_event_time",
    "threshold_sweep",
]
