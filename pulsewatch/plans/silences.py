"""Reports on the gaps between consecutive heartbeats of a source.

All of them start from :func:`pulsewatch.operators.sessions.consecutive_gaps`
(every pair of consecutive arrival times of a key, repeated rows included),
which stays parallel when one source holds a large share of the rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsewatch.functions.timecols import MS_PER_DAY, MS_PER_HOUR, MS_PER_MINUTE, floor_ms, ms_to_timestamp, utc_date
from pulsewatch.operators import graph, sessions, windows
from pulsewatch.plans import common
from pulsewatch.session import store

DEFAULT_THRESHOLD_MS = 30



# DuckDB statements of some reports over the landed heartbeat_log view; the
# tests check the Spark plans against them.
_BEATS = "SELECT coalesce(source, 'all') AS key, epoch_us(arrival_time) // 1000 AS ms FROM heartbeat_log"

HEARTBEAT_GAP_PROFILE_SQL = f"""
WITH e AS ({_BEATS}),
g AS (SELECT key, ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) AS gap FROM e)
SELECT key, count(*) AS n_events, count(*) - 1 AS n_gaps, min(gap) AS min_gap_ms, avg(gap) AS mean_gap_ms,
       max(gap) AS max_gap_ms,
       CASE WHEN count(gap) > 0 THEN (count(*) FILTER (WHERE gap > 30))::DOUBLE / count(gap) END AS share_above
FROM g GROUP BY key
"""

SILENCE_INTERVALS_SQL = f"""
WITH e AS ({_BEATS}),
g AS (SELECT key, lag(ms) OVER (PARTITION BY key ORDER BY ms) AS t, ms AS u FROM e)
SELECT key, t AS silence_start_ms, u AS recovered_ms, u - t AS silence_ms FROM g WHERE u - t > 300000
"""

GAP_HISTOGRAM_SQL = f"""
WITH e AS ({_BEATS}),
g AS (SELECT ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) AS gap FROM e)
SELECT CAST(CASE WHEN gap = 0 THEN -1 ELSE floor(log2(gap)) END AS INTEGER) AS bucket,
       count(*) AS gaps, min(gap) AS min_gap_ms, max(gap) AS max_gap_ms
FROM g WHERE gap IS NOT NULL GROUP BY 1
"""

LONGEST_SILENCES_SQL = f"""
WITH e AS ({_BEATS}),
g AS (SELECT key, lag(ms) OVER (PARTITION BY key ORDER BY ms) AS t, ms AS u FROM e)
SELECT CAST(row_number() OVER (ORDER BY u - t DESC, key, t) AS INTEGER) AS rank, key,
       t AS gap_start_ms, u AS gap_end_ms, u - t AS gap_ms
FROM g WHERE u - t > 0 ORDER BY rank LIMIT 100
"""

UPTIME_SUMMARY_SQL = f"""
WITH e AS ({_BEATS}),
g AS (SELECT key, ms, ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) AS gap FROM e),
k AS (
  SELECT key, min(ms) AS lo, max(ms) AS hi, count(*) FILTER (WHERE gap > 60000) AS s,
         sum(gap) FILTER (WHERE gap > 60000) AS total, max(gap) FILTER (WHERE gap > 60000) AS mx
  FROM g GROUP BY key
)
SELECT key, s + 1 AS runs, ((hi - lo) - coalesce(total, 0))::DOUBLE / (s + 1) AS mean_run_ms, s AS silences,
       CASE WHEN s > 0 THEN total::DOUBLE / s END AS mean_silence_ms, mx AS max_silence_ms
FROM k
"""


def heartbeat_gap_profile(spark: SparkSession, tables_dir: str, threshold_ms: int = DEFAULT_THRESHOLD_MS) -> DataFrame:
    """Per key: events, gaps, min/mean/max gap and the share of gaps above the threshold."""
    beats = common.heartbeats(spark, tables_dir)
    gaps = sessions.consecutive_gaps(beats).groupBy("key").agg(
        F.min("gap_ms").alias("min_gap_ms"),
        F.avg("gap_ms").alias("mean_gap_ms"),
        F.max("gap_ms").alias("max_gap_ms"),
        F.count_if(F.col("gap_ms") > F.lit(threshold_ms)).alias("_above"),
        F.count(F.lit(1)).alias("_gaps"),
    )
    bounds = sessions.key_bounds(beats)
    return bounds.join(gaps, "key", "left").select(
        "key",
        F.col("n").cast("bigint").alias("n_events"),
        (F.col("n") - 1).cast("bigint").alias("n_gaps"),
        F.col("min_gap_ms").cast("bigint").alias("min_gap_ms"),
        F.col("mean_gap_ms").cast("double").alias("mean_gap_ms"),
        F.col("max_gap_ms").cast("bigint").alias("max_gap_ms"),
        (F.col("_above") / F.col("_gaps")).cast("double").alias("share_above"),
    )


def gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of all keys in powers-of-two buckets: -1 for 0 ms, else floor(log2(gap))."""
    gaps = sessions.consecutive_gaps(common.heartbeats(spark, tables_dir))
    # Exact integer log2 through the bit length, no floating point rounding.
    bucket = F.when(F.col("gap_ms") == 0, F.lit(-1)).otherwise(
        (F.length(F.bin(F.col("gap_ms"))) - 1)
    )
    return gaps.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap_ms").cast("bigint").alias("min_gap_ms"),
        F.max("gap_ms").cast("bigint").alias("max_gap_ms"),
    )


def gap_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 gap per key, with bounded memory per key.

    ``percentile_approx`` keeps a mergeable summary per key (rank error about
    1/accuracy), so a hot key needs no more memory than a small one.
    """
    gaps = sessions.consecutive_gaps(common.heartbeats(spark, tables_dir))
    q = gaps.groupBy("key").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "key",
        F.col("gaps").cast("bigint").alias("gaps"),
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def longest_silences(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` longest gaps between consecutive heartbeats of one key, over all history.

    Ranked by gap desc, key asc, start asc. ``orderBy().limit()`` runs as a
    per-partition top-k followed by one small merge.
    """
    gaps = sessions.consecutive_gaps(common.heartbeats(spark, tables_dir)).where(F.col("gap_ms") > 0)
    best = gaps.orderBy(F.col("gap_ms").desc(), F.col("key").asc(), F.col("prev_ms").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("gap_ms").desc(), F.col("key").asc(), F.col("prev_ms").asc()))
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "key",
        F.col("prev_ms").cast("bigint").alias("gap_start_ms"),
        F.col("ms").cast("bigint").alias("gap_end_ms"),
        F.col("gap_ms").cast("bigint").alias("gap_ms"),
    )


def silence_intervals(spark: SparkSession, tables_dir: str, threshold_ms: int = 300_000) -> DataFrame:
    """Every silence longer than ``threshold_ms`` between two heartbeats of a key."""
    gaps = sessions.consecutive_gaps(common.heartbeats(spark, tables_dir))
    return gaps.where(F.col("gap_ms") > threshold_ms).select(
        "key",
        F.col("prev_ms").cast("bigint").alias("silence_start_ms"),
        F.col("ms").cast("bigint").alias("recovered_ms"),
        F.col("gap_ms").cast("bigint").alias("silence_ms"),
    )


def uptime_summary(spark: SparkSession, tables_dir: str, threshold_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Per key: runs between silences over ``threshold_ms``, their mean length, and the silences.

    Runs are one more than the long gaps, and the runs' total length is the
    key's span minus the long gaps, so no per-run rows are needed.
    """
    beats = common.heartbeats(spark, tables_dir)
    long_gaps = (
        sessions.consecutive_gaps(beats)
        .where(F.col("gap_ms") > threshold_ms)
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("_s"), F.sum("gap_ms").alias("_sum"), F.max("gap_ms").alias("_max"))
    )
    bounds = sessions.key_bounds(beats)
    j = bounds.join(long_gaps, "key", "left")
    silences = F.coalesce(F.col("_s"), F.lit(0))
    runs = silences + 1
    up_total = (F.col("last_ms") - F.col("first_ms")) - F.coalesce(F.col("_sum"), F.lit(0))
    return j.select(
        "key",
        runs.cast("bigint").alias("runs"),
        (up_total / runs).cast("double").alias("mean_run_ms"),
        silences.cast("bigint").alias("silences"),
        F.when(silences > 0, F.col("_sum") / silences).cast("double").alias("mean_silence_ms"),
        F.col("_max").cast("bigint").alias("max_silence_ms"),
    )


def source_availability_daily(spark: SparkSession, tables_dir: str, threshold_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Per key and UTC day with arrivals: heartbeats, silences begun, longest gap, availability.

    A silence is the open interval (t + T, u) between consecutive arrivals
    t < u with u - t > T; availability is 1 minus the silence time clipped to
    the day, over a full day.
    """
    beats = common.heartbeats(spark, tables_dir)
    gaps = sessions.consecutive_gaps(beats)
    daily_beats = beats.groupBy("key", floor_ms("ms", MS_PER_DAY).alias("day_ms")).agg(
        F.count(F.lit(1)).alias("heartbeats")
    )
    longest = gaps.groupBy("key", floor_ms("ms", MS_PER_DAY).alias("day_ms")).agg(F.max("gap_ms").alias("longest_gap_ms"))
    sil = gaps.where((F.col("gap_ms") > threshold_ms) & (F.col("gap_ms") > 0)).select(
        "key", (F.col("prev_ms") + threshold_ms).alias("s"), F.col("ms").alias("u")
    )
    begun = sil.groupBy("key", floor_ms("s", MS_PER_DAY).alias("day_ms")).agg(F.count(F.lit(1)).alias("silences"))
    # Spread each silence over the UTC days it touches (bounded by its length in days).
    spread = sil.select(
        "key",
        "s",
        "u",
        F.explode(F.sequence(floor_ms("s", MS_PER_DAY), floor_ms(F.col("u") - 1, MS_PER_DAY), F.lit(MS_PER_DAY))).alias("day_ms"),
    )
    clipped = spread.select(
        "key",
        "day_ms",
        (F.least(F.col("u"), F.col("day_ms") + MS_PER_DAY) - F.greatest(F.col("s"), F.col("day_ms"))).alias("_len"),
    ).where(F.col("_len") > 0)
    silent = clipped.groupBy("key", "day_ms").agg(F.sum("_len").alias("_silent_ms"))
    out = (
        daily_beats.join(begun, ["key", "day_ms"], "left")
        .join(longest, ["key", "day_ms"], "left")
        .join(silent, ["key", "day_ms"], "left")
    )
    return out.select(
        "key",
        utc_date("day_ms").alias("day"),
        F.col("heartbeats").cast("bigint").alias("heartbeats"),
        F.coalesce(F.col("silences"), F.lit(0)).cast("bigint").alias("silences"),
        F.col("longest_gap_ms").cast("bigint").alias("longest_gap_ms"),
        (F.lit(1.0) - F.coalesce(F.col("_silent_ms"), F.lit(0)) / F.lit(float(MS_PER_DAY))).alias("availability"),
    )


def concurrent_silences(spark: SparkSession, tables_dir: str, threshold_ms: int = 300_000) -> DataFrame:
    """Per UTC minute, how many sources are inside a silence longer than ``threshold_ms``.

    A silence (t, u) covers minute m when t + T <= m < u. Each silence adds
    +1 at its first covered minute and -1 after its last; a running sum over
    the minutes gives the count. The sum runs in two levels (days, then
    minutes inside a day), so no task orders all minutes.
    """
    gaps = sessions.consecutive_gaps(common.source_heartbeats(spark, tables_dir)).where(F.col("gap_ms") > threshold_ms)
    first_m = F.col("prev_ms") + threshold_ms
    first_m = first_m + F.pmod(-first_m, F.lit(MS_PER_MINUTE))  # ceil to a minute
    end_m = F.col("ms") - 1
    end_m = floor_ms(end_m, MS_PER_MINUTE) + MS_PER_MINUTE  # first minute no longer covered
    spans = gaps.select(first_m.alias("a"), end_m.alias("b")).where(F.col("a") < F.col("b"))
    deltas = (
        spans.select(F.col("a").alias("m"), F.lit(1).alias("d"))
        .unionByName(spans.select(F.col("b").alias("m"), F.lit(-1).alias("d")))
        .groupBy("m")
        .agg(F.sum("d").alias("d"))
    )
    # Every minute from the first change to the last one; bounded by the time span.
    grid = deltas.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(MS_PER_MINUTE))).alias("m")
    )
    minutes = grid.join(deltas, "m", "left").withColumn("d", F.coalesce(F.col("d"), F.lit(0)))
    minutes = minutes.withColumn("_day", floor_ms("m", MS_PER_DAY))
    in_day = Window.partitionBy("_day").orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = minutes.withColumn("_local", F.sum("d").over(in_day))
    day_tot = minutes.groupBy("_day").agg(F.sum("d").alias("_tot"))
    before = day_tot.withColumn(
        "_before", F.sum("_tot").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_day", F.coalesce(F.col("_before"), F.lit(0)).alias("_before"))
    counted = local.join(before, "_day").withColumn("silent_sources", F.col("_local") + F.col("_before"))
    return counted.where(F.col("silent_sources") > 0).select(
        ms_to_timestamp("m").alias("minute"), F.col("silent_sources").cast("bigint").alias("silent_sources")
    )


def silence_starts(spark: SparkSession, tables_dir: str, threshold_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Per named source, the last arrival of each run (T = ``threshold_ms``), the last run included."""
    runs = sessions.gap_runs(common.source_heartbeats(spark, tables_dir), "key", "ms", threshold_ms)
    return runs.select("key", F.col("last_ms").alias("start_ms"))


def correlated_silences(
    spark: SparkSession,
    tables_dir: str,
    threshold_ms: int = MS_PER_MINUTE,
    within_ms: int = 10_000,
    min_coincidences: int = 3,
) -> DataFrame:
    """Pairs of sources whose silences start within ``within_ms`` of each other at least ``min_coincidences`` times.

    A band join on time: starts are bucketed by ``within_ms`` and each start
    meets the starts of its own and the next bucket, so only starts that can
    coincide are ever paired; pair counts are aggregated right away.
    """
    starts = store(silence_starts(spark, tables_dir, threshold_ms), "silence-starts")
    a = starts.select(F.col("key").alias("source_a"), F.col("start_ms").alias("ta"), F.floor(F.col("start_ms") / within_ms).alias("_b"))
    b = starts.select(F.col("key").alias("source_b"), F.col("start_ms").alias("tb"), F.floor(F.col("start_ms") / within_ms).alias("_bb"))
    b = b.select("source_b", "tb", F.explode(F.array(F.col("_bb"), F.col("_bb") - 1, F.col("_bb") + 1)).alias("_b"))
    pairs = a.join(b, "_b").where(
        (F.col("source_a") < F.col("source_b")) & (F.abs(F.col("ta") - F.col("tb")) <= within_ms)
    )
    counted = pairs.groupBy("source_a", "source_b").agg(F.count(F.lit(1)).alias("coincidences"))
    return counted.where(F.col("coincidences") >= min_coincidences).select(
        "source_a", "source_b", F.col("coincidences").cast("bigint").alias("coincidences")
    )


def outage_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources that fail together: connected components of the correlated-silence graph.

    group_id is the smallest source name of the component.
    """
    edges = correlated_silences(spark, tables_dir).select(F.col("source_a").alias("src"), F.col("source_b").alias("dst"))
    comps = graph.connected_components(spark, edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("vertex").alias("source"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint").alias("group_size")
    )


def alert_storm_suppression(spark: SparkSession, tables_dir: str, threshold_ms: int = MS_PER_MINUTE, within_ms: int = 10_000) -> DataFrame:
    """One incident for all sources of a zone that fail together within ``within_ms``, instead of one for each.

    The zone is the part of a source's name after its last dot, the group that of
    :func:`outage_groups`. The earliest alert of a zone and group opens an incident that takes
    every alert up to ``within_ms`` after it; the next one opens the next incident.
    Columns: zone, group_id, opened_ms, alerts, sources (in byte order).
    """
    alerts = silence_starts(spark, tables_dir, threshold_ms).select(F.col("key").alias("source"), (F.col("start_ms") + threshold_ms).alias("ms"))
    groups = outage_groups(spark, tables_dir).select("source", "group_id")
    alerts = alerts.join(groups, "source", "left").withColumn("group_id", F.coalesce("group_id", "source"))
    alerts = store(alerts.withColumn("zone", F.substring_index("source", ".", -1)), "storm-alerts")
    opened = windows.anchored_windows(alerts, ["zone", "group_id"], "ms", within_ms)
    return opened.groupBy("zone", "group_id", "opened_ms").agg(
        F.count(F.lit(1)).alias("alerts"), F.array_sort(F.collect_set("source")).alias("sources")
    )


def degraded_source_hours(spark: SparkSession, tables_dir: str, share: float = 0.1) -> DataFrame:
    """Hours in which a source sent something, but less than ``share`` of its usual number of records.

    Usual is the median over the hours in which it sent anything. Columns: key, hour, records, usual.
    """
    hours = common.heartbeats(spark, tables_dir).groupBy("key", floor_ms("ms", MS_PER_HOUR).alias("hour_ms")).agg(F.count(F.lit(1)).alias("records"))
    # Grouped by the count as well, so that the median sees each count once.
    usual = hours.groupBy("key", "records").agg(F.count(F.lit(1)).alias("n")).groupBy("key").agg(F.percentile("records", 0.5, F.col("n")).alias("usual"))
    limit = F.col("usual").cast("decimal(20,1)") * F.lit(Decimal(str(share)))  # exact, as a tenth is not less than a tenth
    found = hours.join(usual, "key").where(F.col("records") < limit)
    return found.select("key", ms_to_timestamp("hour_ms").alias("hour"), "records", "usual")
