"""Consecutive gaps and gap-based runs per key, parallel even for one hot key.

The detector's state and timers amount to gap-based sessions: order a key's
times; a *run* ends where the next time exceeds the previous one by more than
the threshold T (a gap of exactly T continues it, equal times stay together).
One alert is one closed run.

The textbook plan (``Window.partitionBy(key).orderBy(ms)`` or
``session_window``) sorts every key inside one task, so a source that holds a
third of all rows becomes one task holding a third of the data. Both
operators here split each key's timeline into fixed time buckets
(``bucket_ms``, default one minute):

1. rows are shuffled by (key, bucket) and sorted inside each bucket, so the
   row-level work of a hot key spreads over as many tasks as it has buckets;
2. each bucket is reduced to a few summary rows (its first and last time,
   its local runs);
3. only those summaries are ordered per key to stitch buckets together.
   Their number per key is bounded by the time span / ``bucket_ms``, not by
   the key's row count.

Both operators keep every row: repeated times are separate heartbeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.timecols import MS_PER_MINUTE
from pulsewatch.session import parts_for

DEFAULT_BUCKET_MS = MS_PER_MINUTE

_B = "_bucket"


def _bucketed(df: DataFrame, key: str, ms: str, bucket_ms: int) -> DataFrame:
    return df.select(F.col(key), F.col(ms), F.floor(F.col(ms) / F.lit(bucket_ms)).alias(_B))


def key_bounds(df: DataFrame, key: str = "key", ms: str = "ms") -> DataFrame:
    """Per key: rows, first and last time. A partial aggregation, safe under skew."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
    )


def consecutive_gaps(df: DataFrame, key: str = "key", ms: str = "ms", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Every pair of consecutive times of a key: (key, prev_ms, ms, gap_ms).

    A key with n rows gives n - 1 pairs; equal times give gaps of 0. Rows with
    a NULL time are ignored.
    """
    rows = _bucketed(df.where(F.col(ms).isNotNull()), key, ms, bucket_ms)
    in_bucket = Window.partitionBy(key, _B).orderBy(ms)
    ordered = rows.withColumn("prev_ms", F.lag(ms).over(in_bucket))
    inner = ordered.where(F.col("prev_ms").isNotNull()).select(key, "prev_ms", ms)

    # The first row of each bucket pairs with the last row of the key's
    # previous non-empty bucket; the per-key ordering only sees buckets.
    buckets = ordered.groupBy(key, _B).agg(F.min(ms).alias("_first"), F.max(ms).alias("_last"))
    by_bucket = Window.partitionBy(key).orderBy(_B)
    across = (
        buckets.withColumn("prev_ms", F.lag("_last").over(by_bucket))
        .where(F.col("prev_ms").isNotNull())
        .select(key, "prev_ms", F.col("_first").alias(ms))
    )
    return inner.unionByName(across).withColumn("gap_ms", F.col(ms) - F.col("prev_ms"))


def gap_runs(
    df: DataFrame,
    key: str = "key",
    ms: str = "ms",
    threshold_ms: int | str = 30,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    among: DataFrame | int | None = None,
) -> DataFrame:
    """Gap-based runs: (key, first_ms, last_ms, count), one row per run, the last run included.

    A run ends where the next time of the key exceeds the previous one by more
    than the threshold. Per key, counts sum to the key's rows.
    ``threshold_ms`` is a number, or the name of a column of ``df`` holding a
    per-key threshold (constant within each key). The rows are counted first; if
    that is slow, pass their number, or a frame with at least as many rows, as ``among``.
    """
    parts = parts_for(df, among) if isinstance(among, int) else parts_for(df if among is None else among)
    t = F.col(threshold_ms) if isinstance(threshold_ms, str) else F.lit(threshold_ms)
    rows = df.where(F.col(ms).isNotNull()).select(key, ms, F.floor(F.col(ms) / F.lit(bucket_ms)).alias(_B), t.alias("_t"))

    def runs_within(pieces: DataFrame, by: list[str], first: str, last: str, count: Column) -> DataFrame:
        """Join what lies at most the threshold apart; all rows with equal ``by`` are in one task."""
        along = Window.partitionBy(*by).orderBy(first)
        before = F.lag(last).over(along)
        start = F.when(before.isNull() | (F.col(first) - before > F.col("_t")), F.col(first))
        # A row belongs to the latest start at or before it.
        started = pieces.withColumn("_start", start).withColumn(
            "_run", F.max("_start").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        )
        return started.groupBy(*by, "_run").agg(F.max(last).alias("_last"), count.alias("_n"), F.first("_t").alias("_t"))

    # Pieces: runs as seen inside one bucket.
    pieces = runs_within(rows.repartition(parts, key, _B), [key, _B], ms, ms, F.count(F.lit(1))).withColumnRenamed("_run", "_first")
    # Only the first and the last piece of a bucket can go on in another one. They are
    # ordered per key; the others stay with their bucket, where none of them meet.
    in_bucket = Window.partitionBy(key, _B)
    inner = (F.col("_first") > F.min("_first").over(in_bucket)) & (F.col("_first") < F.max("_first").over(in_bucket))
    placed = pieces.withColumn("_inner", inner).withColumn("_home", F.when(F.col("_inner"), F.col(_B))).drop("_inner", _B)
    runs = runs_within(placed.repartition(parts, key, "_home"), [key, "_home"], "_first", "_last", F.sum("_n"))
    # A per-key threshold column is returned with the runs; a constant is not.
    threshold = [F.col("_t").alias("threshold_ms")] if isinstance(threshold_ms, str) else []
    return runs.select(key, F.col("_run").alias("first_ms"), F.col("_last").alias("last_ms"), F.col("_n").alias("count"), *threshold)


def merge_runs(runs: DataFrame, threshold_ms: int = 30, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Join runs (key, first_ms, last_ms, count) that overlap or lie at most the threshold apart.

    The runs may come from any parts of the data, in any order. Returns (key,
    first_ms, last_ms, count, before_ms), where ``before_ms`` is the end of the
    key's run before, NULL for its first. As in :func:`gap_runs`, the runs of a
    key are ordered within time buckets, and only bucket summaries per key.
    """
    rows = runs.select("key", "first_ms", "last_ms", "count", F.floor(F.col("first_ms") / F.lit(bucket_ms)).alias(_B))
    parts = parts_for(runs)
    rows = rows.repartition(parts, "key", _B)
    earlier_buckets = Window.partitionBy("key").orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    in_bucket = Window.partitionBy("key", _B).orderBy("first_ms", "last_ms")

    buckets = rows.groupBy("key", _B).agg(F.max("last_ms").alias("_last"))
    rows = rows.join(buckets.select("key", _B, F.max("_last").over(earlier_buckets).alias("_earlier")), ["key", _B])
    # How far the key's runs before this one reach; a run that begins later than that plus the threshold is a new one.
    rows = rows.withColumn("_reached", F.greatest("_earlier", F.max("last_ms").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1))))
    new = F.col("_reached").isNull() | (F.col("first_ms") - F.col("_reached") > threshold_ms)
    rows = rows.withColumn("_start", F.when(new, F.col("first_ms"))).withColumn("_before", F.when(new, F.col("_reached")))
    rows = rows.withColumn("_start", F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    sums = [F.max("last_ms").alias("last_ms"), F.sum("count").alias("count"), F.max("_before").alias("_before")]
    pieces = rows.groupBy("key", _B, "_start").agg(*sums)

    # A piece without a start of its own continues the latest run of the buckets before. Only such pieces
    # and the latest run of each bucket are ordered per key; the others stay with their bucket.
    home = F.when(F.col("_start") < F.max("_start").over(Window.partitionBy("key", _B)), F.col(_B))
    placed = pieces.withColumn("_home", home).repartition(parts, "key", "_home")
    along = Window.partitionBy("key", "_home").orderBy(_B, F.col("_start").asc_nulls_first())
    latest = F.max("_start").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = placed.withColumn("first_ms", latest).groupBy("key", "_home", "first_ms").agg(*sums)
    return whole.select("key", "first_ms", "last_ms", "count", F.col("_before").alias("before_ms"))
