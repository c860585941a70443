"""Runs of heartbeats that a stream keeps up to date, whatever the order in which records land.

A run of a key ends with a silence longer than the threshold, which is one
alert. Records that land late can lengthen a run, join two of them, or begin a
new one between others. Each micro-batch is reduced to runs, which are merged
with the stored ones that they can touch. Two tables are kept:

* ``newest/batch=<id>``: every key's newest run after that batch;
* ``log/day=<day>/batch=<id>``: the runs that the batch added, changed or took
  back, by the day that they end on. The newest version of a run counts.

While records land in order, a batch needs only the newest runs. The log is read
for keys with late records, from the day of the earliest of them on. A batch that
is run again reads what earlier batches left and replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.functions.timecols import MS_PER_DAY, MS_PER_MINUTE
from pulsewatch.operators import sessions

RUN = ["first_ms", "count", "before_ms"]  # of the run of a key that ends at last_ms
RUN_SCHEMA = "key string, first_ms bigint, last_ms bigint, count bigint, before_ms bigint"


def bucket_width(rows: int, first_ms: int | None, last_ms: int | None) -> int:
    """How wide to make the time buckets in which the runs of a key are found, from a minute to a day.

    Wide buckets leave fewer pieces to join. On average a bucket holds no more
    than ``session.ROWS_PER_TASK`` rows, even if one key has them all.
    """
    if not rows or first_ms is None:
        return MS_PER_MINUTE
    return min(max((last_ms - first_ms) * session.ROWS_PER_TASK // rows, MS_PER_MINUTE), MS_PER_DAY)


def _logged(like: DataFrame, store: str, batch_id: int, since_ms: int) -> DataFrame:
    """The runs that end at ``since_ms`` or later, as the batches before left them."""
    spark, log = like.sparkSession, f"{store}/log"
    days = [d for d in session.partitions(spark, log, "day") if int(d) >= since_ms // MS_PER_DAY]
    if not days:
        return like.limit(0).select("key", "last_ms", *RUN)
    reader = spark.read.schema(RUN_SCHEMA + ", live boolean, day bigint, batch bigint").option("basePath", log)
    rows = reader.parquet(*[f"{log}/day={d}" for d in days]).where((F.col("batch") < batch_id) & (F.col("last_ms") >= since_ms))
    newest = rows.groupBy("key", "last_ms").agg(F.max_by(F.struct(*RUN, "live"), "batch").alias("run"))
    return newest.where("run.live").select("key", "last_ms", *[f"run.{c}" for c in RUN])


def update(beats: DataFrame, store: str, batch_id: int, threshold_ms: int, now_ms: int) -> DataFrame:
    """Merge a batch of heartbeats (key, ms) into the stored runs and return what changed.

    Columns: key, last_ms, first_ms, count, before_ms (end of the run before) and
    ``live``, false for a run that is no more. A run appears once its
    silence has lasted longer than the threshold at ``now_ms``, never before.
    """
    spark = beats.sparkSession
    rows, *span = beats.agg(F.count(F.lit(1)), F.min("ms"), F.max("ms")).first()
    width = bucket_width(rows, *span)
    found = sessions.gap_runs(beats, "key", "ms", threshold_ms, width, among=rows)
    new = session.store(found.withColumn("before_ms", F.lit(None).cast("bigint")), "new-runs")
    if batch_id:
        newest = spark.read.schema(RUN_SCHEMA + ", live boolean").parquet(f"{store}/newest/batch={batch_id - 1}")
    else:
        newest = new.limit(0).withColumn("live", F.lit(True))
    ends = newest.select("key", F.col("last_ms").alias("_end"))
    late = new.join(ends, "key").where(F.col("first_ms") <= F.col("_end") + threshold_ms)
    since = late.where(F.col("first_ms") <= F.col("_end")).agg(F.min("first_ms")).first()[0]
    known = newest
    if since is not None:
        logged = _logged(new, store, batch_id, since - threshold_ms).join(late.select("key").distinct(), "key", "left_semi")
        # The newest runs are in the log as well, once they are over.
        known = known.unionByName(logged.join(newest, ["key", "last_ms"], "left_anti").withColumn("live", F.lit(True)))
    known = session.store(known, "known-runs")

    merged = session.store(sessions.merge_runs(new.unionByName(known.drop("live")), threshold_ms, width), "merged-runs")
    # The first run at hand follows the one that the first known run followed.
    followed = known.groupBy("key").agg(F.min_by("before_ms", "first_ms").alias("_before"))
    firsts = merged.where("before_ms IS NULL").join(followed, "key", "left").withColumn("before_ms", F.col("_before")).drop("_before")
    over = F.col("last_ms") + threshold_ms <= now_ms
    merged = merged.where("before_ms IS NOT NULL").unionByName(firsts).withColumn("live", over)
    # Column by column: Spark would sort all rows to aggregate structs.
    last = merged.groupBy("key").agg(*[F.max_by(c, "last_ms").alias(c) for c in ("first_ms", "last_ms", "count", "before_ms", "live")])
    last.write.mode("overwrite").parquet(f"{store}/newest/batch={batch_id}")

    def version(runs: DataFrame, name: str) -> DataFrame:
        return runs.where("live").select("key", "last_ms", F.col("live").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in RUN])

    both = version(known, "was").unionByName(version(merged, "now"), allowMissingColumns=True)
    versions = [c for c in both.columns if c not in ("key", "last_ms")]
    both = both.groupBy("key", "last_ms").agg(*[F.max(c).alias(c) for c in versions])
    same = F.col("was").eqNullSafe(F.col("now"))
    for c in RUN:
        same = same & F.col(f"was_{c}").eqNullSafe(F.col(f"now_{c}"))
    run = [F.when(F.col("now"), F.col(f"now_{c}")).otherwise(F.col(f"was_{c}")).alias(c) for c in RUN]
    changes = both.where(~same).select("key", "last_ms", *run, F.col("now").isNotNull().alias("live"))
    changes = session.store(changes, "changed-runs")
    day = F.floor(F.col("last_ms") / MS_PER_DAY)
    dated = changes.withColumn("day", day).withColumn("batch", F.lit(batch_id))
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{store}/log")
    return changes
