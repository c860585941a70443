"""Time-window operators that stay parallel under a hot key.

A plain ``Window.partitionBy(key).orderBy(t).rangeBetween(...)`` sorts a whole
key in one task. The operators here cut the timeline into buckets as wide as
the window and give each bucket a copy of the bucket before it, so every
task holds at most two window widths of one key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsewatch.functions.timecols import MS_PER_DAY, MS_PER_MINUTE
from pulsewatch.session import ship_by_value

ship_by_value(__name__)

_B = "_wbucket"
_OWN = "_own"


def trailing_count(df: DataFrame, key: str, t: str, width_ms: int, out: str = "in_window") -> DataFrame:
    """Add ``out``: rows of the same key with time in ``(t - width_ms, t]``, the row itself and ties included.

    Rows with a NULL time get NULL. Every input row is kept once.
    """
    bucket = F.floor(F.col(t) / F.lit(width_ms))
    others = [c for c in df.columns if c not in (key, t)]
    # One pass over the input: every row is emitted twice, once in its own
    # bucket and once, as context (key and time only), in the next bucket,
    # since a row can only fall into windows of rows in those two buckets.
    doubled = df.select(key, t, *others, F.explode(F.array(F.lit(True), F.lit(False))).alias(_OWN))
    doubled = doubled.where(F.col(_OWN) | F.col(t).isNotNull()).select(
        key,
        t,
        *[F.when(F.col(_OWN), F.col(c)).alias(c) for c in others],
        _OWN,
        F.when(F.col(_OWN), bucket).otherwise(bucket + 1).alias(_B),
    )
    frame = Window.partitionBy(key, _B).orderBy(t).rangeBetween(-(width_ms - 1), 0)
    counted = doubled.withColumn(out, F.when(F.col(t).isNotNull(), F.count(F.lit(1)).over(frame)))
    return counted.where(F.col(_OWN)).drop(_B, _OWN)


def running_max_before(df: DataFrame, value: str, order: list[str], chunk: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before each row in ``order``.

    A global running maximum, computed in two levels so no task sees all rows:
    ``chunk`` must be a column that never decreases along ``order`` (for
    example a time bucket of the first ordering column). Rows are ordered
    inside each chunk in parallel; only one summary row per chunk is ordered
    globally.
    """
    in_chunk = Window.partitionBy(chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_max", F.max(value).over(in_chunk))
    chunks = df.groupBy(chunk).agg(F.max(value).alias("_chunk_max"))
    # One row per chunk: bounded by the time span, not by the row count.
    before = chunks.withColumn(
        "_before", F.max("_chunk_max").over(Window.orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1))
    ).select(chunk, "_before")
    joined = local.join(before, on=chunk, how="left")
    return joined.withColumn(out, F.greatest(F.col("_local_max"), F.col("_before"))).drop("_local_max", "_before")


def running(df: DataFrame, key: str, t: str, add: str, largest: str, bucket_ms: int = MS_PER_MINUTE) -> DataFrame:
    """Replace ``add`` by its sum, and ``largest`` by its maximum, over the key's rows up to each row's time, ties included.

    Rows are ordered within time buckets, and only one summary row per bucket is ordered per key.
    """
    rows = df.withColumn(_B, F.floor(F.col(t) / F.lit(bucket_ms)))
    totals = rows.groupBy(key, _B).agg(F.sum(add).alias("_add"), F.max(largest).alias("_largest"))
    earlier = Window.partitionBy(key).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, _B, F.sum("_add").over(earlier).alias("_add"), F.max("_largest").over(earlier).alias("_largest"))
    so_far = Window.partitionBy(key, _B).orderBy(t).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({add: F.sum(add).over(so_far), largest: F.max(largest).over(so_far)}).join(totals, [key, _B])
    both = {add: F.coalesce(add, F.lit(0)) + F.coalesce("_add", F.lit(0)), largest: F.greatest(largest, "_largest")}
    return rows.withColumns(both).drop(_B, "_add", "_largest")


def anchored_windows(df: DataFrame, keys: list[str], t: str, width_ms: int, chunk_ms: int = MS_PER_DAY) -> DataFrame:
    """Add ``opened_ms``: the time that opened the window a row falls into.

    The earliest row of a key opens a window that takes all rows up to
    ``width_ms`` after it; the next row opens the next window. Where windows begin in a
    chunk of time depends on the chunk before only through the end of its last
    window. So each chunk first tells, for every end that is possible, where its own
    last window would begin; these answers are followed from chunk to chunk, and then the
    chunks place their windows. No task holds all rows of a key.
    """
    times = df.select(*keys, t).distinct().withColumn("_chunk", F.floor(F.col(t) / F.lit(chunk_ms)))
    types = dict(df.select(*keys, t).dtypes)
    schema = ", ".join(f"`{c}` {types[c]}" for c in keys)

    def next_windows(ms: np.ndarray) -> np.ndarray:
        return np.searchsorted(ms, ms + width_ms, "right")

    def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ms = np.sort(rows[t].to_numpy("int64"))
        after, last = next_windows(ms), np.arange(len(ms))
        for i in range(len(ms) - 1, -1, -1):
            if after[i] < len(ms):
                last[i] = last[after[i]]
        possible = np.searchsorted(ms, key[-1] * chunk_ms + width_ms, "right") + 1
        return pd.DataFrame([[*key, ms[:possible].tolist(), ms[last[:possible]].tolist()]], columns=[*keys, "_chunk", "first", "last"])

    def follow(key: tuple, chunks: pd.DataFrame) -> pd.DataFrame:
        end, ends = -(1 << 62), []
        chunks = chunks.sort_values("_chunk")
        for first, last in zip(chunks["first"], chunks["last"]):
            ends.append(end)
            i = np.searchsorted(first, end, "right")
            end = int(last[i]) + width_ms if i < len(first) else end
        return chunks[[*keys, "_chunk"]].assign(_end=ends)

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(t)
        ms, opened = rows[t].to_numpy("int64"), np.full(len(rows), rows["_end"].iloc[0] - width_ms)
        after, i = next_windows(ms), int(np.searchsorted(ms, rows["_end"].iloc[0], "right"))
        while i < len(ms):
            opened[i : after[i]] = ms[i]
            i = int(after[i])
        return rows[[*keys, t]].assign(opened_ms=opened)

    answers = times.groupBy(*keys, "_chunk").applyInPandas(answer, f"{schema}, _chunk bigint, first array<bigint>, last array<bigint>")
    ends = answers.groupBy(*keys).applyInPandas(follow, f"{schema}, _chunk bigint, _end bigint")
    placed = times.join(ends, [*keys, "_chunk"]).groupBy(*keys, "_chunk").applyInPandas(place, f"{schema}, `{t}` bigint, opened_ms bigint")
    return df.join(placed, [*keys, t])
