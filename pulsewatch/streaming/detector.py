"""The silence detector's timers on a stream.

A timer is set for each key at its last heartbeat plus the threshold, on the wall
clock. If it fires, the key has been silent for too long. Rows of a
micro-batch are first reduced to runs per key and time bucket, in parallel even for one
hot key. State and timers are checkpointed with the query.

Alerts are sent at once and never taken back. Where records may land in any order
and alerts must be exact in the end, :mod:`pulsewatch.streaming.runs` keeps them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from pulsewatch import session
from pulsewatch.functions import alerts as al
from pulsewatch.operators.sessions import DEFAULT_BUCKET_MS

RUN_STATE_SCHEMA = "first_ms long, last_ms long, count long"
# Timers need a store that keeps several tables.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def bucket_runs(beats: DataFrame, threshold_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Runs (key, first_ms, last_ms, count) of heartbeats (key, ms) within each time bucket; works on streams too.

    Runs of neighbouring buckets that lie in one task are already joined.
    """

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"key": pd.Series(dtype="object"), "ms": pd.Series(dtype="int64")}), *batches])
        if rows.empty:
            return
        codes, keys = pd.factorize(rows["key"], use_na_sentinel=False)
        ms = rows["ms"].to_numpy(dtype="int64")
        order = np.lexsort((ms, codes))
        codes, ms = codes[order], ms[order]
        starts = np.r_[0, np.flatnonzero((np.diff(codes) != 0) | (np.diff(ms) > threshold_ms)) + 1]
        ends = np.r_[starts[1:], len(ms)]
        yield pd.DataFrame({"key": keys[codes[starts]], "first_ms": ms[starts], "last_ms": ms[ends - 1], "count": ends - starts})

    dealt = beats.select("key", "ms").repartition("key", F.floor(F.col("ms") / F.lit(bucket_ms)))
    return dealt.mapInPandas(reduce, "key string, " + RUN_STATE_SCHEMA)


class SilenceTimer(StatefulProcessor):
    """A key's open run, and a timer at its last heartbeat plus the threshold."""

    def __init__(self, threshold_ms: int):
        self.threshold_ms = threshold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "last_ms long, count long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        runs = pd.concat(rows)[["first_ms", "last_ms", "count"]].sort_values("first_ms").to_numpy(dtype="int64").tolist()
        last, count = self.run.get() if self.run.exists() else (runs[0][0], 0)
        silences = []
        for first_ms, last_ms, n in runs:
            if first_ms - last > self.threshold_ms:  # the deadline had passed before this record came
                silences.append((last, count))
                count = 0
            # Rows older than the last heartbeat came late: they count, but do not move the timer.
            last, count = max(last, last_ms), count + n
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        self.run.update((last, count))
        self.handle.registerTimer(last + self.threshold_ms)
        yield self._found(key, silences)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        last, count = self.run.get()
        self.run.clear()
        yield self._found(key, [(last, count)])

    def _found(self, key: tuple, silences: list[tuple[int, int]]) -> pd.DataFrame:
        rows = [(key[0], last, count) for last, count in silences]
        return pd.DataFrame(rows, columns=["key", "last_ms", "count"]).astype({"last_ms": "int64", "count": "int64"})

    def close(self) -> None:
        pass


def watch(beats: DataFrame, threshold_ms: int = 30) -> DataFrame:
    """Streaming alerts (key, alert, timestamp, count, value) from a stream of heartbeats (key, ms)."""
    silences = bucket_runs(beats, threshold_ms).groupBy("key").transformWithStateInPandas(
        SilenceTimer(threshold_ms), outputStructType="key string, last_ms long, count long", outputMode="Append", timeMode="ProcessingTime"
    )
    alert, deadline = al.alert_text(al.MISSING_EVENT, F.col("count")), F.col("last_ms") + threshold_ms
    return silences.select(
        "key", alert.alias("alert"), deadline.alias("timestamp"), "count", al.alert_json(F.col("key"), alert, deadline).alias("value")
    )


session.ship_by_value(__name__)
