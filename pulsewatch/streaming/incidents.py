"""Incidents that open when a source falls silent and are resolved when it is heard again.

Each silence of :mod:`pulsewatch.streaming.runs` is an incident, named by its key
and the time it was opened. The requests of a micro-batch are written to a log
before any is sent, and only those that no earlier batch logged are sent, so
restarts and repeated records send nothing twice. If a late record shows that
there was no silence, the incident is resolved as well and leaves the log's
current state.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsewatch import session
from pulsewatch.functions import delivery as dl
from pulsewatch.functions.keys import source_key
from pulsewatch.functions.timecols import MS_PER_DAY
from pulsewatch.streaming import delivery, jobs, runs

REQUEST = ["key", "opened_ms", "event_action"]
REQUEST_SCHEMA = "key string, opened_ms bigint, event_action string, at_ms bigint"
OUTCOME_SCHEMA = "key string, opened_ms bigint, event_action string, http_status int, transport_error string, outcome string"
TRIGGER, RESOLVE = "trigger", "resolve"


def requests_of(changes: DataFrame, threshold_ms: int) -> DataFrame:
    """Requests (key, opened_ms, event_action, at_ms, holds) of changed runs; ``holds`` is false if there was no silence."""
    opened = F.col("last_ms") + threshold_ms
    row = lambda at, action, when, holds: F.struct(
        at.alias("opened_ms"), F.lit(action).alias("event_action"), when.alias("at_ms"), holds.alias("holds")
    )
    heard_again = F.when(F.col("live") & F.col("before_ms").isNotNull(), row(F.col("before_ms") + threshold_ms, RESOLVE, F.col("first_ms"), F.lit(True)))
    no_silence = F.when(~F.col("live"), row(opened, RESOLVE, opened, F.lit(False)))
    requests = F.array(row(opened, TRIGGER, opened, F.col("live")), heard_again, no_silence)
    return changes.select("key", F.explode(requests).alias("r")).where("r IS NOT NULL").select("key", "r.*")


def _sender(endpoint: str, transport: delivery.Transport, routing_key: str | None) -> Callable:
    action_field, source, severity = "event_action", dl.INCIDENT_SOURCE, dl.INCIDENT_SEVERITY
    sent_label, failed_label, require_key, timeout_s = dl.SENT, dl.FAILED, delivery.require_routing_key, delivery.REQUEST_TIMEOUT_S

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routing = require_key(routing_key).replace("%", "%%")
        # Encoded once for all requests, which only fill in their action, key and time.
        body = json.dumps({"routing_key": routing, action_field: "%s", "dedup_key": "%s/%d",
                           "payload": {"summary": "%s is silent", "source": source, "severity": severity}})
        for b in batches:
            statuses, errors, outcomes = [], [], []
            columns = [b.column(c).to_numpy(zero_copy_only=False).tolist() for c in ("key", "opened_ms", "event_action")]
            for key, opened, action in zip(*columns):
                name = json.dumps(key)[1:-1]
                status, error = transport(endpoint, (body % (action, name, opened, name)).encode("utf-8"), timeout_s)
                statuses.append(status)
                errors.append(error)
                outcomes.append(sent_label if error is None and status is not None and status < 300 else failed_label)
            answers = [pa.array(statuses, pa.int32()), pa.array(errors, pa.string()), pa.array(outcomes, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [b.column("key"), b.column("opened_ms"), b.column("event_action"), *answers],
                names=["key", "opened_ms", "event_action", "http_status", "transport_error", "outcome"],
            )

    return send


def incident_lifecycle_job(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str, endpoint: str,
                           threshold_ms: int = 30, key: Column | None = None, transport: delivery.Transport = delivery.http_transport,
                           routing_key: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Open and resolve an incident for each silence of a source ('all' for keyless records).

    ``sink/requests`` is the log of requests and ``sink/outcomes`` what came of those
    sent. A trigger goes out before the resolve of the same incident. Without
    a routing key the job fails before it reads or sends anything.
    """
    delivery.require_routing_key(routing_key)
    log = f"{sink}/requests"

    def emit(batch: DataFrame, batch_id: int) -> None:
        changes = runs.update(batch, f"{checkpoint}/runs", batch_id, threshold_ms, int(time.time() * 1000))
        requests = requests_of(changes, threshold_ms).withColumn("day", F.floor(F.col("opened_ms") / MS_PER_DAY))
        days = set(session.partitions(spark, log, "day"))
        if days:  # at most a number for each day of history, mostly today's and yesterday's
            days &= {str(r.day) for r in requests.select("day").distinct().collect()}
        new = requests.select(*REQUEST)
        if days:
            reader = spark.read.schema(REQUEST_SCHEMA + ", holds boolean, day bigint, batch bigint").option("basePath", log)
            logged = reader.parquet(*[f"{log}/day={d}" for d in sorted(days)]).where(F.col("batch") < batch_id)
            new = new.join(logged.select(*REQUEST), REQUEST, "left_anti")
        written = requests.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        written.partitionBy("day", "batch").parquet(log)
        outcomes = f"{sink}/outcomes/batch={batch_id}"
        if not session.exists(spark, f"{outcomes}/_SUCCESS"):  # else the batch was sent, and stopped before its end was noted
            ordered = new.repartition("key", "opened_ms").sortWithinPartitions("opened_ms", F.col("event_action").desc())
            ordered.mapInArrow(_sender(endpoint, transport, routing_key), OUTCOME_SCHEMA).write.mode("overwrite").parquet(outcomes)

    return jobs.start_beats(spark, source, source_key("source") if key is None else key, emit, checkpoint, available_now)


def current_incidents(spark: SparkSession, sink: str) -> DataFrame:
    """(key, opened_ms, event_action, at_ms): each silence's trigger, and its resolve if the source was heard again."""
    rows = spark.read.schema(REQUEST_SCHEMA + ", holds boolean, day bigint, batch bigint").parquet(f"{sink}/requests")
    newest = rows.groupBy(*REQUEST).agg(*[F.max_by(c, "batch").alias(c) for c in ("at_ms", "holds")])
    return newest.where("holds").select(*REQUEST, "at_ms")


def incident_lifecycle_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the job once over the landed event topic without sending (dry run); returns all incidents."""
    base = session.scratch_path(spark, "incident_lifecycle_job")
    q = incident_lifecycle_job(spark, tables_dir, f"{base}/incidents", f"{base}/checkpoint", "dry-run://incidents",
                               transport=delivery.dry_run_transport, routing_key="dry-run", available_now=True)
    jobs.finish(q)
    return current_incidents(spark, f"{base}/incidents")


session.ship_by_value(__name__)
