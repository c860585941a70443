"""The alert service: post one incident per alert to the webhook and record the outcome.

Requests are built with column expressions and sent from the executors by
``mapInPandas`` (one HTTP request per alert, partitions in parallel), so the
driver never sees the alerts. The routing key is a secret: it is read from
the executor's environment at send time, never put into a DataFrame, a plan
or a log line. An empty routing key fails the job before anything is sent.

Delivery is at-least-once: Spark may retry a task or a micro-batch, so the
webhook can see an alert twice (``duplicate_deliveries`` reports it).
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewatch import session
from pulsewatch.functions import delivery as dl
from pulsewatch.sources import landing

# Environment variable holding the webhook routing key on every executor.
ROUTING_KEY_ENV = "PULSEWATCH_ROUTING_KEY"
REQUEST_TIMEOUT_S = 10.0

OUTCOME_SCHEMA = (
    "topic_partition int, record_offset bigint, attempted_ms bigint, http_status int, "
    "transport_error string, latency_ms int, outcome string"
)

# A transport sends one JSON body and returns (http status or None, transport error or None).
Transport = Callable[[str, bytes, float], "tuple[int | None, str | None]"]


def require_routing_key(routing_key: str | None = None) -> str:
    """The routing key to use; raises when it is not configured (nothing may be sent then)."""
    key = routing_key if routing_key is not None else os.environ.get(ROUTING_KEY_ENV, "")
    if not key:
        raise RuntimeError(f"incident routing key is not set ({ROUTING_KEY_ENV}); refusing to send")
    return key


class _NoRedirect(urllib.request.HTTPRedirectHandler):
    """A redirect is an answer: following it would repeat the POST as a GET and look like success."""

    def redirect_request(self, *args: object, **kwargs: object) -> None:
        return None


def http_transport(url: str, body: bytes, timeout_s: float) -> tuple[int | None, str | None]:
    """POST ``body`` as application/json; any HTTP status is a response, anything else an error."""
    req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"}, method="POST")
    try:
        with urllib.request.build_opener(_NoRedirect).open(req, timeout=timeout_s) as resp:
            return int(resp.status), None
    except urllib.error.HTTPError as e:
        return int(e.code), None
    except Exception as e:  # DNS, refused, timeout: no response came
        return None, str(e) or type(e).__name__


def dry_run_transport(url: str, body: bytes, timeout_s: float) -> tuple[int | None, str | None]:
    """Sends nothing; every attempt reports that no request was made."""
    return None, "dry run: not sent"


def incident_body(routing_key: str, summary: str, action: str = dl.INCIDENT_ACTION,
                  source: str = dl.INCIDENT_SOURCE, severity: str = dl.INCIDENT_SEVERITY) -> bytes:
    """The webhook request: trigger action, the raw alert as summary, fixed source and severity."""
    return json.dumps(
        {
            "routing_key": routing_key,
            "event_action": action,
            "payload": {"summary": summary, "source": source, "severity": severity},
        }
    ).encode("utf-8")


def _sender(endpoint: str, transport: Transport, timeout_s: float, routing_key: str | None):
    # Task code must not reach other modules of this package: bind what it needs here.
    sent_label, failed_label = dl.SENT, dl.FAILED

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = require_routing_key(routing_key)
        for pdf in batches:
            out = []
            for part, off, value in zip(pdf["topic_partition"], pdf["record_offset"], pdf["value"]):
                summary = "" if value is None else value
                started = time.time()
                status, error = transport(endpoint, incident_body(key, summary), timeout_s)
                latency = int((time.time() - started) * 1000)
                sent = error is None and status is not None and status < 300
                out.append((part, off, int(started * 1000), status, error, latency, sent_label if sent else failed_label))
            yield pd.DataFrame(
                out,
                columns=["topic_partition", "record_offset", "attempted_ms", "http_status", "transport_error", "latency_ms", "outcome"],
            ).astype({"http_status": "Int32"})

    return send


def send_incidents(
    alerts: DataFrame,
    endpoint: str,
    transport: Transport = http_transport,
    timeout_s: float = REQUEST_TIMEOUT_S,
    routing_key: str | None = None,
) -> DataFrame:
    """One outcome row per alert record (topic_partition, record_offset, value).

    Requests go out from the executors; concurrency is the number of
    partitions. ``routing_key`` overrides the environment (for tests).
    """
    if not endpoint:
        raise ValueError("an explicit webhook endpoint is required")
    require_routing_key(routing_key)
    return alerts.select("topic_partition", "record_offset", "value").mapInPandas(
        _sender(endpoint, transport, timeout_s, routing_key), OUTCOME_SCHEMA
    )


def intake_lines(alerts: DataFrame) -> DataFrame:
    """The service's log line per received alert."""
    return alerts.select(F.concat(F.lit("Received alert: "), F.coalesce(F.col("value"), F.lit(""))).alias("line"))


def alert_delivery_job(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    endpoint: str,
    transport: Transport = http_transport,
    routing_key: str | None = None,
    log_dir: str | None = None,
    available_now: bool = True,
):
    """Consume the alert topic from its earliest record, log each alert, post it, record the outcome.

    Outcomes are written per micro-batch into ``sink_dir/batch=<id>`` with
    overwrite, so a retried batch replaces its own rows instead of adding
    more. Returns the started streaming query.
    """
    require_routing_key(routing_key)
    stream = landing.read_table_stream(spark, source_dir, landing.ALERT_LOG)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        recs = batch.distinct()
        if log_dir:
            intake_lines(recs).write.mode("overwrite").text(f"{log_dir}/batch={batch_id}")
        outcomes = send_incidents(recs, endpoint, transport, routing_key=routing_key)
        outcomes.write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id}")

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def alert_delivery_replay(spark: SparkSession, tables_dir: str, endpoint: str = "dry-run://incidents") -> DataFrame:
    """Run the alert service once over the landed alert topic without sending (dry run).

    Every alert record gets one outcome row; with the dry-run transport all
    are 'failed' with a transport error saying nothing was sent.
    """
    base = session.scratch_path(spark, "alert_delivery")
    q = alert_delivery_job(
        spark,
        tables_dir,
        f"{base}/outcomes",
        f"{base}/checkpoint",
        endpoint,
        transport=dry_run_transport,
        routing_key="dry-run",
        log_dir=f"{base}/log",
    )
    q.awaitTermination()
    out = spark.read.schema(OUTCOME_SCHEMA + ", batch int").parquet(f"{base}/outcomes")
    return out.drop("batch").withColumn("attempted_ms", F.col("attempted_ms").cast("bigint"))


session.ship_by_value(__name__)
