"""Webhook delivery outcomes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.util import as_col

SENT = "sent"
FAILED = "failed"

# Fixed parts of the incident request (event action, source and severity).
INCIDENT_ACTION = "trigger"
INCIDENT_SOURCE = "kafka-alert-service"
INCIDENT_SEVERITY = "critical"


def is_sent(http_status="http_status", transport_error="transport_error") -> Column:
    """An attempt succeeded when a response came without a transport error and its status is below 300."""
    status = as_col(http_status)
    return F.coalesce(as_col(transport_error).isNull() & status.isNotNull() & (status < 300), F.lit(False))


def outcome(http_status="http_status", transport_error="transport_error") -> Column:
    return F.when(is_sent(http_status, transport_error), F.lit(SENT)).otherwise(F.lit(FAILED))


def failure_cause(http_status="http_status", transport_error="transport_error") -> Column:
    """Why an attempt failed: the transport error text, else 'http <status>', else 'no response'."""
    return F.coalesce(
        as_col(transport_error),
        F.concat(F.lit("http "), as_col(http_status).cast("string")),
        F.lit("no response"),
    )

