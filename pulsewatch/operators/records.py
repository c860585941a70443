"""Broker records: de-duplication and decoding into event and alert rows.

A landed topic can hold the same broker record more than once (re-landing
copies the whole row). A record is identified by (topic_partition,
record_offset); every table and report that speaks of records keeps one row
per record. Decoding then splits records into decoded rows and a quarantine
of rejected raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsewatch.functions import json_codec as jc
from pulsewatch.functions.alerts import DISPLAY_PREFIX
from pulsewatch.functions.timecols import utc_date
from pulsewatch.session import parts_for
from pulsewatch.sources.landing import RECORD_ID

_JSON = "_json"
_OUTCOME = "outcome"


def distinct_records(df: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """One row per broker record.

    The landed topics guarantee that rows sharing (topic, partition, offset)
    are whole-row copies, so a plain ``distinct`` is exact. It runs as a hash
    aggregation keyed by the row (``dropDuplicates`` on the id would keep
    ``first()`` of string columns and fall back to a sort aggregation). Rows are
    dealt by their near-unique ids first: no part is larger than others, and no
    task gathers the rows of a whole file in vain, as few are copies. The rows
    are counted for that; if ``df`` filters them, pass those before it as ``among``.
    """
    return df.repartition(parts_for(df if among is None else among), *RECORD_ID).distinct()


def with_json(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_json``: the strictly parsed value (NULL unless the whole text is one JSON value)."""
    return df.withColumn(_JSON, jc.strict_json(value))


def with_event_time(df: DataFrame, field: str, out: str, value: str = "value") -> DataFrame:
    """Add ``out``: ``int(json[field])`` as Python converts a parsed value, NULL when that fails."""
    parsed = with_json(df, value)
    return parsed.withColumn("_field", jc.field(F.when(jc.is_object(F.col(_JSON)), F.col(_JSON)), field)).withColumn(
        out, jc.int_like(F.col("_field"))
    ).drop(_JSON, "_field")


def with_outcome(df: DataFrame, kind: str, value: str = "value") -> DataFrame:
    """Add the decoding outcome of each row's value and its parsed variant (``_json``)."""
    if kind == "event":
        fields = (jc.EVENT_STRING_FIELDS, jc.EVENT_INT_FIELDS)
    elif kind == "alert":
        fields = (jc.ALERT_STRING_FIELDS, jc.ALERT_INT_FIELDS)
    else:
        raise ValueError(f"unknown record kind {kind!r}")
    return with_json(df, value).withColumn(_OUTCOME, jc.outcome_of(value, F.col(_JSON), *fields))


def _fields(kind: str) -> list[Column]:
    """The columns that a table takes from a parsed value."""
    j = F.col(_JSON)
    if kind == "alert":
        return [
            F.try_variant_get(j, "$.key", "string").alias("key"),
            F.try_variant_get(j, "$.alert", "string").alias("alert"),
            F.try_variant_get(j, "$.timestamp", "bigint").alias("timestamp"),
        ]
    return [
        F.coalesce(F.try_variant_get(j, "$.type", "string"), F.lit(jc.EVENT_DEFAULTS["type"])).alias("type"),
        F.coalesce(F.try_variant_get(j, "$.message", "string"), F.lit(jc.EVENT_DEFAULTS["message"])).alias("message"),
        F.coalesce(F.try_variant_get(j, "$.timestamp", "bigint"), F.lit(jc.EVENT_DEFAULTS["timestamp"]).cast("bigint")).alias("timestamp"),
    ]


def decode_events(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded event rows with the table's declared defaults ('' , '', -1).

    Input must already be one row per record. Output columns:
    topic_partition, record_offset, type, message, timestamp, date, then ``keep``.
    """
    out = with_outcome(records, "event").where(F.col(_OUTCOME) == jc.OUTCOME_DECODED)
    return out.select(
        "topic_partition",
        "record_offset",
        *_fields("event"),
        *keep,
    ).withColumn("date", utc_date("timestamp")).select(
        "topic_partition", "record_offset", "type", "message", "timestamp", "date", *keep
    )


def decode_alerts(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded alert rows without defaults: absent or null fields stay NULL.

    Output columns: topic_partition, record_offset, key, alert, timestamp, date, then ``keep``.
    """
    out = with_outcome(records, "alert").where(F.col(_OUTCOME) == jc.OUTCOME_DECODED)
    return out.select(
        "topic_partition",
        "record_offset",
        *_fields("alert"),
        *keep,
    ).withColumn("date", utc_date("timestamp")).select(
        "topic_partition", "record_offset", "key", "alert", "timestamp", "date", *keep
    )


def rejected(records: DataFrame, kind: str) -> DataFrame:
    """Quarantine rows: raw value, partition, offset and why it was rejected."""
    out = with_outcome(records, kind).where(F.col(_OUTCOME) != jc.OUTCOME_DECODED)
    return out.select("topic_partition", "record_offset", "value", F.col(_OUTCOME).alias("reason"))


def decode_or_reject(records: DataFrame, kind: str) -> DataFrame:
    """Every record, parsed once: the table's columns, and ``value`` and ``reason`` if it is rejected (else NULL)."""
    bad = F.col(_OUTCOME) != jc.OUTCOME_DECODED
    return with_outcome(records, kind).select(
        *RECORD_ID, *_fields(kind), F.when(bad, F.col("value")).alias("value"), F.when(bad, F.col(_OUTCOME)).alias("reason")
    ).withColumn("date", utc_date("timestamp"))


def decode_repaired(quarantined: DataFrame, kind: str) -> DataFrame:
    """Decode rejected records once more, after repairing what producers are known to get wrong.

    An alert may begin with the display prefix 'ALERT:', which is taken off once. A
    timestamp that is a string, a number or a boolean is converted as event times are. Returns the table's
    columns and ``recovered``; other fields of the wrong type, and timestamps that can't
    be converted, leave the record rejected, with NULL in the table's columns.
    """
    value = F.col("value")
    if kind == "alert":
        value = F.when(value.startswith(DISPLAY_PREFIX), F.substr(value, F.lit(len(DISPLAY_PREFIX) + 1))).otherwise(value)
    texts, default = {"event": (jc.EVENT_STRING_FIELDS, jc.EVENT_DEFAULTS), "alert": (jc.ALERT_STRING_FIELDS, {})}[kind]
    rows = with_json(quarantined.withColumn("_text", value), "_text")
    j, stamp = F.col(_JSON), F.col("_stamp")
    rows = rows.withColumn(_OUTCOME, jc.outcome_of("_text", j, texts, ())).withColumn("_stamp", jc.field(j, "timestamp"))
    absent = stamp.isNull() | (jc.variant_type(stamp) == "VOID")
    rows = rows.withColumn("_absent", absent).withColumn("_time", jc.int_like(stamp))
    rows = rows.withColumn("recovered", (F.col(_OUTCOME) == jc.OUTCOME_DECODED) & (F.col("_absent") | F.col("_time").isNotNull()))
    good = lambda c: F.when(F.col("recovered"), c)
    fields = [good(F.coalesce(F.try_variant_get(j, f"$.{n}", "string"), F.lit(default.get(n)))).alias(n) for n in texts]
    time = good(F.when(F.col("_absent"), F.lit(default.get("timestamp")).cast("bigint")).otherwise(F.col("_time")))
    return rows.select(*RECORD_ID, "recovered", *fields, time.alias("timestamp")).withColumn("date", utc_date("timestamp"))
