"""Epoch-millisecond time as column expressions.

Landed tables carry naive ``TIMESTAMP_NTZ`` values meant as UTC. Every rule
in pulsewatch works on epoch milliseconds (the unit of the JSON messages and
of the tables' time column), so conversions never depend on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.util import as_col

MS_PER_SECOND = 1_000
MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999  # years 1 to 9999


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms(ts) -> Column:
    """UTC epoch milliseconds of a naive (UTC) timestamp column, truncated."""
    return F.timestamp_diff("MILLISECOND", _epoch(), as_col(ts))


def ms_to_timestamp(ms) -> Column:
    """Naive UTC timestamp (``TIMESTAMP_NTZ``) of epoch milliseconds; NULL outside the years 1 to 9999.

    A producer that stamps nanoseconds must not stop a job.
    """
    known = as_col(ms).between(FIRST_MS, LAST_MS)
    return F.when(known, F.timestamp_add("MILLISECOND", F.when(known, as_col(ms)), _epoch()))


def floor_ms(ms, unit_ms: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``unit_ms`` (floor, also below 0)."""
    c = as_col(ms)
    return c - F.pmod(c, F.lit(unit_ms))


def utc_date(ms) -> Column:
    """UTC calendar date of epoch milliseconds (1969-12-31 for -1)."""
    return F.to_date(ms_to_timestamp(ms))
