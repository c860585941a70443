"""Alert records: the text the detectors write and how reports read it back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.util import as_col

# Alert kinds written by the detectors.
MISSING_EVENT = "missing_event"
ERROR_BURST = "error_burst"
# Separator between an alert's kind and its count, as in "missing_event, count: 4".
COUNT_SEPARATOR = ", count: "
# Display prefix for alerts shown to people.
DISPLAY_PREFIX = "ALERT:"


def alert_text(kind: str, count) -> Column:
    """'<kind>, count: <count>' with the count in decimal."""
    return F.concat(F.lit(kind + COUNT_SEPARATOR), as_col(count).cast("string"))


def alert_json(key, alert, timestamp) -> Column:
    """The alert message: a JSON object with exactly key, alert and timestamp."""
    return F.to_json(
        F.struct(
            as_col(key).alias("key"),
            as_col(alert).alias("alert"),
            as_col(timestamp).cast("bigint").alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )


def alert_kind(alert) -> Column:
    """The part before the first ', count: ', or the whole text when there is none."""
    a = as_col(alert)
    pos = F.instr(a, COUNT_SEPARATOR)
    return F.when(pos > 0, F.substring(a, F.lit(1), pos - 1)).otherwise(a)


def alert_count_text(alert) -> Column:
    """The part after the first ', count: ', NULL when there is none."""
    a = as_col(alert)
    pos = F.instr(a, COUNT_SEPARATOR)
    return F.when(pos > 0, F.substring(a, pos + F.lit(len(COUNT_SEPARATOR)), F.lit(1 << 30)))


def alert_count(alert) -> Column:
    """The count an alert reports: the text after ', count: ' when it is ASCII digits fitting 64 bits."""
    rest = alert_count_text(alert)
    return F.when(rest.rlike(r"^[0-9]+\z"), rest.try_cast("bigint"))


def missing_event_count(alert) -> Column:
    """N of 'missing_event, count: N' (N a non-empty run of decimal digits), else NULL."""
    a = as_col(alert)
    return F.when(
        a.rlike(r"^missing_event, count: [0-9]+\z"),
        F.substring(a, F.lit(len(MISSING_EVENT + COUNT_SEPARATOR) + 1), F.lit(1 << 30)).try_cast("bigint"),
    )


def prefixed(value, prefix: str = DISPLAY_PREFIX) -> Column:
    """Display text: the prefix followed by the value as stored (NULL stays NULL)."""
    return F.concat(F.lit(prefix), as_col(value))
