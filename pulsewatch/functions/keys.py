"""Detector keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewatch.functions.util import as_col

# Key of records that carry no record key, and of the single-key detector.
ALL_KEY = "all"


def source_key(source="source") -> Column:
    """The detector key of a record: its source, or 'all' when it has none."""
    return F.coalesce(as_col(source), F.lit(ALL_KEY))
