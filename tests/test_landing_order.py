"""Streams over topics landed as folders of files, in any order, and poison values."""

from __future__ import annotations

from pulsewatch.functions.timecols import utc_date


def test_impossible_dates_are_null(spark):
    df = spark.createDataFrame([(1_700_000_000_000_000_000,), (-(2**63),), (2**63 - 1,), (0,), (None,)], "ms long")
    assert [str(x[0]) for x in df.select(utc_date("ms")).collect()] == ["None", "None", "None", "1970-01-01", "None"]
