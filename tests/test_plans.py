"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from pulsewatch.plans import detection, topics


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_two_columns_and_shuffles_by_key_and_bucket(spark, sf001):
    plan = _plan(detection.missing_events_by_source(spark, sf001))
    # Column pruning: the scan reads only the key and the clock.
    schemas = set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan))
    assert schemas == {"struct<source:string,arrival_time:timestamp_ntz>"}
    # Row-level ordering is per (key, bucket), never per key alone.
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    row_level = [e for e in exchanges if "_bucket" in e]
    assert row_level, exchanges


def test_error_rules_prefilter_before_the_shuffle(spark, sf001):
    plan = _plan(detection.error_burst(spark, sf001))
    # The cheap text test is pushed into the scan's filter, ahead of the parse.
    assert re.search(r"Filter \(\(lower\(value", plan) or "lower(value" in plan.split("Exchange")[-1]


def test_hourly_counts_push_nothing_heavy(spark, sf001):
    plan = _plan(topics.hourly_active_sources(spark, sf001))
    assert "try_parse_json" not in plan
    assert set(re.findall(r"ReadSchema: (struct<[^>]*>)", plan)) == {"struct<source:string,arrival_time:timestamp_ntz>"}
