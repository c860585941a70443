"""Spark plans against independent DuckDB statements of the same reports, at sf0.01 and on odd rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from conftest import duck
from pulsewatch.plans import alert_feed, delivery, detection, silences, topics

CASES = {
    "missing_events_by_source": (detection.missing_events_by_source, detection.MISSING_EVENTS_BY_SOURCE_SQL),
    "threshold_sweep": (detection.threshold_sweep, detection.THRESHOLD_SWEEP_SQL),
    "missing_events_by_user": (detection.missing_events_by_user, detection.MISSING_EVENTS_BY_USER_SQL),
    "delivery_outcomes": (delivery.delivery_outcomes, delivery.DELIVERY_OUTCOMES_SQL),
    "undelivered_alerts": (delivery.undelivered_alerts, delivery.UNDELIVERED_ALERTS_SQL),
    "delivery_daily_report": (delivery.delivery_daily_report, delivery.DELIVERY_DAILY_REPORT_SQL),
    "duplicate_deliveries": (delivery.duplicate_deliveries, delivery.DUPLICATE_DELIVERIES_SQL),
    "orphan_attempts": (delivery.orphan_attempts, delivery.ORPHAN_ATTEMPTS_SQL),
    "delivery_error_breakdown": (delivery.delivery_error_breakdown, delivery.DELIVERY_ERROR_BREAKDOWN_SQL),
    "webhook_outages": (delivery.webhook_outages, delivery.WEBHOOK_OUTAGES_SQL),
    "heartbeat_gap_profile": (silences.heartbeat_gap_profile, silences.HEARTBEAT_GAP_PROFILE_SQL),
    "silence_intervals": (silences.silence_intervals, silences.SILENCE_INTERVALS_SQL),
    "gap_histogram": (silences.gap_histogram, silences.GAP_HISTOGRAM_SQL),
    "longest_silences": (silences.longest_silences, silences.LONGEST_SILENCES_SQL),
    "uptime_summary": (silences.uptime_summary, silences.UPTIME_SUMMARY_SQL),
    "hourly_active_sources": (topics.hourly_active_sources, topics.HOURLY_ACTIVE_SOURCES_SQL),
    "top_sources": (topics.top_sources, topics.TOP_SOURCES_SQL),
    "offset_gaps": (topics.offset_gaps, topics.OFFSET_GAPS_SQL),
    "duplicate_records_report": (topics.duplicate_records_report, topics.DUPLICATE_RECORDS_REPORT_SQL),
    "partition_load_report": (topics.partition_load_report, topics.PARTITION_LOAD_REPORT_SQL),
    "alert_prefix": (alert_feed.alert_prefix, alert_feed.ALERT_PREFIX_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(rows):
    from collections import Counter

    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, name, folder):
    tables_dir = str(data_root / folder)
    fn, sql = CASES[name]
    got = fn(spark, tables_dir)
    exp = duck(tables_dir).execute(sql).fetchall()
    assert _rows(got.collect()) == _rows(exp)
