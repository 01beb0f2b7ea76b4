"""Physical plans: pushed-down bounds, pruned columns, one scan of the readings, no Python."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from slotwise.operators import joins
from slotwise.plans import feed_health, reading_reports, rollups, slot_report, slot_variants


def formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def scans(plan: str, table: str) -> list[str]:
    """The scan descriptions of ``table`` in a formatted plan."""
    blocks = re.split(r"\n\(\d+\) ", plan)
    return [b for b in blocks if b.startswith("Scan parquet") and f"/{table}.parquet]" in b]


REPORTS = [
    slot_report.slot_report,
    slot_report.slot_stats,
    rollups.hourly_rollup,
    rollups.daily_rollup,
    reading_reports.hourly_stats_direct,
    reading_reports.enriched_readings,
    slot_variants.slot_report_per_channel,
    slot_variants.location_coverage,
]


@pytest.mark.parametrize("query", REPORTS, ids=[q.__name__ for q in REPORTS])
def test_readings_are_scanned_once_with_bounds_pushed(spark, sf001, query):
    plan = formatted_plan(query(spark, sf001))
    found = scans(plan, "readings")
    assert len(found) == 1
    pushed = re.search(r"PushedFilters: \[(.*)\]", found[0]).group(1)
    assert "GreaterThan(date,2026-03-01" in pushed and "LessThan(date,2026-04-01" in pushed
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_columns_are_pruned(spark, sf001):
    plan = formatted_plan(slot_report.slot_report(spark, sf001))
    registry_scan = scans(plan, "sensor_registry")[0]
    assert "channel_type" not in re.search(r"ReadSchema: (.*)", registry_scan).group(1)
    plan = formatted_plan(feed_health.sensor_error_codes(spark, sf001))
    assert "ReadSchema: struct<sensor_id:string,channel_id:string,date:timestamp,temperature:double>" in plan


def test_registry_is_broadcast_only_within_its_bound(spark, sf001):
    """Within the bound the registry is broadcast; above it readings are pre-aggregated per sensor and slot."""
    pre_aggregate = re.compile(r"Keys \[3\]: \[sensor_id#\d+, channel_id#\d+, slot#\d+\]")
    plan = formatted_plan(slot_report.slot_stats(spark, sf001))
    assert "BroadcastHashJoin" in plan and "ResolvedHint" not in plan
    assert not pre_aggregate.search(plan)
    key = "slotwise.registry.broadcastMaxRows"
    spark.conf.set(key, "10")
    try:
        plan = formatted_plan(slot_report.slot_stats(spark, sf001))
    finally:
        spark.conf.unset(key)
    assert pre_aggregate.search(plan)


@pytest.mark.parametrize("query", [rollups.hourly_rollup, rollups.daily_rollup], ids=["hour", "day"])
def test_rollups_never_shuffle_by_bucket_alone(spark, sf001, query):
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", formatted_plan(query(spark, sf001)))
    columns = [re.findall(r"(\w+)#\d+", k) for k in keys]
    assert ["_bucket", "location"] in columns and ["_bucket"] not in columns


def test_quantile_sketches_are_filled_where_readings_are_read(spark, sf001):
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", formatted_plan(reading_reports.approx_hourly_quantiles(spark, sf001)))
    assert {tuple(re.findall(r"(\w+)#\d+", k)) for k in keys} == {("sensor_id", "channel_id", "location"), ("hour", "location")}


def test_registries_of_long_texts_are_not_broadcast(spark, monkeypatch):
    registry = spark.createDataFrame([("A", "100", "Hall" * 50)] * 3, "sensor_id string, channel_id string, location string")
    assert joins.small_enough_to_broadcast(registry)
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", 500)
    assert not joins.small_enough_to_broadcast(registry)
    assert joins.small_enough_to_broadcast(registry.limit(0))


@pytest.fixture
def large_registry(spark):
    """Any registry counts as too large for a broadcast."""
    spark.conf.set(joins.BROADCAST_MAX_ROWS_SETTING, "10")
    yield
    spark.conf.unset(joins.BROADCAST_MAX_ROWS_SETTING)


LARGE = [slot_report.slot_stats, reading_reports.sensor_slot_stats, reading_reports.approx_distinct_sensors_hourly]


@pytest.mark.parametrize("query", LARGE, ids=[q.__name__ for q in LARGE])
def test_large_registries_meet_dealt_groups(spark, sf0001, large_registry, query):
    """Small files of many rows are not broadcast, and readings are dealt by sensor, channel and time before they are grouped."""
    plan = formatted_plan(query(spark, sf0001))
    assert "BroadcastExchange" not in plan and "SortMergeJoin" in plan
    dealt = re.findall(r"hashpartitioning\(sensor_id#\d+, channel_id#\d+, (?:slot|hour)#\d+, \d+\), REPARTITION_BY_NUM", plan)
    assert dealt


def test_streams_do_not_broadcast_large_registries(spark):
    readings = spark.createDataFrame([], "sensor_id string, channel_id string, date timestamp, temperature double")
    weights = spark.createDataFrame([("A", "100", "Hall", 1)], "sensor_id string, channel_id string, location string, m long")
    assert "BroadcastExchange" not in formatted_plan(joins.spread_join(readings, weights))
