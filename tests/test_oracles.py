"""Each report against its DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import os

import pytest

from slotwise.plans import corrections, feed_health, location_reports, reading_reports, registry_audit, rollups, room_climate
from slotwise.plans import sensor_lookalikes, sensor_series, slot_report, slot_variants
from tests.compare import assert_matches

CASES = [
    (slot_report.slot_report, slot_report.SLOT_REPORT_SQL),
    (slot_report.slot_stats, slot_report.SLOT_STATS_SQL),
    (slot_report.hourly_slot_report, slot_report.HOURLY_SLOT_REPORT_SQL),
    (slot_report.slots_of_period, slot_report.SLOTS_OF_PERIOD_SQL),
    (rollups.hourly_rollup, rollups.HOURLY_ROLLUP_SQL),
    (rollups.hourly_rollup_weighted_mean, rollups.HOURLY_ROLLUP_WEIGHTED_MEAN_SQL),
    (rollups.daily_rollup, rollups.DAILY_ROLLUP_SQL),
    (rollups.slot_report_consistency, rollups.SLOT_REPORT_CONSISTENCY_SQL),
    (reading_reports.enriched_readings, reading_reports.ENRICHED_READINGS_SQL),
    (reading_reports.readings_in_range, reading_reports.READINGS_IN_RANGE_SQL),
    (reading_reports.sensor_slot_stats, reading_reports.SENSOR_SLOT_STATS_SQL),
    (reading_reports.hourly_stats_direct, reading_reports.HOURLY_STATS_DIRECT_SQL),
    (reading_reports.occupancy_hourly, reading_reports.OCCUPANCY_HOURLY_SQL),
    (slot_variants.slot_report_per_channel, slot_variants.SLOT_REPORT_PER_CHANNEL_SQL),
    (slot_variants.slot_report_per_location_fill, slot_variants.SLOT_REPORT_PER_LOCATION_FILL_SQL),
    (slot_variants.slot_report_dedup, slot_variants.SLOT_REPORT_DEDUP_SQL),
    (slot_variants.location_coverage, slot_variants.LOCATION_COVERAGE_SQL),
    (registry_audit.missing_channels, registry_audit.MISSING_CHANNELS_SQL),
    (registry_audit.registry_conflicts, registry_audit.REGISTRY_CONFLICTS_SQL),
    (feed_health.dropped_readings_report, feed_health.DROPPED_READINGS_SQL),
    (feed_health.sensor_daily_volume, feed_health.SENSOR_DAILY_VOLUME_SQL),
    (feed_health.sensor_silence, feed_health.SENSOR_SILENCE_SQL),
    (feed_health.sensor_error_codes, feed_health.SENSOR_ERROR_CODES_SQL),
    (feed_health.battery_health_daily, feed_health.BATTERY_HEALTH_DAILY_SQL),
    (feed_health.stale_sensors, feed_health.STALE_SENSORS_SQL),
    (location_reports.location_status, location_reports.LOCATION_STATUS_SQL),
    (location_reports.occupancy_periods, location_reports.OCCUPANCY_PERIODS_SQL),
    (location_reports.sensor_drift_check, location_reports.SENSOR_DRIFT_CHECK_SQL),
    (corrections.report_corrections, corrections.REPORT_CORRECTIONS_SQL),
    (sensor_series.time_weighted_daily_mean, sensor_series.TIME_WEIGHTED_DAILY_MEAN_SQL),
    (sensor_series.battery_at_reading, sensor_series.BATTERY_AT_READING_SQL),
    (sensor_series.sensor_level_shift, sensor_series.SENSOR_LEVEL_SHIFT_SQL),
    (room_climate.unusual_hours, room_climate.UNUSUAL_HOURS_SQL),
    (sensor_lookalikes.sensor_lookalikes, sensor_lookalikes.SENSOR_LOOKALIKES_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, query, sql):
    assert_matches(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_odd(spark, query, sql):
    from tests.conftest import data_root

    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_matches(query(spark, odd), odd, sql)


def test_slot_report_is_ordered(spark, sf001):
    rows = [(r.timeSlotStart, r.location) for r in slot_report.slot_report(spark, sf001).collect()]
    assert rows == sorted(rows)


def test_hourly_total_count_equals_slot_total(spark, sf001):
    from pyspark.sql import functions as F

    slot_total = slot_report.slot_report(spark, sf001).agg(F.sum("tempCnt")).first()[0]
    hourly = rollups.hourly_rollup(spark, sf001)
    assert hourly.agg(F.sum("tempCnt")).first()[0] == float(slot_total)
    assert hourly.select("timeSlotStart").distinct().count() == 745


def test_rollup_counts_agree_with_direct_counts(spark, sf001):
    report = rollups.slot_report_consistency(spark, sf001)
    assert report.where("NOT counts_agree").count() == 0
    assert report.where("avg_gap IS NOT NULL AND abs(avg_gap) > 0").count() > 0
