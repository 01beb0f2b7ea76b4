"""The gap-filled slot report and its relatives.

``slot_report`` joins readings to the registry, computes minimum, maximum,
mean and count per location and epoch-aligned slot (15 minutes by default;
channels are pooled), and adds one placeholder row
``('', 0, 0, 0, 0, false, 0)`` for every slot of the range that has no data at
all. ``presence`` means "this slot and location had counted readings".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import SLOT_SECONDS, check_bounds, parse_instant
from slotwise.operators.aggregates import counted_readings, located_partials, slot_stats_columns
from slotwise.operators.joins import KEYS, small_enough_to_broadcast
from slotwise.operators.spine import EMPTY_SLOT, gap_fill, time_spine
from slotwise.plans import period
from slotwise.sources import tables

REPORT_ORDER = ["timeSlotStart", "location"]


def _bounds(start, end, zone: str = "UTC") -> tuple[int, int]:
    start_us = parse_instant(start, zone) if isinstance(start, str) else int(start)
    end_us = parse_instant(end, zone) if isinstance(end, str) else int(end)
    check_bounds(start_us, end_us)
    return start_us, end_us


def compute_slot_stats(
    readings: DataFrame, registry: DataFrame, start, end, seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Statistics per slot and location for slots with data; null location kept."""
    start_us, end_us = _bounds(start, end)
    parts = located_partials(readings, registry, start_us, end_us, seconds)
    return parts.select(F.col("slot").alias("timeSlotStart"), "location", *slot_stats_columns())


def compute_slot_report(
    readings: DataFrame,
    registry: DataFrame,
    start,
    end,
    seconds: int = SLOT_SECONDS,
    ordered: bool = True,
) -> DataFrame:
    """Gap-filled slot report, ordered by slot, then location (unless ``ordered`` is false)."""
    start_us, end_us = _bounds(start, end)
    stats = compute_slot_stats(readings, registry, start_us, end_us, seconds)
    return report_from_stats(readings.sparkSession, stats, start_us, end_us, seconds, ordered)


def report_from_stats(
    spark: SparkSession,
    stats: DataFrame,
    start_us: int,
    end_us: int,
    seconds: int = SLOT_SECONDS,
    ordered: bool = True,
) -> DataFrame:
    """The gap-filled report from slot statistics (as :func:`compute_slot_stats` gives them)."""
    data_rows = stats.select(
        "timeSlotStart",
        "location",
        F.coalesce(F.col("tempMin"), F.lit(0.0)).alias("tempMin"),
        "tempMax",
        "tempAvg",
        "tempCnt",
        F.lit(True).alias("presence"),
        F.lit(1).alias("presenceCnt"),
    )
    filled = gap_fill(data_rows, time_spine(spark, start_us, end_us, seconds), EMPTY_SLOT)
    report = filled.withColumn("location", F.coalesce(F.col("location"), F.lit("")))
    return report.orderBy(*REPORT_ORDER) if ordered else report


def slot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot report over the tables in ``data_dir`` for the standard period."""
    return compute_slot_report(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def slot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot statistics (no gap filling, null location kept) for the standard period."""
    return compute_slot_stats(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def hourly_slot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot report with one-hour slots, one width driving grouping and spine."""
    return compute_slot_report(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US, 3600
    )


# DuckDB statement of the slot report over the `readings` and
# `sensor_registry` tables for the standard period.
SLOT_REPORT_SQL = """
WITH r AS (
  SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), agg AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, r.date) AS slot, g.location,
         min(temperature) AS mn, max(temperature) AS mx, avg(temperature) AS av,
         count(temperature) AS n
  FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
  GROUP BY 1, 2
)
SELECT g.slot AS timeSlotStart, coalesce(location, '') AS location,
       coalesce(CASE WHEN isnan(mn) THEN 0 ELSE mn END, 0) AS tempMin,
       coalesce(mx, 0) AS tempMax, coalesce(av, 0) AS tempAvg, coalesce(n, 0) AS tempCnt,
       n IS NOT NULL AS presence, CAST(n IS NOT NULL AS INTEGER) AS presenceCnt
FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 15 MINUTE) AS g(slot)
LEFT JOIN agg USING (slot)
ORDER BY 1, 2
"""

# DuckDB statement of the slot statistics (no gap filling) for the standard period.
SLOT_STATS_SQL = """
WITH r AS (
  SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT time_bucket(INTERVAL 15 MINUTE, r.date) AS timeSlotStart, g.location,
       CASE WHEN isnan(min(temperature)) THEN 0 ELSE min(temperature) END AS tempMin,
       coalesce(max(temperature), 0) AS tempMax, coalesce(avg(temperature), 0) AS tempAvg,
       count(temperature) AS tempCnt
FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
GROUP BY 1, 2
"""

# DuckDB statement of the slot report with one-hour slots.
HOURLY_SLOT_REPORT_SQL = SLOT_REPORT_SQL.replace("INTERVAL 15 MINUTE", "INTERVAL 1 HOUR")


def slot_coverage(readings: DataFrame, registry: DataFrame, start, end, seconds: int = SLOT_SECONDS) -> DataFrame:
    """Every slot from the one holding ``start`` through the one holding ``end``, and whether it has data.

    A slot has data if a reading strictly inside the bounds matches a registry
    row. Readings shrink to one row per slot in each task before they are shuffled.
    """
    start_us, end_us = _bounds(start, end)
    rows = counted_readings(readings, start_us, end_us, seconds)
    keys = registry.select(*KEYS).distinct()
    if small_enough_to_broadcast(registry):
        keys = F.broadcast(keys)
    else:
        rows = rows.select(*KEYS, "slot").distinct()
    filled = rows.join(keys, KEYS, "left_semi").select(F.col("slot").alias("timeSlotStart"), F.lit(True).alias("has_data")).distinct()
    slots = gap_fill(filled, time_spine(readings.sparkSession, start_us, end_us, seconds), {"has_data": False})
    return slots.orderBy("timeSlotStart")


def slots_of_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-minute slots of the standard period, and which of them have data."""
    return slot_coverage(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the slots of the standard period.
SLOTS_OF_PERIOD_SQL = """
WITH filled AS (
  SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', r.date)) AS slot
  FROM readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
  WHERE r.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND r.date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT g.slot AS timeSlotStart, filled.slot IS NOT NULL AS has_data
FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 15 MINUTE) AS g(slot)
LEFT JOIN filled ON g.slot = filled.slot
ORDER BY 1
"""
