"""Variants of the slot report.

* per channel: statistics from the temperature channel only, presence from
  presence readings above zero;
* per location fill: a row for every slot and every registry location;
* dedup: the report after removing exact repeated readings and registry rows;
* location coverage: how many slots of the range each location has data in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import SLOT_SECONDS, floor_to, instant, spine_size
from slotwise.operators.aggregates import located_partials, mean, slot_stats_columns
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.spine import EMPTY_SLOT, gap_fill, time_spine
from slotwise.plans import period
from slotwise.plans.slot_report import _bounds, compute_slot_report
from slotwise.sources import tables

# Channel ids: temperature and presence.
TEMPERATURE_CHANNEL = "100"
PRESENCE_CHANNEL = "300"


def per_channel_report(readings: DataFrame, registry: DataFrame, start, end, seconds: int = SLOT_SECONDS) -> DataFrame:
    """Slot report whose statistics use only channel 100 and whose presence is
    the number of channel-300 readings above zero. Any counted reading makes
    its slot and location a group."""
    start_us, end_us = _bounds(start, end)
    ch, v = F.col("channel_id"), F.col("temperature")
    occupied = (ch == PRESENCE_CHANNEL) & v.isNotNull() & ~F.isnan(v) & (v > 0)
    parts = located_partials(
        readings,
        registry,
        start_us,
        end_us,
        seconds,
        value=F.when(ch == TEMPERATURE_CHANNEL, v),
        counts={"_occupied": occupied},
    )
    stats = parts.select(
        F.col("slot").alias("timeSlotStart"),
        "location",
        F.col("_min").alias("tempMin"),
        F.col("_max").alias("tempMax"),
        mean().alias("tempAvg"),
        F.col("_cnt").alias("tempCnt"),
        (F.col("_occupied") > 0).alias("presence"),
        F.col("_occupied").cast("int").alias("presenceCnt"),
    )
    filled = gap_fill(stats, time_spine(readings.sparkSession, start_us, end_us, seconds), EMPTY_SLOT)
    return filled.withColumn("location", F.coalesce(F.col("location"), F.lit(""))).orderBy("timeSlotStart", "location")


def _registry_locations(registry: DataFrame) -> DataFrame:
    return registry.select(F.coalesce(F.col("location"), F.lit("")).alias("location")).distinct()


def per_location_fill_report(
    readings: DataFrame, registry: DataFrame, start, end, seconds: int = SLOT_SECONDS
) -> DataFrame:
    """A row for every slot of the range and every registry location ('' for null).

    The grid is generated per location with ``explode(sequence(...))`` -- its
    size is the report's own size -- and joined to the data rows on both keys.
    """
    start_us, end_us = _bounds(start, end)
    parts = located_partials(readings, registry, start_us, end_us, seconds, empty_for_null=True)
    stats = parts.select(F.col("slot").alias("timeSlotStart"), "location", *slot_stats_columns())
    lo, hi = floor_to(start_us, seconds), floor_to(end_us, seconds)
    slots = F.sequence(instant(lo), instant(hi), F.make_dt_interval(secs=F.lit(seconds)))
    grid = _registry_locations(registry).select("location", F.explode(slots).alias("timeSlotStart"))
    joined = grid.join(stats, ["timeSlotStart", "location"], "left")
    has = F.col("tempCnt").isNotNull()
    return joined.orderBy("timeSlotStart", "location").select(
        "timeSlotStart",
        "location",
        F.coalesce(F.col("tempMin"), F.lit(0.0)).alias("tempMin"),
        F.coalesce(F.col("tempMax"), F.lit(0.0)).alias("tempMax"),
        F.coalesce(F.col("tempAvg"), F.lit(0.0)).alias("tempAvg"),
        F.coalesce(F.col("tempCnt"), F.lit(0).cast("long")).alias("tempCnt"),
        has.alias("presence"),
        has.cast("int").alias("presenceCnt"),
    )


def dedup_report(readings: DataFrame, registry: DataFrame, start, end, seconds: int = SLOT_SECONDS) -> DataFrame:
    """Slot report over distinct readings and distinct registry rows.

    The range filter runs before the de-duplication so only in-range rows are
    shuffled; Spark's distinct treats null as equal to null and NaN as equal
    to NaN.
    """
    start_us, end_us = _bounds(start, end)
    distinct_readings = keyed(time_range_filter(readings, start_us, end_us)).distinct()
    return compute_slot_report(distinct_readings, registry.distinct(), start_us, end_us, seconds)


def coverage(readings: DataFrame, registry: DataFrame, start, end, seconds: int = SLOT_SECONDS) -> DataFrame:
    """Per registry location ('' for null): slots with data, their share of the range, readings."""
    start_us, end_us = _bounds(start, end)
    n_slots = spine_size(start_us, end_us, seconds)
    parts = located_partials(readings, registry, start_us, end_us, seconds, empty_for_null=True)
    per_location = parts.groupBy("location").agg(
        F.count(F.lit(1)).alias("slots_with_data"), F.sum("_cnt").alias("readings")
    )
    joined = _registry_locations(registry).join(per_location, "location", "left")
    slots = F.coalesce(F.col("slots_with_data"), F.lit(0)).cast("long")
    return joined.select(
        "location",
        slots.alias("slots_with_data"),
        (slots / F.lit(float(n_slots))).alias("coverage"),
        F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
    )


def slot_report_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel slot report for the standard period."""
    return per_channel_report(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


def slot_report_per_location_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot report with a row for every slot and registry location, for the standard period."""
    return per_location_fill_report(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def slot_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot report over distinct readings and distinct registry rows, for the standard period."""
    return dedup_report(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the standard period's slots with data, per registry location."""
    return coverage(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


_JOINED = """
WITH r AS (
  SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), j AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, r.date) AS slot, g.location, r.channel_id, r.temperature
  FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
)
"""

# DuckDB statement of the per-channel slot report.
SLOT_REPORT_PER_CHANNEL_SQL = _JOINED + """
, agg AS (
  SELECT slot, coalesce(location, '') AS location,
         min(temperature) FILTER (WHERE channel_id = '100') AS tempMin,
         max(temperature) FILTER (WHERE channel_id = '100') AS tempMax,
         avg(temperature) FILTER (WHERE channel_id = '100') AS tempAvg,
         count(temperature) FILTER (WHERE channel_id = '100') AS tempCnt,
         count(*) FILTER (WHERE channel_id = '300' AND temperature > 0 AND NOT isnan(temperature)) AS pc
  FROM j GROUP BY slot, j.location
)
SELECT g.slot AS timeSlotStart, coalesce(location, '') AS location,
       CASE WHEN pc IS NULL THEN 0 ELSE tempMin END AS tempMin,
       CASE WHEN pc IS NULL THEN 0 ELSE tempMax END AS tempMax,
       CASE WHEN pc IS NULL THEN 0 ELSE tempAvg END AS tempAvg,
       coalesce(tempCnt, 0) AS tempCnt, coalesce(pc, 0) > 0 AS presence,
       CAST(coalesce(pc, 0) AS INTEGER) AS presenceCnt
FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 15 MINUTE) AS g(slot)
LEFT JOIN agg USING (slot)
ORDER BY 1, 2
"""

# DuckDB statement of the slot report filled per registry location.
SLOT_REPORT_PER_LOCATION_FILL_SQL = _JOINED + """
, agg AS (
  SELECT slot, coalesce(location, '') AS location, min(temperature) AS mn, max(temperature) AS mx,
         avg(temperature) AS av, count(temperature) AS n
  FROM j GROUP BY 1, 2
), locs AS (SELECT DISTINCT coalesce(location, '') AS location FROM sensor_registry)
SELECT g.slot AS timeSlotStart, l.location,
       coalesce(CASE WHEN isnan(mn) THEN 0 ELSE mn END, 0) AS tempMin, coalesce(mx, 0) AS tempMax,
       coalesce(av, 0) AS tempAvg, coalesce(n, 0) AS tempCnt, n IS NOT NULL AS presence,
       CAST(n IS NOT NULL AS INTEGER) AS presenceCnt
FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 15 MINUTE) AS g(slot)
CROSS JOIN locs l LEFT JOIN agg a ON a.slot = g.slot AND a.location = l.location
ORDER BY 1, 2
"""

# DuckDB statement of the slot report over distinct readings and registry rows.
SLOT_REPORT_DEDUP_SQL = """
WITH r AS (
  SELECT DISTINCT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), g AS (SELECT DISTINCT * FROM sensor_registry), agg AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, r.date) AS slot, g.location,
         min(temperature) AS mn, max(temperature) AS mx, avg(temperature) AS av, count(temperature) AS n
  FROM r JOIN g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
  GROUP BY 1, 2
)
SELECT s.slot AS timeSlotStart, coalesce(location, '') AS location,
       coalesce(CASE WHEN isnan(mn) THEN 0 ELSE mn END, 0) AS tempMin,
       coalesce(mx, 0) AS tempMax, coalesce(av, 0) AS tempAvg, coalesce(n, 0) AS tempCnt,
       n IS NOT NULL AS presence, CAST(n IS NOT NULL AS INTEGER) AS presenceCnt
FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 15 MINUTE) AS s(slot)
LEFT JOIN agg USING (slot)
ORDER BY 1, 2
"""

# DuckDB statement of the location coverage.
LOCATION_COVERAGE_SQL = _JOINED + """
, agg AS (SELECT slot, coalesce(location, '') AS location, count(temperature) AS n FROM j GROUP BY 1, 2),
per AS (SELECT location, count(*) AS slots, sum(n) AS readings FROM agg GROUP BY 1),
locs AS (SELECT DISTINCT coalesce(location, '') AS location FROM sensor_registry)
SELECT l.location, coalesce(slots, 0) AS slots_with_data, coalesce(slots, 0) / 2977.0 AS coverage,
       CAST(coalesce(readings, 0) AS BIGINT) AS readings
FROM locs l LEFT JOIN per USING (location)
"""
