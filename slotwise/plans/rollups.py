"""Rollups of the slot report to hours and days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotwise.functions.timeutil import DAY_SECONDS, HOUR_SECONDS
from slotwise.operators.rollup import merge_slots
from slotwise.plans import period
from slotwise.plans.slot_report import compute_slot_report
from slotwise.sources import tables


def hourly_rollup_of(report: DataFrame, mean: str = "pairwise") -> DataFrame:
    """Merge a slot report into UTC hours per location."""
    return merge_slots(report, HOUR_SECONDS, mean=mean)


def daily_rollup_of(report: DataFrame) -> DataFrame:
    """Merge a slot report into UTC days per location (same rules as hourly)."""
    return merge_slots(report, DAY_SECONDS)


def _report_for(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard-period slot report in no particular order."""
    return compute_slot_report(
        tables.readings(spark, data_dir),
        tables.registry(spark, data_dir),
        period.START_US,
        period.END_US,
        ordered=False,
    )


def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup of the standard-period slot report, pairwise running average."""
    return hourly_rollup_of(_report_for(spark, data_dir))


def hourly_rollup_weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup whose average is the count-weighted mean of the slot means."""
    return hourly_rollup_of(_report_for(spark, data_dir), mean="weighted")


def daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rollup of the standard-period slot report."""
    return daily_rollup_of(_report_for(spark, data_dir))


_SLOTS_CTE = """
WITH r AS (
  SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), agg AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, r.date) AS slot, g.location,
         min(temperature) AS mn, max(temperature) AS mx, avg(temperature) AS av,
         count(temperature) AS n
  FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
  GROUP BY 1, 2
), slots AS (
  SELECT g.slot AS timeSlotStart, coalesce(location, '') AS location,
         coalesce(CASE WHEN isnan(mn) THEN 0 ELSE mn END, 0) AS tempMin,
         coalesce(mx, 0) AS tempMax, coalesce(av, 0) AS tempAvg, coalesce(n, 0) AS tempCnt,
         n IS NOT NULL AS presence, CAST(n IS NOT NULL AS INTEGER) AS presenceCnt
  FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', INTERVAL 15 MINUTE) AS g(slot)
  LEFT JOIN agg USING (slot)
)
"""

# DuckDB statement of the hourly rollup with the pairwise running average.
HOURLY_ROLLUP_SQL = _SLOTS_CTE + """
SELECT strftime(date_trunc('hour', timeSlotStart), '%Y-%m-%dT%H:%M') AS timeSlotStart, location,
       min(tempMin) AS tempMin, max(tempMax) AS tempMax,
       list_reduce(list(tempAvg ORDER BY timeSlotStart, tempAvg), lambda a, b: (a + b) / 2) AS tempAvg,
       CAST(sum(tempCnt) AS DOUBLE) AS tempCnt, bool_or(presence) AS presence,
       CAST(sum(presenceCnt) AS DOUBLE) AS presenceCnt
FROM slots GROUP BY 1, 2 ORDER BY 1, 2
"""

# DuckDB statement of the hourly rollup with the count-weighted mean.
HOURLY_ROLLUP_WEIGHTED_MEAN_SQL = _SLOTS_CTE + """
SELECT strftime(date_trunc('hour', timeSlotStart), '%Y-%m-%dT%H:%M') AS timeSlotStart, location,
       min(tempMin) AS tempMin, max(tempMax) AS tempMax,
       CASE WHEN sum(tempCnt) > 0 THEN sum(tempAvg * tempCnt) / sum(tempCnt) END AS tempAvg,
       CAST(sum(tempCnt) AS DOUBLE) AS tempCnt, bool_or(presence) AS presence,
       CAST(sum(presenceCnt) AS DOUBLE) AS presenceCnt
FROM slots GROUP BY 1, 2 ORDER BY 1, 2
"""

# DuckDB statement of the daily rollup.
DAILY_ROLLUP_SQL = _SLOTS_CTE + """
SELECT strftime(date_trunc('day', timeSlotStart), '%Y-%m-%dT%H:%M') AS timeSlotStart, location,
       min(tempMin) AS tempMin, max(tempMax) AS tempMax,
       list_reduce(list(tempAvg ORDER BY timeSlotStart, tempAvg), lambda a, b: (a + b) / 2) AS tempAvg,
       CAST(sum(tempCnt) AS DOUBLE) AS tempCnt, bool_or(presence) AS presence,
       CAST(sum(presenceCnt) AS DOUBLE) AS presenceCnt
FROM slots GROUP BY 1, 2 ORDER BY 1, 2
"""


def rollup_consistency(readings, registry, start, end) -> DataFrame:
    """The hourly rollup beside true hourly statistics, per hour and printed location.

    The rollup merges slot rows (placeholders included, null location printed
    ''); the direct side merges the same slots' partial statistics per hour,
    with null and '' as one location. Per row: both counts and whether they
    agree, the rollup's pairwise running average, the true mean, and their gap
    (rollup minus mean), which shows how far the published average drifts.
    Hours and locations present on one side only appear with the other side
    null (an hour without data has only the rollup's placeholder row).

    Both sides are built from one set of 15-minute partial statistics using
    the same columns, so Spark computes it once and reuses its exchange.
    """
    from pyspark.sql import functions as F

    from slotwise.functions.timeutil import SLOT_SECONDS, bucket_micros, wallclock_text
    from slotwise.operators.aggregates import located_partials, mean, slot_stats_columns
    from slotwise.plans.slot_report import _bounds, report_from_stats

    start_us, end_us = _bounds(start, end)
    parts = located_partials(readings, registry, start_us, end_us, SLOT_SECONDS)
    stats = parts.select(F.col("slot").alias("timeSlotStart"), "location", *slot_stats_columns())
    report = report_from_stats(readings.sparkSession, stats, start_us, end_us, ordered=False)
    rollup = merge_slots(report, HOUR_SECONDS).select(
        F.col("timeSlotStart").alias("hour"),
        "location",
        F.col("tempCnt").alias("rollup_count"),
        F.col("tempAvg").alias("rollup_avg"),
    )
    hour = bucket_micros(F.unix_micros("slot"), HOUR_SECONDS)
    direct = (
        parts.groupBy(hour.alias("_hour"), F.coalesce(F.col("location"), F.lit("")).alias("location"))
        .agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"), F.min("_min").alias("_lo"), F.max("_max").alias("_hi"))
        .select(
            wallclock_text(F.col("_hour"), seconds=False).alias("hour"),
            "location",
            F.col("_cnt").alias("direct_count"),
            mean().alias("direct_mean"),
        )
    )
    joined = rollup.join(direct, ["hour", "location"], "full")
    return joined.orderBy("hour", "location").select(
        "hour",
        "location",
        "rollup_count",
        "direct_count",
        (F.coalesce(F.col("rollup_count"), F.lit(0.0)) == F.coalesce(F.col("direct_count"), F.lit(0)).cast("double")).alias(
            "counts_agree"
        ),
        "rollup_avg",
        "direct_mean",
        (F.col("rollup_avg") - F.col("direct_mean")).alias("avg_gap"),
    )


def slot_report_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly rollup against direct hourly statistics for the standard period."""
    return rollup_consistency(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the rollup consistency report.
SLOT_REPORT_CONSISTENCY_SQL = _SLOTS_CTE + """
, rollup AS (
  SELECT strftime(date_trunc('hour', timeSlotStart), '%Y-%m-%dT%H:%M') AS hour, location,
         CAST(sum(tempCnt) AS DOUBLE) AS rollup_count,
         list_reduce(list(tempAvg ORDER BY timeSlotStart, tempAvg), lambda a, b: (a + b) / 2) AS rollup_avg
  FROM slots GROUP BY 1, 2
), direct AS (
  SELECT strftime(time_bucket(INTERVAL 1 HOUR, r.date), '%Y-%m-%dT%H:%M') AS hour,
         coalesce(g.location, '') AS location, count(temperature) AS direct_count,
         avg(temperature) AS direct_mean
  FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
  GROUP BY 1, 2
)
SELECT hour, location, rollup_count, direct_count,
       coalesce(rollup_count, 0) = CAST(coalesce(direct_count, 0) AS DOUBLE) AS counts_agree,
       rollup_avg, direct_mean, rollup_avg - direct_mean AS avg_gap
FROM rollup FULL OUTER JOIN direct USING (hour, location)
ORDER BY 1, 2
"""
