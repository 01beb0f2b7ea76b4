"""What is normal for a location at each hour: hours that were not, and forecasts for the next day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeutil import DAY_SECONDS, HOUR_SECONDS, MICROS, bucket_start, parse_instant
from slotwise.operators.filters import time_range_filter
from slotwise.operators.joins import small_enough_to_broadcast
from slotwise.plans import period
from slotwise.plans.slot_report import _bounds
from slotwise.sources import tables

TEMPERATURE = "100"
WEEK_HOURS = 168
#: Hours of the range that share weekday and hour, for their median to count as normal.
LEAST_WEEKS = 4
#: Spreads from the normal value beyond which an hour is unusual; a spread is made comparable to a standard deviation.
UNUSUAL, SPREAD_TO_DEVIATION = 6.0, 1.4826
#: Days before a forecast day whose same hours it follows.
FORECAST_FROM_DAYS = 14


def hourly_medians(readings: DataFrame, registry: DataFrame, start, end) -> DataFrame:
    """Exact median temperature per location and UTC hour.

    Readings shrink to counts per sensor, hour and value before they meet the
    registry, so a busy sensor's rows don't travel to one task.
    """
    value = F.col("temperature")
    rows = time_range_filter(readings, *_bounds(start, end)).where((F.col("channel_id") == TEMPERATURE) & (F.abs(value) < float("inf")))
    counts = rows.groupBy("sensor_id", bucket_start("date", HOUR_SECONDS).alias("hour"), "temperature").agg(F.count("*").alias("n"))
    places = registry.where((F.col("channel_id") == TEMPERATURE) & F.col("location").isNotNull()).select("sensor_id", "location").distinct()
    located = counts.join(F.broadcast(places) if small_enough_to_broadcast(registry) else places, "sensor_id")
    return located.groupBy("hour", "location").agg(F.percentile("temperature", F.lit(0.5), F.col("n")).alias("value"))


def hours_off_pattern(medians: DataFrame) -> DataFrame:
    """Hours whose value is far from the location's median for that weekday and hour.

    Distances are measured in the location's own usual spread. A location whose
    hours all have the normal value has no unusual ones. Every group is a
    location's hours, so its size is bounded by the range.
    """
    of_week = F.pmod(F.floor(F.unix_micros("hour") / (HOUR_SECONDS * MICROS)), F.lit(WEEK_HOURS))
    same_hour = Window.partitionBy("location", "of_week")
    judged = medians.withColumn("of_week", of_week).select(
        "hour", "location", "value", F.median("value").over(same_hour).alias("expected"), F.count("*").over(same_hour).alias("weeks")
    ).where(F.col("weeks") >= LEAST_WEEKS)
    gap = F.abs(F.col("value") - F.col("expected"))
    spread = F.median(gap).over(Window.partitionBy("location"))
    scored = judged.withColumn("spread", spread).where("spread > 0").withColumn("score", gap / (SPREAD_TO_DEVIATION * F.col("spread")))
    return scored.where(F.col("score") > UNUSUAL).select("hour", "location", "value", "expected", "score")


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusually warm or cold hours of every location in the standard period."""
    return hours_off_pattern(hourly_medians(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US))


HOURLY_MEDIANS_CTE = """
WITH p AS (SELECT DISTINCT sensor_id, location FROM sensor_registry WHERE channel_id = '100' AND location IS NOT NULL),
m AS (
  SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', date)) AS hour, location, median(temperature) AS value
  FROM readings JOIN p USING (sensor_id)
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND channel_id = '100' AND isfinite(temperature)
  GROUP BY 1, 2
)
"""

# DuckDB statement of the unusual hours.
UNUSUAL_HOURS_SQL = HOURLY_MEDIANS_CTE + """
, e AS (
  SELECT location, dayofweek(hour) AS wd, hour(hour) AS h, median(value) AS expected FROM m GROUP BY 1, 2, 3 HAVING count(*) >= 4
), j AS (
  SELECT m.*, expected, abs(value - expected) AS gap
  FROM m JOIN e ON m.location = e.location AND dayofweek(m.hour) = e.wd AND hour(m.hour) = e.h
), s AS (SELECT location, median(gap) AS spread FROM j GROUP BY 1)
SELECT hour, location, value, expected, gap / (1.4826 * spread) AS score
FROM j JOIN s USING (location) WHERE spread > 0 AND gap / (1.4826 * spread) > 6
"""


def forecast_hours(medians: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Hourly forecasts of each day, made from the days before it, beside the ``actual`` values.

    A forecast is the middle of the location's values at that hour in the last two
    weeks; if there are none, its median over all
    earlier hours. A location is forecast from the day after its first reading on.
    """
    day_us, hour_us = DAY_SECONDS * MICROS, HOUR_SECONDS * MICROS
    first, last = (parse_instant(day) // day_us for day in (first_day, last_day))
    us = F.unix_micros("hour")
    hours = medians.select("location", "value", F.floor(us / day_us).alias("day"), F.floor(F.pmod(us, F.lit(day_us)) / hour_us).alias("hour_of_day"))
    later = F.sequence(F.greatest(F.col("day") + 1, F.lit(first)), F.lit(last))
    known = hours.where(F.col("day") < last).select("*", F.explode(later).alias("forecast_day"))
    recent = known.where(F.col("forecast_day") - F.col("day") <= FORECAST_FROM_DAYS)
    same_hour = recent.groupBy("location", "forecast_day", "hour_of_day").agg(F.percentile("value", F.array(F.lit(0.3), F.lit(0.5), F.lit(0.7))).alias("p"))
    same_hour = same_hour.select("location", "forecast_day", "hour_of_day", F.aggregate("p", F.lit(0.0), lambda total, v: total + v / 3).alias("usual"))
    overall = known.groupBy("location", "forecast_day").agg(F.median("value").alias("overall"))
    grid = overall.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour_of_day"))
    actual = hours.select("location", F.col("day").alias("forecast_day"), "hour_of_day", F.col("value").alias("actual"))
    keys = ["location", "forecast_day", "hour_of_day"]
    start = F.timestamp_micros(F.col("forecast_day") * day_us + F.col("hour_of_day") * hour_us)
    return grid.join(same_hour, keys, "left").join(actual, keys, "left").select(start.alias("hour"), "location", F.coalesce("usual", "overall").alias("forecast"), "actual")


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts for the last week of the standard period and the day after it."""
    medians = hourly_medians(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)
    return forecast_hours(medians, "2026-03-25", "2026-04-01")
