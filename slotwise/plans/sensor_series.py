"""Reports on each sensor's readings in order of time: time-weighted means, the
battery level at every reading, and lasting jumps in level.

A busy sensor can hold a large share of all readings, so none of these reports
puts a sensor's readings in order in one task. They are ordered within an hour,
and what an hour needs from the others is taken from one row per sensor and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeutil import DAY_SECONDS, HOUR_SECONDS, MICROS, bucket_micros, bucket_start, instant, utc_day
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.joins import KEYS, small_enough_to_broadcast
from slotwise.plans import period
from slotwise.plans.slot_report import _bounds
from slotwise.sources import tables

TEMPERATURE, BATTERY = "100", "200"
#: Temperatures outside these bounds, and the value after a restart, are faults of the sensor.
LOWEST, HIGHEST, RESTART_VALUE = -55.0, 125.0, 85.0
#: Readings that each side of a jump in level has at least.
LEAST_PART = 50


def registered(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings whose sensor and channel the registry lists, each once."""
    keys = registry.select(*KEYS).distinct()
    return readings.join(F.broadcast(keys) if small_enough_to_broadcast(registry) else keys, KEYS, "left_semi")


def time_weighted_means(readings: DataFrame, registry: DataFrame, start, end) -> DataFrame:
    """Mean temperature per sensor and UTC day, each value weighted by how long it held.

    A value holds until the sensor's next reading, the last one until ``end``.
    Of readings at the same time the largest value holds. Every day from a sensor's
    first reading on has a row, also without readings.
    """
    start_us, end_us = _bounds(start, end)
    value = F.col("temperature")
    rows = keyed(time_range_filter(readings, start_us, end_us)).where((F.col("channel_id") == TEMPERATURE) & (F.abs(value) < float("inf")))
    points = registered(rows, registry).groupBy("sensor_id", F.unix_micros("date").alias("at")).agg(F.max("temperature").alias("value"), F.count("*").alias("n"))

    # Within an hour, each value holds until the next one.
    hour = bucket_micros(F.col("at"), HOUR_SECONDS)
    in_hour = Window.partitionBy("sensor_id", "hour").orderBy("at")
    followed = points.withColumn("hour", hour).withColumn("until", F.lead("at").over(in_hour))
    held = (F.col("until") - F.col("at")) / MICROS
    hours = followed.groupBy("sensor_id", "hour").agg(
        F.sum("n").alias("readings"), F.min("at").alias("first"), F.max_by(F.struct("at", "value"), "at").alias("last"),
        F.coalesce(F.sum(held), F.lit(0.0)).alias("seconds"), F.coalesce(F.sum(held * F.col("value")), F.lit(0.0)).alias("area"),
    )
    # An hour's last value holds until the next hour with readings, and so through any days between.
    next_first = F.coalesce(F.lead("first").over(Window.partitionBy("sensor_id").orderBy("hour")), F.lit(end_us))
    carried = hours.withColumn("until", next_first)
    day_us = DAY_SECONDS * MICROS
    first_day = F.floor(F.col("last.at") / day_us)
    days = F.sequence(first_day, F.greatest(first_day, F.floor((F.col("until") - 1) / day_us)))
    spread = carried.select("*", first_day.alias("own_day"), F.explode(days).alias("day"))
    overlap = (F.least("until", (F.col("day") + 1) * day_us) - F.greatest(F.col("last.at"), F.col("day") * day_us)) / MICROS
    own = F.col("day") == F.col("own_day")
    parts = spread.select(
        "sensor_id", "day", F.when(own, F.col("readings")).otherwise(0).alias("readings"),
        (overlap + F.when(own, F.col("seconds")).otherwise(0.0)).alias("seconds"),
        (overlap * F.col("last.value") + F.when(own, F.col("area")).otherwise(0.0)).alias("area"),
    )
    totals = parts.groupBy("sensor_id", "day").agg(*[F.sum(c).alias(c) for c in ("readings", "seconds", "area")])
    return totals.select(
        "sensor_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "readings",
        F.col("seconds").alias("covered_seconds"), (F.col("area") / F.col("seconds")).alias("mean"),
    )


def time_weighted_daily_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-weighted daily mean temperature of every sensor in the standard period."""
    return time_weighted_means(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the time-weighted daily means.
TIME_WEIGHTED_DAILY_MEAN_SQL = """
WITH p AS (
  SELECT sensor_id, timezone('UTC', date) AS seen, max(temperature) AS v, count(*) AS n FROM readings r
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND channel_id = '100' AND isfinite(temperature)
    AND EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = r.sensor_id AND g.channel_id = r.channel_id)
  GROUP BY 1, 2
), h AS (
  SELECT *, lead(seen, 1, TIMESTAMP '2026-04-01') OVER (PARTITION BY sensor_id ORDER BY seen) AS until FROM p
), d AS (
  SELECT sensor_id, CAST(day AS DATE) AS day, v, n, CAST(seen AS DATE) = day AS own,
         epoch_us(least(until, day + INTERVAL 1 DAY)) - epoch_us(greatest(seen, day)) AS us
  FROM h, generate_series(CAST(CAST(seen AS DATE) AS TIMESTAMP), until - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY) AS g(day)
)
SELECT sensor_id, day, CAST(sum(CASE WHEN own THEN n ELSE 0 END) AS BIGINT) AS readings, sum(us) / 1e6 AS covered_seconds,
       sum(v * us) / sum(us) AS mean
FROM d GROUP BY 1, 2
"""


def with_battery_levels(readings: DataFrame, registry: DataFrame, start, end) -> DataFrame:
    """Each counted temperature reading with its sensor's latest battery level at that time.

    Battery and temperature readings are merged in order of time, so no pairs
    are formed. An hour starts with the latest level of the hours before it. Of
    levels at the same time the largest counts.
    """
    start_us, end_us = _bounds(start, end)
    channel, value = F.col("channel_id"), F.col("temperature")
    rows = keyed(time_range_filter(readings, start_us, end_us))
    rows = rows.where((channel == TEMPERATURE) | ((channel == BATTERY) & value.isNotNull() & ~F.isnan(value)))
    level = F.when(channel == BATTERY, F.struct(F.col("date").alias("at"), value.alias("value")))
    rows = registered(rows, registry).select("sensor_id", "channel_id", "date", "temperature", bucket_start("date", HOUR_SECONDS).alias("hour"), level.alias("level"))

    before = Window.partitionBy("sensor_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("sensor_id", "hour").agg(F.max("level").alias("last"))
    earlier = hours.select("sensor_id", "hour", F.max("last").over(before).alias("earlier"))
    until_now = Window.partitionBy("sensor_id", "hour").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = rows.withColumn("here", F.max("level").over(until_now)).where(channel == TEMPERATURE).join(earlier, ["sensor_id", "hour"])
    latest = F.coalesce("here", "earlier")
    return known.select("sensor_id", "date", "temperature", latest["value"].alias("battery"), latest["at"].alias("battery_at"))


def battery_at_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery level at every temperature reading of the standard period."""
    return with_battery_levels(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the battery level at every temperature reading.
BATTERY_AT_READING_SQL = """
WITH r AS (
  SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings r
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = r.sensor_id AND g.channel_id = r.channel_id)
), b AS (
  SELECT sensor_id, date, max(temperature) AS battery FROM r
  WHERE channel_id = '200' AND temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY 1, 2
)
SELECT t.sensor_id, t.date, t.temperature, b.battery, b.date AS battery_at
FROM (SELECT * FROM r WHERE channel_id = '100') t ASOF LEFT JOIN b ON t.sensor_id = b.sensor_id AND t.date >= b.date
"""


def strongest_shifts(readings: DataFrame, start, end, least_part: int = LEAST_PART) -> DataFrame:
    """The cut in time that splits each temperature sensor's readings into the two most uniform parts.

    The best cut has the largest gap between the parts' means for their sizes.
    It follows from running counts and sums: those of the hours before, and
    those within the hour. ``explained`` is the share of the readings' squared
    deviations that the two means account for. A cut never splits readings of
    the same time, and leaves at least ``least_part`` readings on both sides.
    """
    value = F.col("temperature")
    rows = time_range_filter(readings, *_bounds(start, end)).where(
        (F.col("channel_id") == TEMPERATURE) & F.col("sensor_id").isNotNull() & value.between(LOWEST, HIGHEST) & (value != RESTART_VALUE)
    )
    points = rows.groupBy("sensor_id", "date").agg(
        F.count("*").alias("n"), F.sum("temperature").alias("s"), F.sum(value * value).alias("q"), F.min("temperature").alias("low"), F.max("temperature").alias("high")
    ).withColumn("hour", bucket_start("date", HOUR_SECONDS))
    sensor = Window.partitionBy("sensor_id")
    before = sensor.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = points.groupBy("sensor_id", "hour").agg(*[F.sum(c).alias(c) for c in "nsq"], F.min("low").alias("low"), F.max("high").alias("high"))
    hours = hours.select(
        "sensor_id", "hour", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ns"],
        *[F.sum(c).over(sensor).alias(f"{c}_all") for c in "nsq"], (F.min("low").over(sensor) < F.max("high").over(sensor)).alias("varies"),
    )
    earlier = Window.partitionBy("sensor_id", "hour").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    n, s = [F.coalesce(F.sum(c).over(earlier), F.lit(0)) for c in "ns"]
    cuts = points.select("sensor_id", "hour", "date", n.alias("n_here"), s.alias("s_here")).join(hours.where("varies"), ["sensor_id", "hour"])
    cuts = cuts.select("*", (F.col("n_before") + F.col("n_here")).alias("n1"), (F.col("s_before") + F.col("s_here")).alias("s1"))
    n1, s1, total, mean = F.col("n1"), F.col("s1"), F.col("n_all"), F.col("s_all") / F.col("n_all")
    gain = F.pow(s1 - n1 * mean, 2) * total / (n1 * (total - n1))
    possible = cuts.where((n1 >= least_part) & (total - n1 >= least_part)).select(
        "sensor_id", gain.alias("gain"), "date", (s1 / n1).alias("before_avg"), ((F.col("s_all") - s1) / (total - n1)).alias("after_avg"),
        (F.col("q_all") - total * mean * mean).alias("uncut"),
    )
    # Of equally good cuts the earliest counts.
    best = possible.groupBy("sensor_id").agg(F.max(F.struct("gain", (-F.unix_micros("date")).alias("order"), "date", "before_avg", "after_avg", "uncut")).alias("cut"))
    return best.select("sensor_id", F.col("cut.date").alias("shift_at"), "cut.before_avg", "cut.after_avg", (F.col("cut.gain") / F.col("cut.uncut")).alias("explained"))


def sensor_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongest lasting jump of every temperature sensor in the standard period."""
    return strongest_shifts(tables.readings(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the strongest jumps in level.
SENSOR_LEVEL_SHIFT_SQL = """
WITH p AS (
  SELECT sensor_id, timezone('UTC', date) AS date, count(*) AS n, sum(temperature) AS s FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND channel_id = '100' AND sensor_id IS NOT NULL AND temperature BETWEEN -55 AND 125 AND temperature <> 85
  GROUP BY 1, 2
), t AS (
  SELECT sensor_id, count(*) AS n, avg(temperature) AS m, var_pop(temperature) * count(*) AS uncut FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND channel_id = '100' AND sensor_id IS NOT NULL AND temperature BETWEEN -55 AND 125 AND temperature <> 85
  GROUP BY 1 HAVING min(temperature) < max(temperature)
), c AS (
  SELECT p.sensor_id, date, t.n AS total, m, uncut,
         sum(p.n) OVER w AS n1, sum(p.s - p.n * m) OVER w AS d
  FROM p JOIN t USING (sensor_id) WINDOW w AS (PARTITION BY sensor_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), g AS (SELECT *, d * d * total / (n1 * (total - n1)) AS gain FROM c WHERE n1 >= 50 AND total - n1 >= 50)
SELECT sensor_id, arg_max(date, gain) AS shift_at, arg_max(m + d / n1, gain) AS before_avg,
       arg_max(m - d / (total - n1), gain) AS after_avg, max(gain / uncut) AS explained
FROM g GROUP BY 1
"""
