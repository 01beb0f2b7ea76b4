"""What is going on at each location: its latest state, when it was occupied,
and which of its temperature sensors disagree with the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeutil import HOUR_SECONDS, MICROS, SLOT_SECONDS, bucket_start
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.joins import KEYS
from slotwise.plans import period
from slotwise.plans.slot_report import _bounds
from slotwise.sources import tables

TEMPERATURE, BATTERY, PRESENCE = "100", "200", "300"


def _valued(readings: DataFrame, start, end, channels: list[str]) -> DataFrame:
    """Readings of ``channels`` strictly inside the bounds whose value is a number."""
    inside = keyed(time_range_filter(readings, *_bounds(start, end)))
    value = F.col("temperature")
    return inside.where(F.col("channel_id").isin(channels) & value.isNotNull() & ~F.isnan(value))


def _places(registry: DataFrame) -> DataFrame:
    """Distinct sensor, channel and location; a null location is ''."""
    return registry.select(*KEYS, F.coalesce("location", F.lit("")).alias("location")).distinct()


def latest_per_location(readings: DataFrame, registry: DataFrame, start, end) -> DataFrame:
    """Latest temperature, latest presence and weakest battery of every registry location.

    Readings shrink to the latest one per sensor and channel before they meet
    the registry. Of readings with the same time the largest value counts. A
    battery level is the sensor's latest; the lowest of a location's sensors
    is reported. Locations without such readings have nulls.
    """
    valued = _valued(readings, start, end, [TEMPERATURE, BATTERY, PRESENCE])
    latest = valued.groupBy(*KEYS).agg(F.max(F.struct("date", F.col("temperature").alias("value"))).alias("last"))

    def of(channel: str):
        return F.when(F.col("channel_id") == channel, F.col("last"))

    states = _places(registry).join(latest, KEYS, "left").groupBy("location").agg(
        F.max(of(TEMPERATURE)).alias("t"), F.max(of(PRESENCE)).alias("p"), F.min(of(BATTERY)["value"]).alias("lowest_battery")
    )
    return states.select(
        "location",
        F.col("t.value").alias("temperature"),
        F.col("t.date").alias("temperature_at"),
        (F.col("p.value") > 0).alias("occupied"),
        F.col("p.date").alias("presence_at"),
        "lowest_battery",
    )


def location_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest state of every location at the end of the standard period."""
    return latest_per_location(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


# DuckDB statement of the latest state per location.
LOCATION_STATUS_SQL = """
WITH g AS (SELECT DISTINCT sensor_id, channel_id, coalesce(location, '') AS location FROM sensor_registry),
r AS (
  SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature AS v FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND temperature IS NOT NULL AND NOT isnan(temperature)
), ranked AS (
  SELECT g.location, r.*,
         row_number() OVER (PARTITION BY g.location, r.channel_id ORDER BY date DESC, v DESC) AS here,
         row_number() OVER (PARTITION BY g.location, r.channel_id, r.sensor_id ORDER BY date DESC, v DESC) AS of_sensor
  FROM r JOIN g USING (sensor_id, channel_id)
)
SELECT l.location,
       max(v) FILTER (channel_id = '100' AND here = 1) AS temperature,
       max(date) FILTER (channel_id = '100' AND here = 1) AS temperature_at,
       bool_or(v > 0) FILTER (channel_id = '300' AND here = 1) AS occupied,
       max(date) FILTER (channel_id = '300' AND here = 1) AS presence_at,
       min(v) FILTER (channel_id = '200' AND of_sensor = 1) AS lowest_battery
FROM (SELECT DISTINCT location FROM g) l LEFT JOIN ranked USING (location)
GROUP BY 1
"""


def occupied_stretches(readings: DataFrame, registry: DataFrame, start, end, seconds: int = SLOT_SECONDS) -> DataFrame:
    """Unbroken runs of slots in which presence was seen, per location.

    A slot is occupied when a presence reading above zero was counted in it.
    Readings shrink to one row per sensor and slot before the join, and each
    location to its occupied slots before they are put in order.
    """
    seen = _valued(readings, start, end, [PRESENCE]).where(F.col("temperature") > 0)
    seen = seen.select(*KEYS, bucket_start("date", seconds).alias("slot")).distinct()
    slots = seen.join(_places(registry), KEYS).select("location", "slot").distinct()
    # Slots that follow each other keep the same distance to their row number.
    number = F.row_number().over(Window.partitionBy("location").orderBy("slot")).cast("long")
    runs = slots.withColumn("run", F.unix_micros("slot") - number * F.lit(seconds * MICROS))
    return runs.groupBy("location", "run").agg(
        F.min("slot").alias("period_start"),
        F.timestamp_micros(F.unix_micros(F.max("slot")) + F.lit(seconds * MICROS)).alias("period_end"),
        F.count("*").alias("slots"),
    ).drop("run")


def occupancy_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of presence per location in the standard period."""
    return occupied_stretches(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


# DuckDB statement of the stretches of presence per location.
OCCUPANCY_PERIODS_SQL = """
WITH s AS (
  SELECT DISTINCT coalesce(g.location, '') AS location, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', r.date)) AS slot
  FROM readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
  WHERE r.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND r.date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND r.channel_id = '300' AND temperature > 0 AND NOT isnan(temperature)
), marked AS (
  SELECT *, CAST(slot - lag(slot) OVER w = INTERVAL 15 MINUTE AS INTEGER) AS follows FROM s
  WINDOW w AS (PARTITION BY location ORDER BY slot)
), numbered AS (
  SELECT *, sum(1 - coalesce(follows, 0)) OVER (PARTITION BY location ORDER BY slot) AS run FROM marked
)
SELECT location, min(slot) AS period_start, max(slot) + INTERVAL 15 MINUTE AS period_end, count(*) AS slots
FROM numbered GROUP BY location, run
"""


def sensor_deviations(readings: DataFrame, registry: DataFrame, start, end) -> DataFrame:
    """How far each temperature sensor reads from the others at its location.

    Every UTC hour in which at least two other sensors of the location have a
    value is compared: the sensor's hourly mean against the median of the
    others' means. ``deviation`` is the median of these gaps. All medians are
    exact. The median without one sensor is found among the three middle
    values of the location's sorted hour, so no pairs of sensors are formed.
    """
    finite = _valued(readings, start, end, [TEMPERATURE]).where(F.abs("temperature") < float("inf"))
    hourly = finite.groupBy("sensor_id", bucket_start("date", HOUR_SECONDS).alias("hour")).agg(F.avg("temperature").alias("v"))
    places = registry.where((F.col("channel_id") == TEMPERATURE) & F.col("location").isNotNull())
    values = hourly.join(places.select("sensor_id", "location").distinct(), "sensor_id")

    sorted_hour = Window.partitionBy("location", "hour").orderBy("v")
    whole_hour = sorted_hour.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank, low = F.col("rank"), F.floor(F.col("n") / 2)
    ranked = values.withColumn("rank", F.row_number().over(sorted_hour)).withColumn("n", F.count("*").over(whole_hour))
    middle = ranked.where("n >= 3").select(
        "*", *[F.max(F.when(rank == low + k, F.col("v"))).over(whole_hour).alias(f"m{k}") for k in range(3)]
    )
    below = F.when(rank > low, F.col("m0")).otherwise(F.col("m1"))
    above = F.when(rank > low + 1, F.col("m1")).otherwise(F.col("m2"))
    others = F.when(F.col("n") % 2 == 0, below).otherwise((below + above) / 2)
    return middle.groupBy("sensor_id", "location").agg(
        F.count("*").alias("hours"), F.median(F.col("v") - others).alias("deviation")
    )


def sensor_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deviation of every temperature sensor from its neighbours in the standard period."""
    return sensor_deviations(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


# DuckDB statement of the deviation of temperature sensors from their neighbours.
SENSOR_DRIFT_CHECK_SQL = """
WITH h AS (
  SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, timezone('UTC', date)) AS hour, avg(temperature) AS v FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND channel_id = '100' AND isfinite(temperature)
  GROUP BY 1, 2
), p AS (
  SELECT DISTINCT sensor_id, location FROM sensor_registry WHERE channel_id = '100' AND location IS NOT NULL
), s AS (SELECT * FROM h JOIN p USING (sensor_id)),
gaps AS (
  SELECT a.sensor_id, a.location, a.hour, a.v - median(b.v) AS gap
  FROM s a JOIN s b ON a.location = b.location AND a.hour = b.hour AND a.sensor_id <> b.sensor_id
  GROUP BY a.sensor_id, a.location, a.hour, a.v HAVING count(*) >= 2
)
SELECT sensor_id, location, count(*) AS hours, median(gap) AS deviation FROM gaps GROUP BY 1, 2
"""
