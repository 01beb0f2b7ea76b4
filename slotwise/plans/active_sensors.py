"""How many sensors were active in any range of days, from one small stored summary per day and channel.

A summary is a HyperLogLog sketch of the active sensors. Its size is fixed, and
summaries of several days merge into that of the range, in which a sensor
counts once. Readings are read when their day is stored and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeutil import utc_day
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.plans import period
from slotwise.plans.sensor_series import registered
from slotwise.plans.slot_report import _bounds
from slotwise.session import fresh_dir
from slotwise.sources import tables

#: Base-2 logarithm of a sketch's registers; 15 gives a standard error of about 0.6 % in up to 32 KB.
SKETCH_SIZE = 15


class ActiveSensorDays:
    """Stored summaries under ``path``, one file for each day."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store(self, readings: DataFrame, registry: DataFrame, start, end) -> None:
        """Store the summaries of the days between the bounds that have counted readings.

        A day's readings must come together: its summary replaces an earlier one. Other days stay as they are.
        """
        counted = registered(keyed(time_range_filter(readings, *_bounds(start, end))), registry)
        days = counted.groupBy(utc_day("date").alias("day"), "channel_id").agg(F.hll_sketch_agg("sensor_id", SKETCH_SIZE).alias("sensors"))
        days.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(self.path)

    def ranges(self, first_day: str, last_day: str) -> DataFrame:
        """Active sensors per channel for every range of days from ``first_day`` to ``last_day``; 0 where there were none.

        A range's summary is that of the range one day shorter, merged with its last day's.
        """
        stored = self.spark.read.schema("channel_id string, sensors binary, day date").parquet(self.path)
        calendar = self.spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).alias("last_day"))
        days = stored.select("channel_id").distinct().join(F.broadcast(calendar)).join(
            stored.withColumnRenamed("day", "last_day"), ["channel_id", "last_day"], "left"
        )
        starts = days.select("*", F.explode(F.sequence(F.to_date(F.lit(first_day)), F.col("last_day"))).alias("first_day"))
        longer = Window.partitionBy("channel_id", "first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        merged = starts.withColumn("merged", F.hll_union_agg("sensors").over(longer))
        return merged.select("channel_id", "first_day", "last_day", F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("long").alias("sensors"))


def active_sensors_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sensors of every range of days in the standard period, from summaries stored for this call."""
    days = ActiveSensorDays(spark, fresh_dir(spark, "active-sensors"))
    days.store(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)
    return days.ranges("2026-03-01", "2026-03-31")


# DuckDB statement of the exact numbers, which the summaries estimate.
ACTIVE_SENSORS_SQL = """
WITH d AS (
  SELECT DISTINCT channel_id, sensor_id, CAST(timezone('UTC', date) AS DATE) AS day FROM readings r
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = r.sensor_id AND g.channel_id = r.channel_id)
), days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY) AS g(x))
SELECT c.channel_id, a.day AS first_day, b.day AS last_day, count(DISTINCT d.sensor_id) AS sensors
FROM (SELECT DISTINCT channel_id FROM d) c JOIN days a ON true JOIN days b ON a.day <= b.day
LEFT JOIN d ON d.channel_id = c.channel_id AND d.day BETWEEN a.day AND b.day
GROUP BY 1, 2, 3
"""
