"""History that is kept fine for a week and coarse before: 15-minute statistics thinned to hourly ones, night by night."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import DAY_SECONDS, HOUR_SECONDS, MICROS, SLOT_SECONDS, bucket_start, parse_instant
from slotwise.operators.aggregates import located_partials, merge_partials, true_stats_columns
from slotwise.plans import period
from slotwise.session import fresh_dir
from slotwise.sources import tables

#: Days after whose end their statistics are thinned.
FINE_DAYS = 7

STATE = "start timestamp, location string, _min double, _max double, _sum double, _cnt long, _rows long"
FINE, COARSE = "quarter_hours", "hours"


class DownsampledHistory:
    """Stored statistics under ``path``, in one folder per day and width.

    A day is thinned by writing its hours and then emptying its finer folder.
    Until that is done the finer rows count, so a night that was stopped can be
    run again, and so can any earlier night.
    """

    def __init__(self, spark: SparkSession, registry: DataFrame, path: str, fine_days: int = FINE_DAYS):
        self.spark = spark
        self.registry = registry
        self.path = path.rstrip("/")
        self.fine_days = fine_days

    def _stored(self, width: str) -> DataFrame:
        schema = f"{STATE}, day date"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/{width}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame, width: str, day: date) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{width}/day={day.isoformat()}")

    def _days(self, width: str) -> set[date]:
        return {row["day"] for row in self._stored(width).select("day").distinct().collect()}

    def run_night(self, readings: DataFrame, midnight: date, first_us: int | None = None) -> None:
        """Store the day that ended at ``midnight`` (UTC), and thin the days that ended ``fine_days`` or more before.

        ``first_us`` leaves out readings up to that time. Only the ended day's readings are scanned.
        """
        ended, thinned = midnight - timedelta(days=1), self._days(COARSE)
        if ended not in thinned:
            start_us = parse_instant(ended.isoformat())
            # The lower bound is exclusive, and a reading at midnight belongs to the day that begins.
            after = max(start_us - 1, first_us if first_us is not None else start_us - 1)
            parts = located_partials(readings, self.registry, after, start_us + DAY_SECONDS * MICROS, SLOT_SECONDS)
            self._write(parts.withColumnRenamed("slot", "start"), FINE, ended)
        for day in sorted(d for d in self._days(FINE) if d <= midnight - timedelta(days=self.fine_days + 1)):
            fine = self._stored(FINE).where(F.col("day") == F.lit(day)).drop("day")
            self._write(merge_partials(fine, [bucket_start("start", HOUR_SECONDS).alias("start"), "location"]), COARSE, day)
            self._write(self.spark.createDataFrame([], STATE), FINE, day)

    def statistics(self) -> DataFrame:
        """All stored rows: ``minutes`` (15 or 60), ``start``, ``location`` and their statistics."""
        fine = self._stored(FINE)
        coarse = self._stored(COARSE).join(F.broadcast(fine.select("day").distinct()), "day", "left_anti")
        rows = fine.withColumn("minutes", F.lit(15)).unionByName(coarse.withColumn("minutes", F.lit(60)))
        return rows.select("minutes", "start", "location", F.col("_rows").alias("readings"), F.col("_cnt").alias("tempCnt"), *true_stats_columns())


def history_downsampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history after the nights of the standard period, stored for this call."""
    history = DownsampledHistory(spark, tables.registry(spark, data_dir), fresh_dir(spark, "history"))
    readings, first = tables.readings(spark, data_dir), date.fromisoformat(period.START[:10])
    for night in range(1, (date.fromisoformat(period.END[:10]) - first).days + 1):
        history.run_night(readings, first + timedelta(days=night), period.START_US)
    return history.statistics()


# DuckDB statement of the same history, straight from the readings.
HISTORY_DOWNSAMPLING_SQL = """
WITH r AS (
  SELECT timezone('UTC', date) AS date, location, temperature
  FROM readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
  WHERE r.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND r.date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT CASE WHEN date >= TIMESTAMP '2026-03-25' THEN 15 ELSE 60 END AS minutes,
       CASE WHEN date >= TIMESTAMP '2026-03-25' THEN time_bucket(INTERVAL 15 MINUTE, date) ELSE date_trunc('hour', date) END AS start,
       location, count(*) AS readings, count(temperature) AS tempCnt, min(temperature) AS tempMin, max(temperature) AS tempMax,
       avg(temperature) AS tempAvg
FROM r GROUP BY 1, 2, 3
"""
