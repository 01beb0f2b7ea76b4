"""Stored slot and hourly reports, brought up to date by deliveries of readings files.

A delivery adds the readings of files not loaded before and writes the hours
they touch, whole, as a new version of the slot and the hourly report. The list
of loaded files is written last and makes the version valid. Readers take each
hour from its newest valid version, so they never see half a delivery, and a
delivery that was stopped is simply run again.

A small table lists the hours that every version wrote. Each ``WHOLE_EVERY``-th
version holds all hours, and nothing reads the versions before the last such
one, so the cost of a delivery doesn't grow with the number of earlier ones.
Versions before it can be deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import HOUR_SECONDS, SLOT_SECONDS, bucket_start, wallclock_text
from slotwise.operators.aggregates import located_partials
from slotwise.operators.rollup import merge_slots
from slotwise.operators.spine import gap_fill, time_spine
from slotwise.plans.incremental import STATE, printed_report
from slotwise.plans.slot_report import _bounds


#: Versions from one that holds all hours to the next.
WHOLE_EVERY = 30


class DeliveredReports:
    """Slot and hourly reports under ``path`` for fixed bounds and registry."""

    def __init__(self, spark: SparkSession, registry: DataFrame, start, end, path: str, whole_every: int = WHOLE_EVERY):
        self.spark = spark
        self.registry = registry
        self.start_us, self.end_us = _bounds(start, end)
        self.path = path.rstrip("/")
        self.whole_every = whole_every

    def loaded_files(self) -> DataFrame:
        """``file_name, version`` of every file loaded so far."""
        schema = "file_name string, version int"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/files")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _version(self) -> int:
        return self.loaded_files().agg(F.max("version")).first()[0] or 0

    def _newest(self, report: str, hour: str, printed: bool = False) -> DataFrame:
        """Rows of a report, each hour from its newest valid version."""
        last = self._version()
        written = self.spark.read.parquet(f"{self.path}/written")
        first = written.where(F.col("whole") & (F.col("version") <= last)).agg(F.max("version")).first()[0]
        current = F.col("version").between(first, last)
        name = wallclock_text(F.unix_micros("hour"), seconds=False) if printed else F.col("hour")
        # One row per hour of the report's bounds, so it is small enough to broadcast.
        newest = written.where(current).groupBy(name.alias(hour)).agg(F.max("version").alias("version"))
        rows = self.spark.read.parquet(f"{self.path}/{report}").where(current)
        return rows.join(F.broadcast(newest), [hour, "version"]).drop("version")

    def deliver(self, readings: DataFrame) -> bool:
        """Load the files of ``readings`` (with a ``file_name``) that are new; False if there are none."""
        version = self._version() + 1
        fresh = readings.join(self.loaded_files().select("file_name").distinct(), "file_name", "left_anti")
        files = fresh.select("file_name").distinct().checkpoint()
        if files.isEmpty():
            return False

        def with_hour(rows: DataFrame) -> DataFrame:
            return rows.withColumn("hour", bucket_start("timeSlotStart", HOUR_SECONDS))

        parts = located_partials(fresh, self.registry, self.start_us, self.end_us, SLOT_SECONDS)
        parts = with_hour(parts.select(F.col("slot").alias("timeSlotStart"), "location", *STATE)).checkpoint()
        spine = with_hour(time_spine(self.spark, self.start_us, self.end_us, SLOT_SECONDS))
        whole = (version - 1) % self.whole_every == 0
        hours = (spine if whole else parts).select("hour").distinct()
        if version > 1:
            touched = F.broadcast(hours)
            spine = spine.join(touched, "hour", "left_semi")
            stored = self._newest("slots", "hour").where("has_data").join(touched, "hour", "left_semi")
            parts = parts.unionByName(stored.drop("has_data"))
        merged = parts.groupBy("hour", "timeSlotStart", "location").agg(
            F.min("_min").alias("_min"), F.max("_max").alias("_max"), *[F.sum(c).alias(c) for c in ("_sum", "_cnt", "_rows")]
        )
        slots = gap_fill(merged.withColumn("has_data", F.lit(True)), spine.select("hour", "timeSlotStart"), {"has_data": False})
        target = f"{self.path}/slots/version={version}"
        slots.write.mode("overwrite").parquet(target)
        hourly = merge_slots(printed_report(self.spark.read.schema(slots.schema).parquet(target)), HOUR_SECONDS)
        hourly.write.mode("overwrite").parquet(f"{self.path}/hours/version={version}")
        hours.withColumn("whole", F.lit(whole)).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/written/version={version}")
        files.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{self.path}/files")
        return True

    def slot_report(self) -> DataFrame:
        """The stored slot report, ordered by slot, then location."""
        return printed_report(self._newest("slots", "hour")).orderBy("timeSlotStart", "location")

    def hourly_report(self) -> DataFrame:
        """The stored hourly report, ordered by hour, then location."""
        rows = self._newest("hours", "timeSlotStart", printed=True)
        return rows.orderBy("timeSlotStart", "location")
