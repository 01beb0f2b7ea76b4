"""The slot report kept as a table and updated by batches of new readings.

The table holds, per UTC day, slot and location, the mergeable partial
statistics of every reading applied so far, plus one placeholder row for each
slot without data. Applying a batch:

1. computes the batch's partial statistics per slot and location;
2. reads the table's rows of only the days the batch touches, merges them
   with the batch (min of minima, max of maxima, sums of sums and counts)
   and re-derives those days' placeholders;
3. checkpoints the result (cutting its lineage from the files about to be
   replaced) and writes it with dynamic partition overwrite, so only the
   changed days are replaced, each as a whole.

Because every statistic merges associatively, the table equals the slot
report over the readings applied so far after every batch, whatever the split
of the readings into batches or their order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import DAY_SECONDS, MICROS, SLOT_SECONDS, floor_to, utc_day
from slotwise.operators.aggregates import located_partials, mean
from slotwise.operators.spine import gap_fill, time_spine
from slotwise.plans.slot_report import _bounds

STATE = ["_min", "_max", "_sum", "_cnt", "_rows"]


def printed_report(rows: DataFrame) -> DataFrame:
    """Slot-report rows from partial statistics; a row without ``has_data`` is a slot's placeholder."""
    data = F.col("has_data")
    return rows.select(
        "timeSlotStart",
        F.coalesce(F.col("location"), F.lit("")).alias("location"),
        F.when(data, F.coalesce(F.nanvl(F.col("_min"), F.lit(0.0)), F.lit(0.0))).otherwise(0.0).alias("tempMin"),
        F.when(data, F.coalesce(F.col("_max"), F.lit(0.0))).otherwise(0.0).alias("tempMax"),
        F.when(data, F.coalesce(mean(), F.lit(0.0))).otherwise(0.0).alias("tempAvg"),
        F.when(data, F.col("_cnt")).otherwise(F.lit(0)).cast("long").alias("tempCnt"),
        data.alias("presence"),
        data.cast("int").alias("presenceCnt"),
    )


class SlotReportTable:
    """A slot-report table at ``path`` for fixed bounds and registry."""

    def __init__(self, spark: SparkSession, registry: DataFrame, start, end, path: str, seconds: int = SLOT_SECONDS):
        self.spark = spark
        self.registry = registry
        self.start_us, self.end_us = _bounds(start, end)
        self.path = path
        self.seconds = seconds

    def _spine(self) -> DataFrame:
        spine = time_spine(self.spark, self.start_us, self.end_us, self.seconds)
        return spine.withColumn("day", utc_day("timeSlotStart"))

    def _n_days(self) -> int:
        first = floor_to(self.start_us, DAY_SECONDS)
        return (floor_to(self.end_us, DAY_SECONDS) - first) // (DAY_SECONDS * MICROS) + 1

    def _empty_rows(self, spine: DataFrame) -> DataFrame:
        return spine.select(
            "day",
            "timeSlotStart",
            F.lit(None).cast("string").alias("location"),
            F.lit(None).cast("double").alias("_min"),
            F.lit(None).cast("double").alias("_max"),
            F.lit(None).cast("double").alias("_sum"),
            F.lit(None).cast("long").alias("_cnt"),
            F.lit(None).cast("long").alias("_rows"),
            F.lit(False).alias("has_data"),
            F.lit(None).cast("string").alias("batch"),
        )

    def _write(self, rows: DataFrame) -> None:
        (
            rows.repartition("day", F.hour("timeSlotStart"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path)
        )

    def create(self) -> None:
        """Start the table as the report over no readings: placeholders only."""
        self._write(self._empty_rows(self._spine()))

    def apply(self, batch: DataFrame, batch_id: str | None = None) -> list[date]:
        """Merge a batch of readings into the table; returns the days replaced.

        With a ``batch_id`` the call can be repeated: every day keeps the ids of
        the batches merged into it, written together with its rows, and a day
        that has the id already is left as it is.
        """
        parts = located_partials(batch, self.registry, self.start_us, self.end_us, self.seconds)
        parts = parts.select(F.col("slot").alias("timeSlotStart"), "location", *STATE).withColumn(
            "day", utc_day("timeSlotStart")
        )
        if batch_id is not None:
            done = self.spark.read.parquet(self.path).where(F.col("batch") == batch_id).select("day").distinct()
            parts = parts.join(done, "day", "left_anti")
        parts = parts.checkpoint()
        days = parts.select("day").distinct()
        if days.isEmpty():
            return []
        days = F.broadcast(days) if self._n_days() <= 100_000 else days
        stored = self.spark.read.parquet(self.path).join(days, "day", "left_semi")
        current = stored.where("has_data")
        merged = (
            current.select("day", "timeSlotStart", "location", *STATE)
            .unionByName(parts)
            .groupBy("day", "timeSlotStart", "location")
            .agg(
                F.min("_min").alias("_min"),
                F.max("_max").alias("_max"),
                F.sum("_sum").alias("_sum"),
                F.sum("_cnt").alias("_cnt"),
                F.sum("_rows").alias("_rows"),
            )
            .withColumn("has_data", F.lit(True))
            .withColumn("batch", F.lit(None).cast("string"))
        )
        spine = self._spine().join(days, "day", "left_semi").select("day", "timeSlotStart")
        filled = gap_fill(merged, spine, {"has_data": False})
        filled = filled.unionByName(stored.where("batch IS NOT NULL"))
        if batch_id is not None:
            merged_now = days.select("day", F.lit(batch_id).alias("batch"), F.lit(False).alias("has_data"))
            filled = filled.unionByName(merged_now, allowMissingColumns=True)
        filled = filled.checkpoint()
        self._write(filled)
        return sorted(r["day"] for r in days.collect())

    def report(self) -> DataFrame:
        """The current table as slot-report rows, ordered by slot, then location."""
        rows = self.spark.read.parquet(self.path).where("batch IS NULL")
        return printed_report(rows).orderBy("timeSlotStart", "location")
