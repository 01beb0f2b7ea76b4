"""What late readings changed in slot reports that were already published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import DAY_SECONDS, HOUR_SECONDS, MICROS, SLOT_SECONDS, bucket_micros
from slotwise.operators.aggregates import counted_readings, partial_stats
from slotwise.operators.joins import KEYS, registry_weights
from slotwise.plans import period
from slotwise.plans.slot_report import _bounds
from slotwise.sources import tables


def corrections(
    arrivals: DataFrame, registry: DataFrame, start, end, publish_after: int = HOUR_SECONDS, seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Slots and locations with readings received after their day's report came out.

    A UTC day's report is published ``publish_after`` seconds after the day
    ends, from what had been received before that moment. Each row has the
    number of late readings (null values included) and the count and mean as
    published and as they are now; the published mean is null if the location
    had no reading in the slot then. Readings are summed per sensor, slot and
    side of the publication before the join, so a busy sensor is no hot key.
    """
    rows = counted_readings(arrivals, *_bounds(start, end), seconds)
    published = bucket_micros(F.unix_micros("date"), DAY_SECONDS) + F.lit((DAY_SECONDS + publish_after) * MICROS)
    sides = rows.withColumn("late", F.unix_micros("received") >= published)
    parts = partial_stats(sides, [*KEYS, "slot", "late"]).join(registry_weights(registry), KEYS)

    def total(column: str, when=None):
        weighted = F.col(column) * F.col("m")
        return F.sum(weighted if when is None else F.when(when, weighted))

    def average(total_sum: str, count: str):
        return F.coalesce(F.when(F.col(count) > 0, F.col(total_sum) / F.col(count)), F.lit(0.0))

    early = ~F.col("late")
    merged = parts.groupBy("slot", "location").agg(
        F.coalesce(total("_rows", F.col("late")), F.lit(0)).alias("late_readings"),
        total("_rows", early).alias("_early_rows"),
        F.coalesce(total("_cnt", early), F.lit(0)).alias("published_cnt"),
        total("_sum", early).alias("_early_sum"),
        total("_cnt").alias("final_cnt"),
        total("_sum").alias("_all_sum"),
    )
    return merged.where("late_readings > 0").select(
        F.col("slot").alias("timeSlotStart"),
        "location",
        "late_readings",
        "published_cnt",
        F.when(F.col("_early_rows") > 0, average("_early_sum", "published_cnt")).alias("published_avg"),
        "final_cnt",
        average("_all_sum", "final_cnt").alias("final_avg"),
    )


def report_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of the standard period's daily reports, from the ``reading_arrivals`` log."""
    arrivals = tables.table(spark, data_dir, "reading_arrivals")
    return corrections(arrivals, tables.registry(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the corrections that late readings made.
REPORT_CORRECTIONS_SQL = """
WITH r AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', a.date)) AS slot, g.location, a.temperature AS v,
         timezone('UTC', received) >= date_trunc('day', timezone('UTC', a.date)) + INTERVAL 25 HOUR AS late
  FROM reading_arrivals a JOIN sensor_registry g ON a.sensor_id = g.sensor_id AND a.channel_id = g.channel_id
  WHERE a.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND a.date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT slot AS timeSlotStart, location, count(*) FILTER (late) AS late_readings,
       count(v) FILTER (NOT late) AS published_cnt,
       CASE WHEN count(*) FILTER (NOT late) > 0 THEN coalesce(avg(v) FILTER (NOT late), 0) END AS published_avg,
       count(v) AS final_cnt, coalesce(avg(v), 0) AS final_avg
FROM r GROUP BY 1, 2 HAVING count(*) FILTER (late) > 0
"""
