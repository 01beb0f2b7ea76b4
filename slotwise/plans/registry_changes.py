"""What a new sensor registry would change, before it goes live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.joins import KEYS
from slotwise.plans import period
from slotwise.plans.slot_report import _bounds
from slotwise.sources import csv_lines, tables

LISTING = [*KEYS, "location"]


def registry_changes(current: DataFrame, new: DataFrame, readings: DataFrame, start, end) -> DataFrame:
    """Listings that only one of two registries has, with the readings of their sensor and channel inside the bounds.

    A listing is a sensor, channel and location, compared as exact text; a null is
    a value of its own. Repeated rows are one listing. Both registries are counted
    in one aggregate, and readings shrink to one count per sensor and channel before they are joined.
    """
    sides = current.select(*LISTING, F.lit(1).alias("old")).unionByName(new.select(*LISTING, F.lit(0).alias("old")))
    found = sides.groupBy(*LISTING).agg(F.max("old").alias("in_old"), F.min("old").alias("not_in_new"))
    change = F.when(F.col("not_in_new") == 1, "removed").when(F.col("in_old") == 0, "added")
    changed = found.select(*LISTING, change.alias("change")).where("change IS NOT NULL")
    counts = keyed(time_range_filter(readings, *_bounds(start, end))).groupBy(*KEYS).agg(F.count("*").alias("readings"))
    return changed.join(counts, KEYS, "left").select(*LISTING, "change", F.coalesce("readings", F.lit(0)).alias("readings"))


def registry_change_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes from the current registry to the good lines of the new one's CSV files, in the standard period."""
    new = csv_lines.good_registry(tables.table(spark, data_dir, "registry_lines"))
    return registry_changes(tables.registry(spark, data_dir), new, tables.readings(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the changes between the tables `sensor_registry` and `new_registry`.
REGISTRY_CHANGES_SQL = """
WITH o AS (SELECT DISTINCT sensor_id, channel_id, location FROM sensor_registry), n AS (SELECT DISTINCT sensor_id, channel_id, location FROM new_registry),
d AS ((SELECT *, 'removed' AS change FROM (FROM o EXCEPT FROM n)) UNION ALL (SELECT *, 'added' AS change FROM (FROM n EXCEPT FROM o)))
SELECT d.*, (SELECT count(*) FROM readings r WHERE r.sensor_id = d.sensor_id AND r.channel_id = d.channel_id
             AND r.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND r.date < TIMESTAMPTZ '2026-04-01 00:00:00+00') AS readings
FROM d
"""
