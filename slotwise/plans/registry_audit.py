"""Registry validation: missing channels, location spellings, conflicting listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.text import location_form
from slotwise.sources import tables

# The three channels every sensor is expected to have: temperature, battery, presence.
STANDARD_CHANNELS = ["100", "200", "300"]


def find_missing_channels(registry: DataFrame) -> DataFrame:
    """One row per registered sensor and standard channel it has no registry row for.

    Per sensor only the (at most three) standard channels it has are
    collected, so a sensor listed very many times still yields a tiny set.
    """
    std = F.array(*[F.lit(c) for c in STANDARD_CHANNELS])
    have = (
        registry.where(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.collect_set(F.when(F.col("channel_id").isin(STANDARD_CHANNELS), F.col("channel_id"))).alias("have"))
    )
    return have.select("sensor_id", F.explode(F.array_except(std, F.col("have"))).alias("channel_id"))


def find_location_variants(registry: DataFrame) -> DataFrame:
    """Locations whose text differs only in case, outer white space or Unicode form."""
    located = registry.where(F.col("location").isNotNull()).select("location", "sensor_id")
    forms = located.select("location").distinct().withColumn("form", location_form(F.col("location")))
    return (
        located.join(forms, "location")
        .groupBy("form")
        .agg(F.countDistinct("location").alias("variants"), F.countDistinct("sensor_id").alias("sensors"))
        .where(F.col("variants") >= 2)
    )


def _null_safe(col: str):
    return F.struct(F.col(col).isNull().alias("n"), F.coalesce(F.col(col), F.lit("")).alias("v"))


def find_registry_conflicts(registry: DataFrame) -> DataFrame:
    """Sensor-channel pairs listed more than once, and whether the listings disagree."""
    return (
        registry.groupBy("sensor_id", "channel_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(_null_safe("location")).alias("locations"),
            F.countDistinct(F.struct(_null_safe("location"), _null_safe("channel_type"))).alias("_listings"),
        )
        .where(F.col("rows") >= 2)
        .select("sensor_id", "channel_id", "rows", "locations", (F.col("_listings") > 1).alias("conflicting"))
    )


def missing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors and the standard channels they have no registry row for."""
    return find_missing_channels(tables.registry(spark, data_dir))


def location_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry locations that differ only in case, outer white space or Unicode form."""
    return find_location_variants(tables.registry(spark, data_dir))


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-channel pairs listed more than once in the registry, and whether their listings disagree."""
    return find_registry_conflicts(tables.registry(spark, data_dir))


# DuckDB statement of the missing standard channels.
MISSING_CHANNELS_SQL = """
WITH s AS (SELECT DISTINCT sensor_id FROM sensor_registry WHERE sensor_id IS NOT NULL),
c AS (SELECT unnest(['100', '200', '300']) AS channel_id)
SELECT s.sensor_id, c.channel_id FROM s, c
WHERE NOT EXISTS (SELECT 1 FROM sensor_registry g WHERE g.sensor_id = s.sensor_id AND g.channel_id = c.channel_id)
"""

# DuckDB statement of the registry conflicts.
REGISTRY_CONFLICTS_SQL = """
SELECT sensor_id, channel_id, count(*) AS rows,
       count(DISTINCT location) + max(CASE WHEN location IS NULL THEN 1 ELSE 0 END) AS locations,
       count(DISTINCT (coalesce(location, chr(0) || 'null'), coalesce(channel_type, chr(0) || 'null'))) > 1
         AS conflicting
FROM sensor_registry GROUP BY sensor_id, channel_id HAVING count(*) >= 2
"""
