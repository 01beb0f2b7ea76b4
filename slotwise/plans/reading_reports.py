"""Reports computed straight from readings: enriched rows, per-sensor and hourly stats."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import HOUR_SECONDS, SLOT_SECONDS
from slotwise.operators.aggregates import (
    counted_readings,
    located_partials,
    partial_stats,
    true_stats_columns,
)
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.joins import KEYS, dealt, enrich, join_weights, registry_weights, small_enough_to_broadcast
from slotwise.plans import period
from slotwise.sources import tables

# Channel whose values are presence (0 or 1).
PRESENCE_CHANNEL = "300"


def enriched(readings: DataFrame, registry: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Counted readings joined to their registry rows (one row per match)."""
    return enrich(keyed(time_range_filter(readings, start_us, end_us)), registry)


def per_sensor_slot_stats(
    readings: DataFrame, registry: DataFrame, start_us: int, end_us: int, seconds: int = SLOT_SECONDS
) -> DataFrame:
    """Statistics per registered sensor, channel and slot; each reading counts once.

    The registry only filters, through its distinct keys. With a large one,
    readings are aggregated first, so that a hot sensor's readings never
    meet in one task of the join.
    """
    rows, group = counted_readings(readings, start_us, end_us, seconds), [*KEYS, "slot"]
    keys = registry.where(F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull()).select(*KEYS).distinct()
    if small_enough_to_broadcast(registry):
        stats = partial_stats(rows, group).join(F.broadcast(keys), KEYS, "left_semi")
    else:
        # An inner join, since Spark would move a semi-join before the aggregate.
        stats = join_weights(partial_stats(dealt(rows, *group), group), keys, broadcast=False)
    return stats.select(
        *KEYS,
        F.col("slot").alias("timeSlotStart"),
        F.col("_rows").alias("rows"),
        F.col("_cnt").alias("tempCnt"),
        *true_stats_columns(),
    )


def direct_hourly_stats(readings: DataFrame, registry: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """True statistics per UTC hour and location, straight from readings."""
    parts = located_partials(readings, registry, start_us, end_us, HOUR_SECONDS)
    return parts.select(
        F.col("slot").alias("hour"),
        "location",
        F.col("_rows").alias("readings"),
        F.col("_cnt").alias("tempCnt"),
        *true_stats_columns(),
    )


def hourly_occupancy(readings: DataFrame, registry: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Share of presence readings showing occupancy, per UTC hour and location."""
    v = F.col("temperature")
    valid = v.isNotNull() & ~F.isnan(v)
    parts = located_partials(
        readings.where(F.col("channel_id") == PRESENCE_CHANNEL),
        registry.where(F.col("channel_id") == PRESENCE_CHANNEL),
        start_us,
        end_us,
        HOUR_SECONDS,
        counts={"presence_readings": valid, "occupied": valid & (v > 0)},
    )
    return parts.select(
        F.col("slot").alias("hour"),
        "location",
        "presence_readings",
        "occupied",
        F.when(F.col("presence_readings") > 0, F.col("occupied") / F.col("presence_readings")).alias("occupancy"),
    )


def _hourly_matches(readings: DataFrame, registry: DataFrame, start_us: int, end_us: int) -> tuple:
    """Counted readings tagged with their UTC hour (as ``slot``), and the registry weights."""
    rows = counted_readings(readings, start_us, end_us, HOUR_SECONDS)
    return rows, registry_weights(registry)


def approx_sensors_per_hour(
    readings: DataFrame, registry: DataFrame, start_us: int, end_us: int, rsd: float = 0.02
) -> DataFrame:
    """Approximate distinct reporting sensors per UTC hour and location (HyperLogLog sketches).

    Readings are first reduced to distinct (sensor, channel, hour), which
    removes a hot sensor's volume before the join; the sketches are then merged
    per hour and location. A sketch takes only as much room as its sensors
    need, since most locations have a few. ``rsd`` is the standard error of large counts.
    """
    rows, weights = _hourly_matches(readings, registry, start_us, end_us)
    small = small_enough_to_broadcast(registry)
    pairs = rows.select(*KEYS, F.col("slot").alias("hour"))
    joined = join_weights((pairs if small else dealt(pairs, *KEYS, "hour")).distinct(), weights, broadcast=small)
    # Sketches pass over empty texts, which are ids like any other here.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), "sensor_id"), min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd)))))
    return joined.groupBy("hour", "location").agg(F.hll_sketch_estimate(sketch).alias("sensors"))


def approx_quantiles_per_hour(
    readings: DataFrame, registry: DataFrame, start_us: int, end_us: int, accuracy: int = 1000
) -> DataFrame:
    """Approximate median and 95th percentile of counted values per UTC hour and location.

    NaN and null values are not values. Each reading counts once per
    matching registry row. With a registry small enough to broadcast, readings
    feed the mergeable quantile sketches where they are read, and only sketches
    are shuffled. With a larger one, readings are first reduced to counts per
    sensor, channel, hour and value (which collapses a hot sensor's repeated
    values) and joined to the registry weights. Either way
    rows are repeated by their count only inside the task that feeds a sketch.
    """
    rows, weights = _hourly_matches(readings, registry, start_us, end_us)
    v = F.col("temperature")
    values = rows.where(v.isNotNull() & ~F.isnan(v)).select(*KEYS, F.col("slot").alias("hour"), v.alias("v"))
    if small_enough_to_broadcast(registry):
        joined = join_weights(values.withColumn("c", F.lit(1)), weights, broadcast=True)
    else:
        counted = dealt(values, *KEYS, "hour", "v").groupBy(*KEYS, "hour", "v").agg(F.count(F.lit(1)).alias("c"))
        joined = join_weights(counted, weights, broadcast=False)
    expanded = joined.select(
        "hour", "location", "v", F.explode(F.sequence(F.lit(1).cast("long"), F.col("c") * F.col("m"))).alias("_i")
    )
    q = F.percentile_approx("v", [0.5, 0.95], accuracy)
    return expanded.groupBy("hour", "location").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "hour", "location", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted readings of the standard period with their registry location and channel type."""
    return enriched(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


def sensor_slot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per registered sensor, channel and 15-minute slot in the standard period."""
    return per_sensor_slot_stats(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def hourly_stats_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """True statistics per UTC hour and location, straight from the readings of the standard period."""
    return direct_hourly_stats(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of presence readings showing occupancy per UTC hour and location in the standard period."""
    return hourly_occupancy(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def approx_distinct_sensors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of reporting sensors per UTC hour and location in the standard period."""
    return approx_sensors_per_hour(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of counted values per UTC hour and location."""
    return approx_quantiles_per_hour(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


_IN_RANGE = """
  SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

# DuckDB statement of the enriched readings.
ENRICHED_READINGS_SQL = """
SELECT r.sensor_id, r.channel_id, timezone('UTC', r.date) AS date, r.temperature, g.channel_type, g.location
FROM readings r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
WHERE r.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND r.date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""

# DuckDB statement of per-sensor slot statistics.
SENSOR_SLOT_STATS_SQL = "WITH r AS (" + _IN_RANGE + """)
SELECT sensor_id, channel_id, time_bucket(INTERVAL 15 MINUTE, date) AS timeSlotStart,
       count(*) AS rows, count(temperature) AS tempCnt, min(temperature) AS tempMin,
       max(temperature) AS tempMax, avg(temperature) AS tempAvg
FROM r WHERE EXISTS (SELECT 1 FROM sensor_registry g
              WHERE g.sensor_id = r.sensor_id AND g.channel_id = r.channel_id)
GROUP BY 1, 2, 3
"""

# DuckDB statement of the direct hourly statistics.
HOURLY_STATS_DIRECT_SQL = "WITH r AS (" + _IN_RANGE + """)
SELECT time_bucket(INTERVAL 1 HOUR, r.date) AS hour, g.location, count(*) AS readings,
       count(temperature) AS tempCnt, min(temperature) AS tempMin, max(temperature) AS tempMax,
       avg(temperature) AS tempAvg
FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
GROUP BY 1, 2
"""

# DuckDB statement of the hourly occupancy.
OCCUPANCY_HOURLY_SQL = "WITH r AS (" + _IN_RANGE + """)
SELECT time_bucket(INTERVAL 1 HOUR, r.date) AS hour, g.location,
       count(*) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature)) AS presence_readings,
       count(*) FILTER (WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature > 0) AS occupied,
       CASE WHEN presence_readings > 0 THEN occupied / presence_readings END AS occupancy
FROM r JOIN sensor_registry g ON r.sensor_id = g.sensor_id AND r.channel_id = g.channel_id
WHERE r.channel_id = '300'
GROUP BY 1, 2
"""


def readings_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings strictly inside the standard period (both bounds exclusive, null dates out)."""
    return time_range_filter(tables.readings(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the readings strictly inside the standard period.
READINGS_IN_RANGE_SQL = """
SELECT sensor_id, channel_id, timezone('UTC', date) AS date, temperature FROM readings
WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""
