"""Feed health: where readings go, daily volume per sensor, silent sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeutil import HOUR_SECONDS, MICROS, bucket_start, floor_to, instant, utc_day
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.joins import KEYS, small_enough_to_broadcast
from slotwise.plans import period
from slotwise.sources import tables

# Reasons a reading is or is not counted by the slot report, in the order
# they are tested.
DROP_REASONS = ["null_date", "out_of_range", "null_key", "unregistered", "null_value", "counted"]


def _registered_keys(registry: DataFrame) -> DataFrame:
    keys = registry.where(F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull()).select(*KEYS).distinct()
    return F.broadcast(keys) if small_enough_to_broadcast(registry) else keys


def account_readings(readings: DataFrame, registry: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Count readings by the first reason the slot report drops them (or 'counted').

    Readings are first reduced to counts per sensor, channel and pre-join
    state (a map-side partial aggregate, so a hot sensor costs one row per
    task), and only those counts are joined to the registry keys.
    """
    date = F.col("date")
    stage = (
        F.when(date.isNull(), F.lit("null_date"))
        .when((date <= instant(start_us)) | (date >= instant(end_us)), F.lit("out_of_range"))
        .when(F.col("sensor_id").isNull() | F.col("channel_id").isNull(), F.lit("null_key"))
        .otherwise(F.lit("keyed"))
    )
    pre = readings.groupBy(
        "sensor_id", "channel_id", stage.alias("stage"), F.col("temperature").isNull().alias("null_value")
    ).agg(F.count(F.lit(1)).alias("n"))
    keys = _registered_keys(registry).withColumn("_registered", F.lit(True))
    joined = pre.join(keys, KEYS, "left")
    reason = (
        F.when(F.col("stage") != "keyed", F.col("stage"))
        .when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("null_value"), F.lit("null_value"))
        .otherwise(F.lit("counted"))
    )
    per_reason = joined.groupBy(reason.alias("reason")).agg(
        F.sum("n").alias("readings"), F.countDistinct("sensor_id").alias("sensors")
    )
    spark = readings.sparkSession
    labels = spark.createDataFrame([(r, i) for i, r in enumerate(DROP_REASONS)], "reason string, _order int")
    return (
        labels.join(per_reason, "reason", "left")
        .orderBy("_order")
        .select(
            "reason",
            F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
            F.coalesce(F.col("sensors"), F.lit(0)).cast("long").alias("sensors"),
        )
    )


def daily_volume(readings: DataFrame) -> DataFrame:
    """Rows, null values and repeated rows per sensor and UTC day, all readings.

    Repeats are counted by first grouping identical rows (null equals null,
    NaN equals NaN), so no group of one sensor's rows is ever held at once.
    """
    copies = readings.groupBy("sensor_id", "channel_id", "date", "temperature").agg(F.count(F.lit(1)).alias("c"))
    return copies.groupBy("sensor_id", utc_day("date").alias("day")).agg(
        F.sum("c").alias("readings"),
        F.sum(F.when(F.col("temperature").isNull(), F.col("c")).otherwise(F.lit(0))).alias("null_values"),
        F.sum(F.col("c") - 1).alias("repeats"),
    )


def silence(readings: DataFrame, registry: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Silent hours and longest silent stretch per registered sensor.

    The range's hours are indexed 0..n-1 from the hour holding ``start``. A
    sensor's heard hours are distinct (at most n per sensor), so the window
    over one sensor's heard hours is bounded by the range, not the data.
    """
    first_hour = floor_to(start_us, HOUR_SECONDS)
    n_hours = (end_us - first_hour + HOUR_SECONDS * MICROS - 1) // (HOUR_SECONDS * MICROS)
    heard = (
        keyed(time_range_filter(readings, start_us, end_us))
        .select(*KEYS, bucket_start("date", HOUR_SECONDS).alias("hour"))
        .distinct()
        .join(_registered_keys(registry), KEYS, "left_semi")
        .select("sensor_id", "hour")
        .distinct()
        .withColumn(
            "i", ((F.unix_micros("hour") - F.lit(first_hour)) / F.lit(HOUR_SECONDS * MICROS)).cast("int")
        )
    )
    w = Window.partitionBy("sensor_id").orderBy("i")
    gaps = heard.withColumn("gap", F.col("i") - F.coalesce(F.lag("i").over(w), F.lit(-1)) - 1)
    per_sensor = gaps.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("heard"),
        F.max("gap").alias("max_gap"),
        F.max("i").alias("last_i"),
        F.min("hour").alias("first_heard"),
        F.max("hour").alias("last_heard"),
    )
    sensors = registry.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    joined = sensors.join(per_sensor, "sensor_id", "left")
    tail = F.lit(n_hours - 1) - F.col("last_i")
    return joined.select(
        "sensor_id",
        (F.lit(n_hours) - F.coalesce(F.col("heard"), F.lit(0))).cast("int").alias("silent_hours"),
        F.when(F.col("heard").isNull(), F.lit(n_hours))
        .otherwise(F.greatest(F.col("max_gap"), tail))
        .cast("int")
        .alias("longest_silence"),
        "first_heard",
        "last_heard",
    )


def dropped_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of the table accounted for by the first reason the slot report drops it, for the standard period."""
    return account_readings(
        tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US
    )


def sensor_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, null values and repeated rows per sensor and UTC day, over all readings."""
    return daily_volume(tables.readings(spark, data_dir))


def sensor_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silent hours and longest silent stretch per registered sensor in the standard period."""
    return silence(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the reading accounting for the standard period.
DROPPED_READINGS_SQL = """
WITH keys AS (SELECT DISTINCT sensor_id, channel_id FROM sensor_registry
              WHERE sensor_id IS NOT NULL AND channel_id IS NOT NULL),
tagged AS (
  SELECT r.sensor_id,
         CASE WHEN r.date IS NULL THEN 'null_date'
              WHEN r.date <= TIMESTAMPTZ '2026-03-01 00:00:00+00' OR r.date >= TIMESTAMPTZ '2026-04-01 00:00:00+00'
                THEN 'out_of_range'
              WHEN r.sensor_id IS NULL OR r.channel_id IS NULL THEN 'null_key'
              WHEN k.sensor_id IS NULL THEN 'unregistered'
              WHEN r.temperature IS NULL THEN 'null_value'
              ELSE 'counted' END AS reason
  FROM readings r LEFT JOIN keys k ON r.sensor_id = k.sensor_id AND r.channel_id = k.channel_id
), labels AS (
  SELECT * FROM (VALUES ('null_date', 0), ('out_of_range', 1), ('null_key', 2), ('unregistered', 3),
                        ('null_value', 4), ('counted', 5)) AS t(reason, o)
)
SELECT l.reason, count(t.reason) AS readings, count(DISTINCT t.sensor_id) AS sensors
FROM labels l LEFT JOIN tagged t USING (reason) GROUP BY l.reason, l.o ORDER BY l.o
"""

# DuckDB statement of the daily volume per sensor.
SENSOR_DAILY_VOLUME_SQL = """
WITH c AS (
  SELECT sensor_id, channel_id, date, temperature, count(*) AS c FROM readings GROUP BY ALL
)
SELECT sensor_id, CAST(timezone('UTC', date) AS DATE) AS day, sum(c) AS readings,
       sum(CASE WHEN temperature IS NULL THEN c ELSE 0 END) AS null_values, sum(c - 1) AS repeats
FROM c GROUP BY 1, 2
"""

# DuckDB statement of sensor silence for the standard period (744 hours).
SENSOR_SILENCE_SQL = """
WITH keys AS (SELECT DISTINCT sensor_id, channel_id FROM sensor_registry),
heard AS (
  SELECT DISTINCT r.sensor_id, date_trunc('hour', timezone('UTC', r.date)) AS hour
  FROM readings r JOIN keys k ON r.sensor_id = k.sensor_id AND r.channel_id = k.channel_id
  WHERE r.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND r.date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
), idx AS (
  SELECT sensor_id, hour, CAST(epoch(hour - TIMESTAMP '2026-03-01') / 3600 AS INTEGER) AS i FROM heard
), gaps AS (
  SELECT sensor_id, hour, i, i - coalesce(lag(i) OVER (PARTITION BY sensor_id ORDER BY i), -1) - 1 AS gap FROM idx
), per AS (
  SELECT sensor_id, count(*) AS heard, max(gap) AS max_gap, max(i) AS last_i,
         min(hour) AS first_heard, max(hour) AS last_heard FROM gaps GROUP BY 1
), sensors AS (SELECT DISTINCT sensor_id FROM sensor_registry WHERE sensor_id IS NOT NULL)
SELECT s.sensor_id, CAST(744 - coalesce(heard, 0) AS INTEGER) AS silent_hours,
       CAST(CASE WHEN heard IS NULL THEN 744 ELSE greatest(max_gap, 743 - last_i) END AS INTEGER) AS longest_silence,
       first_heard, last_heard
FROM sensors s LEFT JOIN per USING (sensor_id)
"""


# A reading is late when its time is more than this far behind the latest
# time received before it.
LATE_AFTER_SECONDS = 600
# Rows of one file whose order is settled in one group.
BLOCK_ROWS = 100_000


def late_arrivals(readings: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Readings whose time is more than ``late_after_seconds`` behind any reading received before.

    Arrival order is the table's own order: files by path, rows by their
    position in the file. Rows are taken in fixed blocks of positions, so the
    result does not depend on how Spark splits the files. The latest earlier
    time is the maximum over earlier files (a running maximum over one row per
    file), over earlier blocks of the same file (one over the file's blocks) and
    over the earlier rows of the same block.
    """
    tagged = readings.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    ).withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    blocks = tagged.groupBy("_file", "_block").agg(F.max("date").alias("_max")).checkpoint()
    files = blocks.groupBy("_file").agg(F.max("_max").alias("_max")).select(
        "_file", F.max("_max").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)).alias("_files_max")
    )
    in_file = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.withColumn("_blocks_max", F.max("_max").over(in_file)).join(files, "_file").select(
        "_file", "_block", F.greatest("_blocks_max", "_files_max").alias("_earlier_max")
    )
    within = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    joined = tagged.withColumn("_local_before", F.max("date").over(within)).join(earlier, ["_file", "_block"])
    latest = F.greatest(F.col("_local_before"), F.col("_earlier_max"))
    behind = (F.unix_micros(latest) - F.unix_micros("date")) / F.lit(MICROS)
    return (
        joined.withColumn("latest_before", latest)
        .withColumn("behind_seconds", behind)
        .where(F.col("behind_seconds") > late_after_seconds)
        .select(
            F.col("_file").alias("file_name"),
            F.col("_row").alias("row_index"),
            "sensor_id",
            "channel_id",
            "date",
            "temperature",
            "latest_before",
            "behind_seconds",
        )
    )


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than 10 minutes behind the latest time received before them."""
    return late_arrivals(tables.readings(spark, data_dir))


# Fault values sensors send instead of a measurement: the power-on reset
# reading of a temperature probe (85 on the temperature channel), the
# "disconnected" code (-127 on any channel), and an uninitialized float
# register (magnitude at or above 3.4e38).
POWER_ON_RESET = 85.0
DISCONNECTED = -127.0
FLOAT_REGISTER_LIMIT = 3.4e38
TEMPERATURE_CHANNEL = "100"


def error_codes(readings: DataFrame) -> DataFrame:
    """Per sensor, channel and UTC day with a fault value: readings and faults by kind.

    All readings count, registered or not, so a faulty unknown device shows
    too. One aggregate with map-side combine; nothing else is shuffled.
    """
    v = F.col("temperature")
    reset = (F.col("channel_id") == TEMPERATURE_CHANNEL) & (v == POWER_ON_RESET)
    disconnected = v == DISCONNECTED
    overflow = ~F.isnan(v) & (F.abs(v) >= FLOAT_REGISTER_LIMIT)

    def count(pred):
        return F.sum(F.when(pred, 1).otherwise(0)).cast("long")

    per_day = readings.groupBy("sensor_id", "channel_id", utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        count(reset).alias("power_on_resets"),
        count(disconnected).alias("disconnects"),
        count(overflow).alias("overflows"),
    )
    faults = F.col("power_on_resets") + F.col("disconnects") + F.col("overflows")
    return per_day.withColumn("faults", faults).where(F.col("faults") > 0).select(
        "sensor_id", "channel_id", "day", "readings", "faults", "power_on_resets", "disconnects", "overflows"
    )


def sensor_error_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor fault values per sensor, channel and UTC day, over all readings."""
    return error_codes(tables.readings(spark, data_dir))


# DuckDB statement of the fault-value report.
SENSOR_ERROR_CODES_SQL = """
WITH d AS (
  SELECT sensor_id, channel_id, CAST(timezone('UTC', date) AS DATE) AS day, count(*) AS readings,
         count(*) FILTER (WHERE channel_id = '100' AND temperature = 85) AS power_on_resets,
         count(*) FILTER (WHERE temperature = -127) AS disconnects,
         count(*) FILTER (WHERE NOT isnan(temperature) AND abs(temperature) >= 3.4e38) AS overflows
  FROM readings GROUP BY 1, 2, 3
)
SELECT sensor_id, channel_id, day, readings, power_on_resets + disconnects + overflows AS faults,
       power_on_resets, disconnects, overflows
FROM d WHERE power_on_resets + disconnects + overflows > 0
"""


# Battery channel, the valid range of its values (percent), and the level
# below which a sensor's battery counts as low.
BATTERY_CHANNEL = "200"
BATTERY_MIN, BATTERY_MAX = 0.0, 100.0
LOW_BATTERY = 20.0


def battery_health(
    readings: DataFrame, registry: DataFrame, start_us: int, end_us: int, low: float = LOW_BATTERY
) -> DataFrame:
    """Battery levels per registered sensor and UTC day.

    Counted battery readings (inside the bounds, sensor and channel 200
    registered; each reading once) are reduced per sensor and day, before the
    registry check, so a busy sensor is combined map-side: readings,
    invalid values (null, NaN or outside 0..100, such as fault codes),
    minimum and latest valid level, and whether the minimum fell below
    ``low``. The latest level is the value with the greatest time (ties by
    value), taken as the maximum of a (time, value) struct, so it merges
    map-side like the other aggregates.
    """
    v = F.col("temperature")
    valid = v.isNotNull() & ~F.isnan(v) & (v >= BATTERY_MIN) & (v <= BATTERY_MAX)
    rows = keyed(time_range_filter(readings.where(F.col("channel_id") == BATTERY_CHANNEL), start_us, end_us))
    # Reduce per sensor and day first (map-side), then keep registered sensors.
    per_day = rows.groupBy(*KEYS, utc_day("date").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum(F.when(valid, 0).otherwise(1)).cast("long").alias("invalid_values"),
        F.min(F.when(valid, v)).alias("min_level"),
        F.max(F.when(valid, F.struct(F.col("date").alias("d"), v.alias("v")))).alias("_last"),
    )
    per_day = per_day.join(_registered_keys(registry.where(F.col("channel_id") == BATTERY_CHANNEL)), KEYS, "left_semi")
    return per_day.select(
        "sensor_id",
        "day",
        "readings",
        "invalid_values",
        "min_level",
        F.col("_last.v").alias("last_level"),
        F.coalesce(F.col("min_level") < F.lit(low), F.lit(False)).alias("low"),
    )


def battery_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Battery levels per registered sensor and UTC day in the standard period."""
    return battery_health(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US)


# DuckDB statement of the daily battery health.
BATTERY_HEALTH_DAILY_SQL = """
WITH keys AS (SELECT DISTINCT sensor_id, channel_id FROM sensor_registry WHERE channel_id = '200'),
r AS (
  SELECT r.sensor_id, timezone('UTC', r.date) AS date, r.temperature AS v,
         r.temperature IS NOT NULL AND NOT isnan(r.temperature) AND r.temperature BETWEEN 0 AND 100 AS valid
  FROM readings r JOIN keys k ON r.sensor_id = k.sensor_id AND r.channel_id = k.channel_id
  WHERE r.date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND r.date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT sensor_id, CAST(date AS DATE) AS day, count(*) AS readings,
       CAST(sum(CASE WHEN valid THEN 0 ELSE 1 END) AS BIGINT) AS invalid_values,
       min(v) FILTER (WHERE valid) AS min_level,
       (max({'d': date, 'v': v}) FILTER (WHERE valid)).v AS last_level,
       coalesce(min(v) FILTER (WHERE valid) < 20, false) AS low
FROM r GROUP BY 1, 2
"""


def stale(readings: DataFrame, registry: DataFrame, start_us: int, end_us: int, age_seconds: int) -> DataFrame:
    """Registered sensors whose last counted reading is more than ``age_seconds`` before the end of the range.

    Sensors never heard in the range are listed with nulls. Repeated rows change
    nothing. Readings are reduced to one time per sensor and channel before
    they meet the registry.
    """
    last = keyed(time_range_filter(readings, start_us, end_us)).groupBy(*KEYS).agg(F.max("date").alias("_last"))
    heard = last.join(_registered_keys(registry), KEYS, "left_semi").groupBy("sensor_id").agg(F.max("_last").alias("last_reading"))
    silent = (F.lit(end_us) - F.unix_micros("last_reading")) / F.lit(MICROS)
    return (
        registry.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct().join(heard, "sensor_id", "left")
        .withColumn("silent_seconds", silent)
        .where(F.col("last_reading").isNull() | (F.col("silent_seconds") > age_seconds))
    )


STALE_SENSORS_SQL = """
WITH heard AS (
  SELECT r.sensor_id, max(r.date) AS last_reading FROM readings r
  WHERE r.date > TIMESTAMP '2026-03-01' AND r.date < TIMESTAMP '2026-04-01'
    AND EXISTS (SELECT 1 FROM sensor_registry s WHERE s.sensor_id = r.sensor_id AND s.channel_id = r.channel_id)
  GROUP BY 1)
SELECT s.sensor_id, h.last_reading, epoch_us(TIMESTAMP '2026-04-01' - h.last_reading) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT sensor_id FROM sensor_registry WHERE sensor_id IS NOT NULL) s LEFT JOIN heard h USING (sensor_id)
WHERE h.last_reading IS NULL OR h.last_reading < TIMESTAMP '2026-04-01' - INTERVAL 6 HOUR
"""


def stale_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered sensors silent for more than six hours at the end of the period."""
    return stale(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US, 6 * HOUR_SECONDS)
