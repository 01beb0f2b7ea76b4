"""For each temperature sensor, the sensors whose readings run most alike.

A sensor's course is its median on each day. Two courses are never nearer than
their means are, so courses are sorted by mean and cut into cells. A sensor first
meets its own cell, which bounds how far its nearest neighbours can be. It then
meets only the cells whose means lie within that distance. The result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeutil import DAY_SECONDS, MICROS, bucket_micros
from slotwise.operators.filters import time_range_filter
from slotwise.plans import period
from slotwise.plans.slot_report import _bounds
from slotwise.session import fresh_dir
from slotwise.sources import tables

TEMPERATURE = "100"
NEIGHBOURS = 5
#: Sensors of a cell, about; two cells are compared in one task.
CELL_SENSORS = 4096
#: Sensors compared with a cell at once.
ROWS_AT_ONCE = 32


def daily_courses(readings: DataFrame, start, end) -> DataFrame:
    """``sensor_id, course, mean``: each sensor's median per UTC day, for sensors with readings on every day."""
    start_us, end_us = _bounds(start, end)
    value, day_us = F.col("temperature"), DAY_SECONDS * MICROS
    rows = time_range_filter(readings, start_us, end_us).where(
        (F.col("channel_id") == TEMPERATURE) & F.col("sensor_id").isNotNull() & (F.abs(value) < float("inf"))
    )
    day = (bucket_micros(F.unix_micros("date"), DAY_SECONDS) / day_us).cast("int")
    medians = rows.groupBy("sensor_id", day.alias("day")).agg(F.median("temperature").alias("value"))
    courses = medians.groupBy("sensor_id").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("days"))
    days = (end_us - 1) // day_us - start_us // day_us + 1
    whole = courses.where(F.size("days") == days).select("sensor_id", F.col("days.value").alias("course"))
    return whole.withColumn("mean", F.aggregate("course", F.lit(0.0), lambda total, v: total + v) / days)


def _matrix(courses: pa.Table) -> np.ndarray:
    flat = courses["course"].combine_chunks().flatten().to_numpy()
    return flat.reshape(len(courses), -1)


def nearest(asking: pa.Table, others: pa.Table, count: int = NEIGHBOURS) -> pa.Table:
    """The ``count`` nearest of ``others`` for each sensor of ``asking``; of equally near ones those with the smallest ids."""
    if not len(asking):
        return pa.schema([("sensor_id", pa.string()), ("neighbour_id", pa.string()), ("distance", pa.float64())]).empty_table()
    mine, theirs = _matrix(asking), _matrix(others)
    my_ids, ids = asking["sensor_id"].to_pylist(), np.array(others["sensor_id"].to_pylist(), dtype=object)
    order = np.argsort(ids)
    theirs, ids = theirs[order], ids[order]
    place = {sensor: k for k, sensor in enumerate(ids)}
    found: list[tuple[str, str, float]] = []
    for low in range(0, len(mine), ROWS_AT_ONCE):
        distance = np.sqrt(np.square(mine[low : low + ROWS_AT_ONCE, None] - theirs[None]).mean(axis=2))
        for sensor, row in zip(my_ids[low : low + ROWS_AT_ONCE], distance):
            if sensor in place:
                row[place[sensor]] = np.inf
            limit = np.partition(row, count - 1)[count - 1] if len(row) > count else np.inf
            near = np.flatnonzero((row <= limit) & np.isfinite(row))
            found += [(sensor, ids[k], row[k]) for k in near[np.argsort(row[near], kind="stable")][:count]]
    columns = list(zip(*found)) or [(), (), ()]
    return pa.table([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.float64())], ["sensor_id", "neighbour_id", "distance"])


def _compare(asking: pa.Table, others: pa.Table) -> pa.Table:
    return nearest(asking, others)


def nearest_courses(courses: DataFrame, path: str, cell_sensors: int = CELL_SENSORS) -> DataFrame:
    """``sensor_id, neighbour_id, distance``: the nearest courses of each sensor, by root mean squared difference.

    Courses are stored under ``path`` with their cells. The caller's process
    only sees one row per cell.
    """
    spark = courses.sparkSession
    schema, result = "sensor_id string, course array<double>, mean double, cell int", "sensor_id string, neighbour_id string, distance double"
    courses.write.parquet(f"{path}/courses")
    courses = spark.read.parquet(f"{path}/courses")
    cells = max(1, -(-courses.count() // cell_sensors))
    dealt = courses.repartitionByRange(cells, "mean", "sensor_id").withColumn("cell", F.spark_partition_id())
    dealt.write.parquet(f"{path}/cells")
    dealt = spark.read.schema(schema).parquet(f"{path}/cells")

    own = dealt.groupBy("cell").applyInArrow(lambda cell: _compare(cell, cell), result)
    own.write.parquet(f"{path}/own")
    own = spark.read.schema(result).parquet(f"{path}/own")
    reach = own.groupBy("sensor_id").agg(F.when(F.count("*") == NEIGHBOURS, F.max("distance")).otherwise(float("inf")).alias("reach"))
    asking = dealt.join(reach, "sensor_id", "left").withColumn("reach", F.coalesce("reach", F.lit(float("inf"))))
    bounds = asking.groupBy("cell").agg(
        F.min("mean").alias("low"), F.max("mean").alias("high"), F.min(F.col("mean") - F.col("reach")).alias("from"), F.max(F.col("mean") + F.col("reach")).alias("to")
    ).collect()
    # Rounding must not part neighbours, so a cell reaches a little further than its sensors.
    pairs = [
        (a.cell, b.cell) for a in bounds for b in bounds
        if a.cell != b.cell and b.high >= a["from"] - 1e-9 * abs(a["from"]) and b.low <= a.to + 1e-9 * abs(a.to)
    ]
    if not pairs:
        return own
    pairs = F.broadcast(spark.createDataFrame(pairs, "cell int, other int"))
    first = asking.join(pairs, "cell").select("sensor_id", "course", "mean", "reach", "cell", "other")
    # Read anew: Spark can't tell the two sides apart if both come from one frame.
    again = spark.read.schema(schema).parquet(f"{path}/cells").withColumnRenamed("cell", "other")
    second = again.join(pairs, "other").select("sensor_id", "course", "mean", "cell", "other")

    def meet(asking: pa.Table, others: pa.Table) -> pa.Table:
        low, high = np.min(others["mean"].to_numpy(), initial=np.inf), np.max(others["mean"].to_numpy(), initial=-np.inf)
        mean, reach = asking["mean"].to_numpy(), asking["reach"].to_numpy() * (1 + 1e-9)
        return _compare(asking.filter(pa.array((mean - reach <= high) & (mean + reach >= low))), others)

    met = first.groupBy("cell", "other").cogroup(second.groupBy("cell", "other")).applyInArrow(meet, result)
    best = Window.partitionBy("sensor_id").orderBy("distance", "neighbour_id")
    return own.unionByName(met).withColumn("place", F.row_number().over(best)).where(F.col("place") <= NEIGHBOURS).drop("place")


def lookalikes(readings: DataFrame, registry: DataFrame, start, end, path: str) -> DataFrame:
    """The nearest courses, and whether the registry has both sensors at one location."""
    pairs = nearest_courses(daily_courses(readings, start, end), path)
    listed = registry.where((F.col("channel_id") == TEMPERATURE) & F.col("location").isNotNull() & F.col("sensor_id").isNotNull())
    places = listed.groupBy("sensor_id").agg(F.collect_set("location").alias("places"))
    theirs = places.select(F.col("sensor_id").alias("neighbour_id"), F.col("places").alias("their_places"))
    same = F.coalesce(F.arrays_overlap("places", "their_places"), F.lit(False))
    return pairs.join(places, "sensor_id", "left").join(theirs, "neighbour_id", "left").select("sensor_id", "neighbour_id", "distance", same.alias("same_location"))


def sensor_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sensors most like each temperature sensor in the standard period."""
    return lookalikes(tables.readings(spark, data_dir), tables.registry(spark, data_dir), period.START_US, period.END_US, fresh_dir(spark, "lookalikes"))


# DuckDB statement of the most alike sensors, comparing all pairs.
SENSOR_LOOKALIKES_SQL = """
WITH m AS (
  SELECT sensor_id, CAST(timezone('UTC', date) AS DATE) AS day, median(temperature) AS v FROM readings
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
    AND channel_id = '100' AND sensor_id IS NOT NULL AND isfinite(temperature)
  GROUP BY 1, 2
), c AS (SELECT * FROM m WHERE sensor_id IN (SELECT sensor_id FROM m GROUP BY 1 HAVING count(*) = 31)),
d AS (
  SELECT a.sensor_id, b.sensor_id AS neighbour_id, sqrt(avg((a.v - b.v) ** 2)) AS distance
  FROM c a JOIN c b ON a.day = b.day AND a.sensor_id <> b.sensor_id GROUP BY 1, 2
), p AS (SELECT DISTINCT sensor_id, location FROM sensor_registry WHERE channel_id = '100' AND location IS NOT NULL)
SELECT sensor_id, neighbour_id, distance,
       EXISTS (SELECT 1 FROM p x JOIN p y ON x.location = y.location WHERE x.sensor_id = d.sensor_id AND y.sensor_id = d.neighbour_id) AS same_location
FROM d QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY distance, neighbour_id) <= 5
"""
