"""How warm it was at a location whenever someone was there, from one stream of readings.

Presence and temperature readings of a location meet in windows of a few hours.
A temperature reading near the end of a window also goes to the next one, so
every presence reading finds all temperatures within 15 minutes in one group,
and no pairs of readings are formed. A window's presence readings are written
once the watermark has passed the last time that can matter to them; its state is then
dropped, so state is bounded by the lateness allowance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotwise.functions.timeutil import HOUR_SECONDS, MICROS, bucket_micros, instant
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.joins import KEYS, small_enough_to_broadcast, spread_join
from slotwise.session import state_on_disk
from slotwise.streaming.slot_stats import StreamPaths

TEMPERATURE, PRESENCE = "100", "300"
LATENESS_DAYS = 3
#: How far apart readings may be to belong together, and the width of a window.
REACH_US, WINDOW_SECONDS = 15 * 60 * MICROS, 6 * HOUR_SECONDS
WINDOW_US = WINDOW_SECONDS * MICROS

PAIRED = "arrival_id long, location string, date timestamp, temperatures long, temperature double"


def located_readings(arrivals: DataFrame, registry: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """Counted presence and temperature readings, once for each distinct location of their sensor and channel."""
    value = F.col("temperature")
    warm = (F.col("channel_id") == TEMPERATURE) & (F.abs(value) < float("inf"))
    seen = (F.col("channel_id") == PRESENCE) & (value > 0) & ~F.isnan(value)
    rows = keyed(time_range_filter(arrivals, start_us, end_us)).where(warm | seen)
    places = registry.where(F.col("location").isNotNull()).select(*KEYS, "location").distinct()
    located = rows.join(F.broadcast(places), KEYS) if small_enough_to_broadcast(registry) else spread_join(rows, places)
    return located.select("arrival_id", "location", "date", "temperature", (F.col("channel_id") == PRESENCE).alias("present"))


def _by_window(located: DataFrame, stream: bool = False) -> DataFrame:
    """The readings of each location and window, as arrays of times, temperatures and ids.

    A window is named by the last time that matters to it, which is what a stream's watermark has to pass.
    """
    us = F.unix_micros("date")
    around = F.array_distinct(F.array(*[bucket_micros(us + shift, WINDOW_SECONDS) for shift in (-REACH_US, 0, REACH_US)]))
    own = F.array(bucket_micros(us, WINDOW_SECONDS))
    start = F.explode(F.when(F.col("present"), own).otherwise(around))
    rows = located.select("*", us.alias("us"), start.alias("start")).withColumn("closes", F.timestamp_micros(F.col("start") + WINDOW_US + REACH_US))
    if stream:
        # A window closes at most its width and reach after its readings, which must not shorten their allowance.
        rows = rows.withWatermark("closes", f"{LATENESS_DAYS * 24 + 7} hours")
    warm = F.when(~F.col("present"), F.struct("us", F.col("temperature").alias("value")))
    seen = F.when(F.col("present"), F.struct("us", F.col("arrival_id").alias("id")))
    grouped = rows.groupBy("location", "closes").agg(F.collect_list(warm).alias("warm"), F.collect_list(seen).alias("seen"))
    return grouped.where(F.size("seen") > 0).select("location", "warm.us", "warm.value", F.col("seen.us").alias("seen_us"), "seen.id")


def _joined(arrays: pd.Series, kind: type) -> np.ndarray:
    return np.concatenate([np.asarray(a, dtype=kind) for a in arrays])


def pair_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each presence reading with the number and mean of the temperatures at most 15 minutes away.

    All windows of a batch are searched at once: each has its own stretch of
    time, too far from the others' for their readings to meet.
    """
    for windows in batches:
        if windows.empty:
            continue
        warm_of, seen_of = (np.repeat(np.arange(len(windows)), windows[c].str.len()) for c in ("us", "seen_us"))
        warm_us, seen_us = _joined(windows["us"], np.int64), _joined(windows["seen_us"], np.int64)
        apart = lambda us, of, start: us - start[of] + of * (WINDOW_US + 4 * REACH_US)
        starts = np.array([times[0] // WINDOW_US * WINDOW_US for times in windows["seen_us"]], dtype=np.int64)
        warm_at, seen_at = apart(warm_us, warm_of, starts), apart(seen_us, seen_of, starts)
        by_time, order = np.argsort(warm_at, kind="stable"), np.argsort(seen_at, kind="stable")
        warm_at, seen_at = warm_at[by_time], seen_at[order]
        low, high = np.searchsorted(warm_at, seen_at - REACH_US), np.searchsorted(warm_at, seen_at + REACH_US, side="right")
        # Sums of the values from each low to its high; the added value lets a range end after the last one.
        values = np.append(_joined(windows["value"], np.float64)[by_time], 0.0)
        count = high - low
        sums = np.add.reduceat(values, np.column_stack([low, high]).ravel())[::2]
        means = pd.array(np.where(count > 0, sums, 0.0) / np.maximum(count, 1), dtype="Float64")
        means[count == 0] = pd.NA
        yield pd.DataFrame({
            "arrival_id": _joined(windows["id"], np.int64)[order], "location": windows["location"].to_numpy()[seen_of[order]],
            "date": pd.to_datetime(pd.Series(seen_us[order]), unit="us"), "temperatures": count, "temperature": means,
        })


def paired_in_batch(located: DataFrame) -> DataFrame:
    """All presence readings of a table with the temperatures around them."""
    return _by_window(located).mapInPandas(pair_windows, PAIRED)


def start_pairing(arrivals: DataFrame, registry: DataFrame, start_us: int, end_us: int, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends final rows to ``paths.emitted``."""
    paired = _by_window(located_readings(arrivals, registry, start_us, end_us), stream=True).mapInPandas(pair_windows, PAIRED)
    writer = paired.writeStream.outputMode("append").format("parquet").option("checkpointLocation", paths.checkpoint).option("path", paths.emitted)
    with state_on_disk(arrivals.sparkSession):
        return (writer.trigger(availableNow=True) if available_now else writer).start()


def flush_pairs(arrivals: DataFrame, registry: DataFrame, start_us: int, end_us: int, paths: StreamPaths) -> DataFrame:
    """Write the rows that a stream at its end still holds back, and return all rows.

    Those are the presence readings within the lateness allowance of the latest
    reading. They are paired again from the table that the stream read, of which
    only that last part is scanned. Calling this again gives the same rows.
    """
    spark = arrivals.sparkSession
    emitted = spark.read.schema(PAIRED).parquet(paths.emitted)
    latest = located_readings(arrivals, registry, start_us, end_us).agg(F.unix_micros(F.max("date"))).first()[0]
    if latest is None:
        return emitted
    # The watermark is the allowance behind the latest reading; windows that end shortly before it may be held too.
    held_from = latest - LATENESS_DAYS * 86_400 * MICROS - 3 * WINDOW_US
    recent = located_readings(arrivals.where(F.col("date") >= instant(held_from - REACH_US)), registry, start_us, end_us)
    held = paired_in_batch(recent).where(F.col("date") >= instant(held_from)).join(emitted.select("arrival_id", "location"), ["arrival_id", "location"], "left_anti")
    held.write.mode("overwrite").parquet(paths.tail)
    return emitted.unionByName(spark.read.schema(PAIRED).parquet(paths.tail))


# DuckDB statement of the same matching over the whole table `reading_arrivals`.
OCCUPIED_TEMPERATURE_SQL = """
WITH p AS (SELECT DISTINCT sensor_id, channel_id, location FROM sensor_registry WHERE location IS NOT NULL),
r AS (
  SELECT arrival_id, location, channel_id, timezone('UTC', date) AS date, temperature FROM reading_arrivals JOIN p USING (sensor_id, channel_id)
  WHERE date > TIMESTAMPTZ '2026-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2026-04-01 00:00:00+00'
)
SELECT s.arrival_id, s.location, s.date, count(t.temperature) AS temperatures, avg(t.temperature) AS temperature
FROM (SELECT * FROM r WHERE channel_id = '300' AND temperature > 0 AND NOT isnan(temperature)) s
LEFT JOIN (SELECT * FROM r WHERE channel_id = '100' AND isfinite(temperature)) t
  ON s.location = t.location AND t.date BETWEEN s.date - INTERVAL 15 MINUTE AND s.date + INTERVAL 15 MINUTE
GROUP BY 1, 2, 3
"""
