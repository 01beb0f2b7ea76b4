"""Reports on sensors and rooms over time: planted cases, repeated runs and streams. Readings written out here are made up for the tests."""

from __future__ import annotations

import statistics
from datetime import date, datetime, timedelta

import duckdb
import pandas as pd
from pyspark.sql import functions as F

from slotwise.operators.spine import gap_fill
from slotwise.plans import active_sensors, downsampling, period, registry_changes, room_climate, sensor_lookalikes, sensor_series
from slotwise.schemas import READINGS_SCHEMA
from slotwise.sources import csv_lines, tables
from slotwise.streaming import occupied_temperature
from tests.compare import duckdb_rows, rows_equal

START = datetime(2026, 3, 1)


def _readings(spark, rows):
    """Temperature readings (sensor, hours after the start, value)."""
    return spark.createDataFrame([(s, "100", START + timedelta(hours=h), float(v)) for s, h, v in rows], READINGS_SCHEMA)


def _registry(spark, sensors, location="Hall"):
    return spark.createDataFrame([(s, "100", "temperature", location) for s in sensors], "sensor_id string, channel_id string, channel_type string, location string")


def test_gaps_are_filled_once_per_slot_and_rows_stay(spark):
    data = spark.createDataFrame([(1, "a", 5.0), (1, "", 5.0), (1, None, 5.0), (3, None, None)], "slot int, location string, value double")
    slots = spark.range(5).select(F.col("id").cast("int").alias("slot"))
    found = {tuple(r) for r in gap_fill(data, slots, {"location": "", "value": 0.0}).collect()}
    assert found == {(1, "a", 5.0), (1, "", 5.0), (1, None, 5.0), (3, None, None), (0, "", 0.0), (2, "", 0.0), (4, "", 0.0)}


def test_a_value_holds_across_days(spark):
    readings = _readings(spark, [("s", 6, 10), ("s", 18, 20), ("s", 18, 15), ("s", 66, 40)])
    found = sensor_series.time_weighted_means(readings, _registry(spark, ["s"]), START.isoformat(), "2026-03-05T00:00:00").orderBy("day").collect()
    assert [(r.readings, r.covered_seconds, r.mean) for r in found] == [
        (3, 64_800.0, (12 * 10 + 6 * 20) / 18), (0, 86_400.0, 20.0), (1, 86_400.0, (18 * 20 + 6 * 40) / 24), (0, 86_400.0, 40.0)]


def test_planted_jump_is_dated(spark):
    rows = [("s", h, 20 + h % 3 * 0.2 + 4 * (h >= 400)) for h in range(1, 700)] + [("flat", h, 20) for h in range(1, 300)] + [("few", h, h) for h in range(1, 99)]
    found = sensor_series.strongest_shifts(_readings(spark, rows), period.START, period.END).collect()
    assert [(r.sensor_id, r.shift_at) for r in found] == [("s", START + timedelta(hours=400))] and found[0].explained > 0.99


def test_heating_left_on_is_unusual_and_a_normal_month_is_quiet(spark):
    day = lambda h: 18 + (4 if 8 <= h % 24 < 18 else 0) + (h * 7 % 5) * 0.1
    normal = [("s", h + 0.5, day(h)) for h in range(744)]
    for rows, hours in ((normal, set()), ([(s, h, v + 9 * (250 <= h < 253)) for s, h, v in normal], {250, 251, 252})):
        medians = room_climate.hourly_medians(_readings(spark, rows), _registry(spark, ["s", "s"]), period.START, period.END)
        assert {r.hour for r in room_climate.hours_off_pattern(medians).collect()} == {START + timedelta(hours=h) for h in hours}


def test_forecasts_beat_the_day_before_and_never_look_ahead(spark, sf001):
    registry, readings = tables.registry(spark, sf001), tables.readings(spark, sf001)
    found = {(r.hour, r.location): r for r in room_climate.temperature_forecast(spark, sf001).collect()}
    assert all(r.forecast == r.forecast and r.forecast is not None for r in found.values())
    assert {r.hour.date() for r in found.values()} == {date(2026, 3, 25) + timedelta(days=k) for k in range(8)}
    pairs = [(r, found.get((r.hour - timedelta(days=1), r.location))) for r in found.values()]
    pairs = [(r, before) for r, before in pairs if before and r.actual is not None and before.actual is not None]
    error = statistics.median(abs(r.forecast - r.actual) for r, _ in pairs)
    assert error <= 0.95 * statistics.median(abs(before.actual - r.actual) for r, before in pairs)
    changed = readings.withColumn("temperature", F.when(F.col("date") >= "2026-03-28", F.col("temperature") + 30).otherwise(F.col("temperature")))
    again = room_climate.forecast_hours(room_climate.hourly_medians(changed, registry, period.START, period.END), "2026-03-25", "2026-04-01")
    for r in again.where("hour < '2026-03-29'").collect():
        assert r.forecast == found[r.hour, r.location].forecast


def test_stored_days_count_sensors_of_any_range(spark, sf001):
    found = {tuple(r)[:3]: r.sensors for r in active_sensors.active_sensors_any_range(spark, sf001).collect()}
    exact = {tuple(r[:3]): r[3] for r in duckdb_rows(sf001, active_sensors.ACTIVE_SENSORS_SQL)[1]}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_a_new_day_leaves_other_days_alone(spark, scratch_dir):
    days, registry = active_sensors.ActiveSensorDays(spark, f"{scratch_dir}/days"), _registry(spark, ["a", "b"])
    days.store(_readings(spark, [("a", 1, 1), ("a", 30, 1)]), registry, period.START, period.END)
    days.store(_readings(spark, [("b", 31, 1), ("b", 80, 1), ("unknown", 80, 1)]), registry, "2026-03-02T00:00:00", "2026-03-05T00:00:00")
    found = {(r.first_day.day, r.last_day.day): r.sensors for r in days.ranges("2026-03-01", "2026-03-04").collect()}
    assert found == {(1, 1): 1, (1, 2): 2, (1, 3): 2, (1, 4): 2, (2, 2): 1, (2, 3): 1, (2, 4): 1, (3, 3): 0, (3, 4): 1, (4, 4): 1}


def test_small_cells_give_the_same_neighbours(spark, sf001, scratch_dir):
    courses = sensor_lookalikes.daily_courses(tables.readings(spark, sf001), period.START, period.END)
    for name, size in (("one", 4096), ("many", 9), ("tiny", 3)):
        found = {tuple(r) for r in sensor_lookalikes.nearest_courses(courses, f"{scratch_dir}/{name}", size).collect()}
        assert found and (name == "one" or found == expected)
        expected = found


def test_registry_changes_equal_set_differences(spark, sf001):
    new = csv_lines.good_registry(tables.table(spark, sf001, "registry_lines")).select("sensor_id", "channel_id", "location")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("new_registry", new.toPandas())
    for name in ("readings", "sensor_registry"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    expected = con.execute(registry_changes.REGISTRY_CHANGES_SQL).fetchall()
    assert rows_equal([tuple(r) for r in registry_changes.registry_change_review(spark, sf001).collect()], expected) == (True, "")
    same = registry_changes.registry_changes(new, new.union(new), tables.readings(spark, sf001), period.START, period.END)
    assert same.count() == 0


def test_history_is_thinned_and_nights_can_run_again(spark, scratch_dir):
    readings = _readings(spark, [("s", h * 0.3 + 0.1, h % 7) for h in range(1, 400)]).withColumn("temperature", F.when(F.col("temperature") < 6, F.col("temperature")))
    history = downsampling.DownsampledHistory(spark, _registry(spark, ["s"]), f"{scratch_dir}/history", fine_days=2)
    nights = [date(2026, 3, 2) + timedelta(days=k) for k in range(5)]
    for night in nights[:3]:
        history.run_night(readings, night)
    # As if the third night had stopped between writing a day's hours and emptying its finer rows.
    fine = history._stored("quarter_hours").where("day = '2026-03-02'").drop("day").limit(5)
    history._write(fine, "hours", date(2026, 3, 2))
    for night in [*nights[2:], nights[0], nights[4]]:
        history.run_night(readings, night)
    found = sorted(tuple(r) for r in history.statistics().collect())
    widths = {r[1].date().day: r[0] for r in found}
    assert widths == {1: 60, 2: 60, 3: 60, 4: 15, 5: 15} and sum(r[3] for r in found) == readings.where("date < '2026-03-06'").count()
    hour = [r.temperature for r in readings.where("date >= '2026-03-02 05:00' AND date < '2026-03-02 06:00'").collect()]
    valued = [v for v in hour if v is not None]
    assert (60, datetime(2026, 3, 2, 5), "Hall", len(hour), len(valued), min(valued), max(valued), statistics.mean(valued)) in found


ARRIVALS = "arrival_id long, received timestamp, sensor_id string, channel_id string, date timestamp, temperature double"


def _arrivals(spark, folder, rows):
    """Add a file of receipts (id, hours after the start, sensor, channel, value), each received when it was measured."""
    rows = [(k, START + timedelta(hours=h), s, c, START + timedelta(hours=h), float(v)) for k, h, s, c, v in rows]
    spark.createDataFrame(rows, ARRIVALS).coalesce(1).write.mode("append").parquet(folder)


def test_occupied_temperatures_equal_the_join(spark, sf001):
    arrivals, registry = tables.table(spark, sf001, "reading_arrivals"), tables.registry(spark, sf001)
    located = occupied_temperature.located_readings(arrivals, registry, period.START_US, period.END_US)
    found = [tuple(r) for r in occupied_temperature.paired_in_batch(located).collect()]
    assert rows_equal(found, duckdb_rows(sf001, occupied_temperature.OCCUPIED_TEMPERATURE_SQL)[1]) == (True, "")


def test_windows_of_a_batch_are_paired_at_once_and_apart():
    minute, window = 60_000_000, occupied_temperature.WINDOW_US
    rows = pd.DataFrame({
        "location": ["Hall", "Attic", "Cellar"],
        "us": [[16 * minute, 0, 31 * minute], [window], []], "value": [[20.0, 3e38, 22.0], [9.0], []],
        "seen_us": [[16 * minute, 47 * minute], [window + 15 * minute], [5 * minute]], "id": [[1, 2], [3], [4]],
    })
    (found,) = occupied_temperature.pair_windows(iter([rows]))
    assert found[["arrival_id", "location", "temperatures"]].values.tolist() == [[1, "Hall", 2], [2, "Hall", 0], [3, "Attic", 1], [4, "Cellar", 0]]
    assert found["temperature"].isna().tolist() == [False, True, False, True]
    assert found["temperature"].dropna().tolist() == [21.0, 9.0]
