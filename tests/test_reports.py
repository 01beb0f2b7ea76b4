"""Registry checks, feed health, approximate reports, streams and the incremental table."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pandas as pd
from pyspark.sql import functions as F

from slotwise.plans import feed_health, reading_reports, registry_audit, slot_report
from slotwise.plans.incremental import SlotReportTable
from slotwise.schemas import READINGS_SCHEMA, REGISTRY_SCHEMA
from tests.compare import rows_equal


def _registry(spark):
    # Made-up registry with repeats, conflicts, case and space variants.
    return spark.createDataFrame(
        [
            ("S1", "100", "temperature", "Hall"),
            ("S1", "100", "temperature", "Hall"),
            ("S1", "200", "battery", "Hall"),
            ("S2", "100", "temperature", "hall "),
            ("S2", "300", "Presence", "Lab"),
            ("S2", "300", "presence", "Lab"),
            ("S3 ", "100", "temperature", None),
            ("S3 ", "100", "temperature", "Yard"),
            (None, "100", "temperature", "Yard"),
            ("S4", "900", None, "Kühlraum"),
            ("S5", "100", "temperature", "Kühlraum"),
        ],
        REGISTRY_SCHEMA,
    )


def test_missing_channels(spark):
    got = sorted(tuple(r) for r in registry_audit.find_missing_channels(_registry(spark)).collect())
    assert got == [
        ("S1", "300"), ("S2", "200"), ("S3 ", "200"), ("S3 ", "300"),
        ("S4", "100"), ("S4", "200"), ("S4", "300"), ("S5", "200"), ("S5", "300"),
    ]


def test_location_variants(spark):
    got = {r.form: (r.variants, r.sensors) for r in registry_audit.find_location_variants(_registry(spark)).collect()}
    assert got == {"hall": (2, 2), "kühlraum": (2, 2)}


def test_registry_conflicts(spark):
    got = {(r.sensor_id, r.channel_id): (r.rows, r.locations, r.conflicting)
           for r in registry_audit.find_registry_conflicts(_registry(spark)).collect()}
    assert got == {("S1", "100"): (2, 1, False), ("S2", "300"): (2, 1, True), ("S3 ", "100"): (2, 2, True)}


def _readings(spark):
    def t(h, m):
        return datetime(2020, 1, 1, h, m)

    # Made-up readings, including repeats, unknown keys and out-of-range times.
    return spark.createDataFrame(
        [
            ("S1", "100", t(0, 5), 1.0),
            ("S1", "100", t(0, 5), 1.0),
            ("S1", "100", t(0, 6), None),
            ("S1", "300", t(0, 7), 1.0),
            ("S2", "300", t(3, 7), 1.0),
            ("S2", "300", t(3, 8), 0.0),
            ("S2", "300", t(3, 9), float("nan")),
            (None, "100", t(0, 8), 1.0),
            ("S9", "100", t(0, 9), 1.0),
            ("S1", "100", None, 1.0),
            ("S1", "100", datetime(2019, 12, 31, 23, 0), 1.0),
        ],
        READINGS_SCHEMA,
    )


START_US = int(datetime(2020, 1, 1).timestamp()) * 1_000_000
END_US = START_US + 6 * 3600 * 1_000_000


def test_dropped_readings(spark):
    got = {r.reason: (r.readings, r.sensors)
           for r in feed_health.account_readings(_readings(spark), _registry(spark), START_US, END_US).collect()}
    assert got == {
        "null_date": (1, 1), "out_of_range": (1, 1), "null_key": (1, 0), "unregistered": (2, 2),
        "null_value": (1, 1), "counted": (5, 2),
    }
    assert sum(r for r, _ in got.values()) == 11


def test_daily_volume(spark):
    got = {(r.sensor_id, str(r.day)): (r.readings, r.null_values, r.repeats)
           for r in feed_health.daily_volume(_readings(spark)).collect()}
    assert got[("S1", "2020-01-01")] == (4, 1, 1)
    assert got[("S1", "None")] == (1, 0, 0)


def test_silence(spark):
    got = {r.sensor_id: r for r in feed_health.silence(_readings(spark), _registry(spark), START_US, END_US).collect()}
    assert (got["S1"].silent_hours, got["S1"].longest_silence) == (5, 5)
    assert (got["S2"].silent_hours, got["S2"].longest_silence) == (5, 3)
    assert (got["S5"].silent_hours, got["S5"].longest_silence, got["S5"].first_heard) == (6, 6, None)


def test_occupancy(spark):
    got = [tuple(r) for r in reading_reports.hourly_occupancy(_readings(spark), _registry(spark), START_US, END_US).collect()]
    assert got == [(datetime(2020, 1, 1, 3), "Lab", 4, 2, 0.5)]


def test_approx_reports_within_bounds(spark, sf001):
    readings, registry = spark.read.parquet(f"{sf001}/readings.parquet"), spark.read.parquet(f"{sf001}/sensor_registry.parquet")
    from slotwise.plans import period

    enriched = reading_reports.enriched(readings, registry, period.START_US, period.END_US)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("date") / 3600) * 3600).alias("hour")
    exact = {(r.hour, r.location): r.n for r in enriched.groupBy(hour, "location").agg(F.countDistinct("sensor_id").alias("n")).collect()}
    approx = {(r.hour, r.location): r.sensors for r in reading_reports.approx_distinct_sensors_hourly(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - v) / v for k, v in exact.items()]
    assert all(abs(approx[k] - v) <= (1 if v <= 10 else 0.1 * v) for k, v in exact.items())
    assert sum(errors) / len(errors) <= 0.02

    values = enriched.where(F.col("temperature").isNotNull() & ~F.isnan("temperature")).select(hour, "location", "temperature")
    pdf = values.toPandas()
    q = {(r.hour, r.location): r for r in reading_reports.approx_hourly_quantiles(spark, sf001).collect()}
    groups = pdf.groupby(["hour", "location"], dropna=False)
    assert len(q) == groups.ngroups
    for (h, loc), g in groups:
        loc = None if isinstance(loc, float) and math.isnan(loc) else loc
        row = q[(h.to_pydatetime(), loc)]
        vals = sorted(g.temperature)
        n = len(vals)
        assert row.n == n
        slack = max(1, n // 100)
        for p, got in ((0.5, row.p50), (0.95, row.p95)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_incremental_table_matches_report_after_each_batch(spark, sf0001, scratch_dir):
    readings = spark.read.parquet(f"{sf0001}/readings.parquet")
    registry = spark.read.parquet(f"{sf0001}/sensor_registry.parquet")
    start, end = "2026-03-01T00:00:00", "2026-03-08T00:00:00"
    table = SlotReportTable(spark, registry, start, end, os.path.join(scratch_dir, "table"))
    table.create()
    assert table.report().count() == 7 * 96 + 1
    parts = readings.randomSplit([1.0, 2.0], seed=11)
    applied = None
    for part in parts:
        table.apply(part)
        applied = part if applied is None else applied.unionByName(part)
        expected = slot_report.compute_slot_report(applied, registry, start, end).collect()
        ok, message = rows_equal([tuple(r) for r in table.report().collect()], [tuple(r) for r in expected], ordered=True)
        assert ok, message


def test_late_arrivals_match_running_maximum(spark, sf001):
    got = feed_health.late_arrivals(spark.read.parquet(f"{sf001}/readings.parquet")).toPandas()
    pdf = pd.read_parquet(f"{sf001}/readings.parquet")
    behind = (pdf["date"].cummax().ffill().shift(1) - pdf["date"]).dt.total_seconds()
    assert len(got) == int((behind > feed_health.LATE_AFTER_SECONDS).sum())
    assert sorted(got.behind_seconds.round(3)) == sorted(behind[behind > feed_health.LATE_AFTER_SECONDS].round(3))


def test_slot_store_matches_brute_force(spark, sf001):
    import json

    from slotwise.plans import slot_store
    from tests import brute

    got = sorted(
        ((str(r.timeSlotStart), r.location if r.location is not None else "~", r.run_id, r.tempCnt)
         for r in slot_store.slot_store_upsert(spark, sf001).collect()),
        key=str,
    )
    pdf = pd.read_parquet(f"{sf001}/slot_lines.parquet")
    pdf["good"] = pdf.line.map(brute.good_slot_line)
    runs = pdf.groupby("run_id").agg(seq=("line_id", "max"), bad=("good", lambda g: int((~g).sum())))
    eligible = runs[runs.bad == 0].seq.to_dict()
    recs = []
    for r in pdf[pdf.run_id.isin(list(eligible))].itertuples():
        obj = json.loads(r.line)
        recs.append((obj["timeSlotStart"].replace("T", " "), obj.get("location"), r.run_id, eligible[r.run_id],
                     obj.get("tempCnt"), r.line))
    df = pd.DataFrame(recs, columns=["ts", "loc", "run", "seq", "cnt", "line"])
    df = df[df.seq == df.groupby("ts").seq.transform("max")].drop_duplicates(["run", "line"])
    expected = sorted(
        ((r.ts, r.loc if isinstance(r.loc, str) else "~", r.run, None if pd.isna(r.cnt) else int(r.cnt))
         for r in df.itertuples()),
        key=str,
    )
    assert got == expected


def test_slot_store_upserts_equal_one_merge(spark, sf001, scratch_dir):
    from slotwise.plans.slot_store import SlotStore, merge_runs
    from slotwise.sources.tables import table

    lines = table(spark, sf001, "slot_lines")
    runs = sorted(r.run_id for r in lines.select("run_id").distinct().collect())
    store = SlotStore(spark, os.path.join(scratch_dir, "store"))
    half = len(runs) // 2
    for batch in (runs[:half], runs[half:]):
        store.upsert(lines.where(F.col("run_id").isin(batch)))
    ok, message = rows_equal([tuple(r) for r in store.table().collect()], [tuple(r) for r in merge_runs(lines).collect()])
    assert ok, message


def test_late_arrivals_follow_file_order_however_files_are_split_or_packed(spark, sf001, scratch_dir):
    """Arrival order is files by name, rows by position, whatever the scan layout."""
    import pyarrow.parquet as pq

    table = pq.read_table(f"{sf001}/readings.parquet")
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(folder)
    bounds = [0, 5000, 5100, table.num_rows]
    for i in range(3):
        part = table.slice(bounds[i], bounds[i + 1] - bounds[i])
        pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"), row_group_size=2000)
    pdf = pd.concat([pd.read_parquet(os.path.join(folder, f"part-{i}.parquet")) for i in range(3)], ignore_index=True)
    behind = (pdf["date"].cummax().ffill().shift(1) - pdf["date"]).dt.total_seconds()
    expected = sorted(behind[behind > feed_health.LATE_AFTER_SECONDS].round(3))
    for split_bytes in ("16k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            got = feed_health.late_arrivals(spark.read.parquet(folder)).toPandas()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert sorted(got.behind_seconds.round(3)) == expected


def test_an_empty_sensor_id_counts_as_a_sensor(spark):
    readings = spark.createDataFrame([(s, "100", datetime(2026, 3, 5), 1.0) for s in ("", "A", "A")], "sensor_id string, channel_id string, date timestamp, temperature double")
    registry = spark.createDataFrame([("", "100", "Hall"), ("A", "100", "Hall")], "sensor_id string, channel_id string, location string")
    found = reading_reports.approx_sensors_per_hour(readings, registry, 0, 2**60).collect()
    assert [r.sensors for r in found] == [2]
