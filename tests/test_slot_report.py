"""Slot report and hourly rollup on small hand-built inputs."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from slotwise.plans.rollups import hourly_rollup_of
from slotwise.plans.slot_report import compute_slot_report, compute_slot_stats
from slotwise.schemas import READINGS_SCHEMA, REGISTRY_SCHEMA

NAN = float("nan")


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _rows_equal(got, expected):
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert all(_same(x, y) for x, y in zip(tuple(g), e)), (tuple(g), e)


def test_golden_day(spark):
    registry = spark.createDataFrame(
        [(f"Sensor {s}", ch, kind, "Room 0") for s in (0, 1) for ch, kind in
         (("100", "temperature"), ("200", "battery"), ("300", "presence"))],
        REGISTRY_SCHEMA,
    )
    at = datetime(2018, 3, 23, 11, 57, 56)
    readings = spark.createDataFrame(
        [(f"Sensor {s}", ch, at, v) for s in (0, 1) for ch, v in
         (("100", 65.0057662358275), ("200", 100.0), ("300", 0.0))],
        READINGS_SCHEMA,
    )
    report = compute_slot_report(readings, registry, "2018-03-23T00:00:00", "2018-03-24T00:00:00").collect()
    assert len(report) == 97
    populated = [r for r in report if r.presence]
    assert len(populated) == 1
    row = populated[0]
    assert row.timeSlotStart == datetime(2018, 3, 23, 11, 45)
    assert row.location == "Room 0"
    assert (row.tempMin, row.tempMax, row.tempCnt, row.presenceCnt) == (0.0, 100.0, 6, 1)
    assert row.tempAvg == pytest.approx(55.00192207860916, rel=1e-15)
    assert all(r.location == "" and r.tempCnt == 0 and not r.presence for r in report if r is not row)
    hourly = hourly_rollup_of(compute_slot_report(readings, registry, "2018-03-23T00:00:00", "2018-03-24T00:00:00"))
    rows = hourly.collect()
    assert len(rows) == 26
    assert [r.location for r in rows if r.timeSlotStart == "2018-03-23T11:00"] == ["", "Room 0"]


def _edge_inputs(spark):
    registry = spark.createDataFrame(
        [
            ("A", "100", "temperature", "Hall"),
            ("B", "100", "temperature", "Lab"),
            ("C", "100", "temperature", None),
            ("D", "100", "temperature", "Yard"),
            ("D", "100", "temperature", "Yard"),
        ],
        REGISTRY_SCHEMA,
    )

    def t(h, m, s=0):
        return datetime(2020, 1, 1, h, m, s)

    readings = spark.createDataFrame(
        [
            ("A", "100", t(0, 0), 999.0),
            ("A", "100", t(0, 5), 10.0),
            ("A", "100", t(0, 15), 20.0),
            ("A", "100", t(0, 30), 30.0),
            ("A", "100", t(0, 45), 35.0),
            ("A", "100", t(0, 59, 59), 45.0),
            ("B", "100", t(0, 5), None),
            ("D", "100", t(0, 20), 5.0),
            ("A", "999", t(1, 5), 1.0),
            ("C", "100", t(1, 20), 8.0),
            ("A", "100", t(1, 35), NAN),
            ("B", "100", t(1, 35), NAN),
            ("B", "100", t(1, 36), 1.0),
            ("A", "100", t(2, 0), 999.0),
            ("A", "100", None, 999.0),
            (None, "100", t(0, 7), 999.0),
        ],
        READINGS_SCHEMA,
    )
    return readings, registry


def test_edge_cases_slot_report(spark):
    readings, registry = _edge_inputs(spark)
    got = compute_slot_report(readings, registry, "2020-01-01T00:00:00", "2020-01-01T02:00:00").collect()

    def t(h, m):
        return datetime(2020, 1, 1, h, m)

    expected = [
        (t(0, 0), "Hall", 10.0, 10.0, 10.0, 1, True, 1),
        (t(0, 0), "Lab", 0.0, 0.0, 0.0, 0, True, 1),
        (t(0, 15), "Hall", 20.0, 20.0, 20.0, 1, True, 1),
        (t(0, 15), "Yard", 5.0, 5.0, 5.0, 2, True, 1),
        (t(0, 30), "Hall", 30.0, 30.0, 30.0, 1, True, 1),
        (t(0, 45), "Hall", 35.0, 45.0, 40.0, 2, True, 1),
        (t(1, 0), "", 0.0, 0.0, 0.0, 0, False, 0),
        (t(1, 15), "", 8.0, 8.0, 8.0, 1, True, 1),
        (t(1, 30), "Hall", 0.0, NAN, NAN, 1, True, 1),
        (t(1, 30), "Lab", 1.0, NAN, NAN, 2, True, 1),
        (t(1, 45), "", 0.0, 0.0, 0.0, 0, False, 0),
        (t(2, 0), "", 0.0, 0.0, 0.0, 0, False, 0),
    ]
    _rows_equal(got, expected)


def test_edge_cases_hourly_rollup(spark):
    readings, registry = _edge_inputs(spark)
    report = compute_slot_report(readings, registry, "2020-01-01T00:00:00", "2020-01-01T02:00:00")
    got = hourly_rollup_of(report).collect()
    expected = [
        ("2020-01-01T00:00", "Hall", 10.0, 45.0, 31.25, 5.0, True, 4.0),
        ("2020-01-01T00:00", "Lab", 0.0, 0.0, 0.0, 0.0, True, 1.0),
        ("2020-01-01T00:00", "Yard", 5.0, 5.0, 5.0, 2.0, True, 1.0),
        ("2020-01-01T01:00", "", 0.0, 8.0, 2.0, 1.0, True, 1.0),
        ("2020-01-01T01:00", "Hall", 0.0, NAN, NAN, 1.0, True, 1.0),
        ("2020-01-01T01:00", "Lab", 1.0, NAN, NAN, 2.0, True, 1.0),
        ("2020-01-01T02:00", "", 0.0, 0.0, 0.0, 0.0, False, 0.0),
    ]
    _rows_equal(got, expected)
    weighted = {(r.timeSlotStart, r.location): r.tempAvg for r in hourly_rollup_of(report, mean="weighted").collect()}
    assert weighted[("2020-01-01T00:00", "Hall")] == pytest.approx(28.0)
    assert weighted[("2020-01-01T00:00", "Lab")] is None
    assert weighted[("2020-01-01T01:00", "")] == pytest.approx(8.0)


def test_slot_stats_keeps_null_location_and_null_min(spark):
    readings, registry = _edge_inputs(spark)
    rows = {
        (r.timeSlotStart.strftime("%H:%M"), r.location): r
        for r in compute_slot_stats(readings, registry, "2020-01-01T00:00:00", "2020-01-01T02:00:00").collect()
    }
    assert rows[("01:15", None)].tempCnt == 1
    lab = rows[("00:00", "Lab")]
    assert lab.tempMin is None and lab.tempMax == 0.0 and lab.tempAvg == 0.0 and lab.tempCnt == 0


def test_start_after_end_is_rejected(spark):
    readings, registry = _edge_inputs(spark)
    with pytest.raises(ValueError):
        compute_slot_report(readings, registry, "2020-01-02T00:00:00", "2020-01-01T00:00:00")


def test_both_join_plans_agree(spark):
    """The broadcast plan and the pre-aggregating shuffle plan give the same statistics."""
    from slotwise.operators import aggregates

    readings, registry = _edge_inputs(spark)
    args = (readings, registry, 1577836800 * 10**6, 1577844000 * 10**6, 900)
    small = aggregates.located_partials(*args).collect()
    large = aggregates.located_partials(*args, max_broadcast_rows=0).collect()
    def key(r):
        return (r.slot, r.location or "")

    pairs = list(zip(sorted(small, key=key), sorted(large, key=key)))
    assert len(small) == len(large) == len(pairs)
    assert all(all(_same(a, b) for a, b in zip(x, y)) for x, y in pairs)


def test_literal_join_plans_agree(spark):
    """The enriched rows are the same through the broadcast and the shuffle join."""
    from slotwise.operators.joins import enrich

    readings, registry = _edge_inputs(spark)
    small = enrich(readings, registry).collect()
    large = enrich(readings, registry, max_rows=0).collect()
    assert sorted(map(str, small)) == sorted(map(str, large))
    yard = [r for r in small if r.location == "Yard"]
    assert len(yard) == 2


def test_results_do_not_depend_on_the_session_time_zone(spark):
    """Slots, hours and printed times are UTC whatever the session zone."""
    readings, registry = _edge_inputs(spark)
    bounds = ("2020-01-01T00:00:00", "2020-01-01T02:00:00")

    def run():
        report = compute_slot_report(readings, registry, *bounds)
        slots = report.selectExpr("unix_micros(timeSlotStart) AS at", "location", "tempMin", "tempMax", "tempAvg", "tempCnt")
        return [tuple(r) for r in slots.collect()], [tuple(r) for r in hourly_rollup_of(report).collect()]

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = run()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert str(in_utc) == str(elsewhere)


def test_rollup_does_not_depend_on_input_partitioning(spark):
    """The pairwise fold is ordered by time, so shuffling its input changes nothing."""
    readings, registry = _edge_inputs(spark)
    report = compute_slot_report(readings, registry, "2020-01-01T00:00:00", "2020-01-01T02:00:00")
    base = [tuple(r) for r in hourly_rollup_of(report).collect()]
    for parts in (1, 3, 7):
        shuffled = [tuple(r) for r in hourly_rollup_of(report.repartition(parts)).collect()]
        assert str(shuffled) == str(base)


def test_hot_key_split_join_keeps_every_match(spark, sf001):
    """Spreading hot keys over salted join keys changes no row of the literal join."""
    from pyspark.sql import functions as F

    from slotwise.operators.joins import KEYS, hot_keys, registry_weights, split_hot_join

    readings = spark.read.parquet(f"{sf001}/readings.parquet")
    registry = spark.read.parquet(f"{sf001}/sensor_registry.parquet")
    hot = hot_keys(readings, share=0.02, fraction=0.5)
    assert ("GW-0001", "100") in hot
    weights = registry_weights(registry, extra=("channel_type", "location"))
    split = split_hot_join(readings, weights, hot, splits=7)
    plain = readings.join(weights, KEYS, "inner")
    assert split.count() == plain.count()
    assert split.exceptAll(plain.select(*split.columns)).count() == 0
    per_salt = readings.where(F.col("sensor_id") == "GW-0001").select(
        F.pmod(F.xxhash64("date", "temperature"), F.lit(7)).alias("s")
    ).distinct().count()
    assert per_salt == 7
