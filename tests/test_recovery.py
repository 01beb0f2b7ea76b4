"""Long lines, failed runs, and repeated runs of jobs, batches and streams. All lines and readings are made up here."""

from __future__ import annotations

import json
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.csvline import field_count
from slotwise.plans.deliveries import DeliveredReports
from slotwise.plans.incremental import SlotReportTable
from slotwise.plans.rollups import hourly_rollup_of
from slotwise.plans.slot_report import compute_slot_report
from slotwise.session import state_on_disk
from tests.compare import assert_same_rows
from tests.test_plans import formatted_plan

START, END = "2026-03-01T00:00:00", "2026-03-02T00:00:00"


def _record(**changed) -> str:
    record = {"timeSlotStart": "2026-03-01T00:15:00", "location": "Hall", "tempMin": 1.0, "tempMax": 3.0, "tempAvg": 2.0,
              "tempCnt": 2, "presence": True, "presenceCnt": 1}
    return json.dumps(record | changed)


def _lines(spark, rows):
    return spark.createDataFrame([(k, run, line) for k, (run, line) in enumerate(rows)], "line_id long, run_id string, line string")


def test_fields_of_a_line_with_many_quotes(spark):
    lines = ['"a,b",' * 100_000 + "c", 'a,"b,c', "a,b", '"a""b",c', ""]
    rows = spark.createDataFrame(list(enumerate(lines)), "k int, line string").select("k", field_count(F.col("line")).alias("n"))
    assert [r.n for r in rows.orderBy("k").collect()] == [100_001, 2, 2, 2, 1]


def _tables(spark, hours):
    registry = spark.createDataFrame([("A", "100", "temperature", "Hall")], "sensor_id string, channel_id string, channel_type string, location string")
    rows = [("A", "100", f"2026-03-01 {h:02}:{m:02}:00", float(h + m)) for h in hours for m in (5, 20, 35, 50)]
    readings = spark.createDataFrame(rows, "sensor_id string, channel_id string, date string, temperature double")
    return registry, readings.withColumn("date", F.col("date").cast("timestamp"))


def test_a_repeated_batch_changes_nothing(spark, scratch_dir):
    registry, readings = _tables(spark, range(1, 9))
    table = SlotReportTable(spark, registry, START, END, scratch_dir + "/table")
    table.create()
    assert table.apply(readings, "first") and table.apply(readings, "first") == []
    assert table.apply(_tables(spark, [10])[1], "second") and table.apply(readings, "first") == []
    expected = compute_slot_report(_tables(spark, [*range(1, 9), 10])[1], registry, START, END)
    assert table.report().collect() == expected.collect()


def test_deliveries_count_each_file_once(spark, scratch_dir):
    registry, first = _tables(spark, range(1, 4))
    second = _tables(spark, [3, 9])[1]
    a, b = first.withColumn("file_name", F.lit("a.csv")), second.withColumn("file_name", F.lit("b.csv"))
    reports = DeliveredReports(spark, registry, START, END, scratch_dir + "/reports")
    assert reports.deliver(a) and not reports.deliver(a)
    before = reports.hourly_report().collect()
    # What a delivery leaves that stopped before its end: a version that no file belongs to.
    spark.read.parquet(scratch_dir + "/reports/hours/version=1").limit(3).write.parquet(scratch_dir + "/reports/hours/version=2")
    assert reports.hourly_report().collect() == before
    assert reports.deliver(a.unionByName(b))
    expected = compute_slot_report(first.unionByName(second), registry, START, END)
    assert_same_rows(reports.slot_report(), expected)
    assert_same_rows(reports.hourly_report(), hourly_rollup_of(expected))
    refreshed = spark.read.parquet(scratch_dir + "/reports/slots/version=2")
    assert {r[0] for r in refreshed.select(F.hour("hour")).collect()} == {3, 9}


def test_versions_before_a_whole_one_are_not_read(spark, scratch_dir):
    hours = [1, 5, 3, 5, 9]
    registry, _ = _tables(spark, hours)
    reports = DeliveredReports(spark, registry, START, END, scratch_dir + "/reports", whole_every=3)
    parts = [_tables(spark, [hour])[1].withColumn("file_name", F.lit(f"{k}.csv")) for k, hour in enumerate(hours)]
    for part in parts:
        assert reports.deliver(part)
    expected = compute_slot_report(reduce(DataFrame.unionByName, parts).drop("file_name"), registry, START, END)
    assert_same_rows(reports.slot_report(), expected)
    assert_same_rows(reports.hourly_report(), hourly_rollup_of(expected))
    written = spark.read.parquet(scratch_dir + "/reports/written").groupBy("version").count().collect()
    assert {r.version: r["count"] for r in written} == {1: 25, 2: 1, 3: 1, 4: 25, 5: 1}
    assert re.search(r"PartitionFilters: .*version#\d+ >= 4", formatted_plan(reports.slot_report()))


def test_streams_keep_state_on_disk_and_leave_the_session_as_it_was(spark):
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    with state_on_disk(spark):
        assert spark.conf.get(name).endswith("RocksDBStateStoreProvider")
    assert spark.conf.get(name) == before
