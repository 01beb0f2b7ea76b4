"""File jobs: CSV to slot JSON to hourly JSON, reruns, failures, per-day backfill."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from slotwise.plans.rollups import hourly_rollup_of
from slotwise.plans.slot_report import compute_slot_report
from slotwise.sources import csv_lines, sinks

# Made-up registry and readings files for the jobs.
REGISTRY_CSV = "A,100,temperature,Hall \r\nB,100,temperature,Lab\r\nC,100,temperature,\r\nD,100,temperature,Yard\r\nD,100,temperature,Yard"
READINGS_CSV = "\n".join(
    [
        "A,100,2020-01-01T00:00:00,999",
        "A,100,2020-01-01T00:05:00,10",
        "A,100,2020-01-01 00:15:00.000,20",
        "A,100,2020-01-01T00:30:00Z,30",
        "A,100,2020-01-01T00:45:00, 35",
        "A,100,2020-01-01T00:59:59,45",
        "B,100,2020-01-01T00:05:00,",
        "D,100,2020-01-01T00:20:00,5",
        "C,100,2020-01-01T01:20:00,8",
        "A,100,2020-01-01T01:35:00,NaN",
        "B,100,2020-01-01T01:35:00,NaN",
        "B,100,2020-01-01T01:36:00,1",
        "A,100,01/01/2020 01:40,7",
        "A,100,2020-01-01T02:00:00,999",
        "",
    ]
)
START, END = "2020-01-01T00:00:00", "2020-01-01T02:00:00"


@pytest.fixture
def csv_dirs(scratch_dir):
    reg = os.path.join(scratch_dir, "registry")
    rd = os.path.join(scratch_dir, "readings")
    os.makedirs(reg)
    os.makedirs(rd)
    with open(os.path.join(reg, "ds1.csv"), "w", newline="") as fh:
        fh.write(REGISTRY_CSV)
    with open(os.path.join(rd, "ds2.csv"), "w", newline="") as fh:
        fh.write(READINGS_CSV)
    return reg, rd, scratch_dir


def _in_memory(spark, reg, rd):
    registry = csv_lines.parse_registry(csv_lines.read_lines(spark, reg)).drop("file_name")
    readings = csv_lines.parse_readings(csv_lines.read_lines(spark, rd)).drop("file_name")
    return compute_slot_report(readings, registry, START, END)


def test_command_line_jobs(spark, csv_dirs):
    from slotwise import cli

    reg, rd, scratch = csv_dirs
    slots, hours = os.path.join(scratch, "cli-slots"), os.path.join(scratch, "cli-hours")
    assert cli.main(["slot-report", reg, rd, START, END, slots]) == 0
    assert cli.main(["hourly", slots, hours]) == 0
    hourly = sinks.read_json_lines(spark, hours, sinks.HOURLY_JSON_SCHEMA)
    expected = hourly_rollup_of(_in_memory(spark, reg, rd))
    assert str(sorted(map(tuple, hourly.collect()), key=str)) == str(sorted(map(tuple, expected.collect()), key=str))
    assert cli.main(["slot-report", reg, rd, END, START, os.path.join(scratch, "never")]) == 1
    assert not os.path.exists(os.path.join(scratch, "never"))
