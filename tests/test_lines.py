"""CSV and slot-JSON line rules against plain-Python statements of them."""

from __future__ import annotations

import math
import os

import pandas as pd
import pytest
from slotwise.sources import csv_lines
from tests import brute


def _lines(spark, rows, cols=("line_id", "file_name", "line_no", "line")):
    return spark.createDataFrame(rows, list(cols))


def test_registry_line_rules_on_hand_made_lines(spark):
    # Made-up registry lines covering each rule.
    rows = [
        (1, "f.csv", 1, "S1,100,temperature,Hall 1\r"),
        (2, "f.csv", 2, 'S2,200,battery,"Hall 2, annex"\r'),
        (3, "f.csv", 3, " S3,300,presence,Lab \r"),
        (4, "f.csv", 4, "\r"),
        (5, "f.csv", 5, "S5,100,temperature"),
        (6, "f.csv", 6, "S6,100,temperature,Yard,spare"),
        (7, "f.csv", 7, ",100,temperature,Yard"),
        (8, "f.csv", 8, "S8,300,,"),
        (9, "f.csv", 9, "sensor_id,channel_id,channel_type,location"),
    ]
    lines = _lines(spark, rows)
    parsed = {r.line_no: tuple(r)[2:] for r in csv_lines.parse_registry(lines.drop("line_id")).collect()}
    assert parsed[2] == ("S2", "200", "battery", "Hall 2, annex")
    assert parsed[3] == (" S3", "300", "presence", "Lab ")
    assert 4 not in parsed
    assert parsed[5] == ("S5", "100", "temperature", None)
    assert parsed[6] == ("S6", "100", "temperature", "Yard")
    assert parsed[8] == ("S8", "300", None, None)
    assert parsed[9] == ("sensor_id", "channel_id", "channel_type", "location")
    bad = {r.line_id for r in csv_lines.registry_quarantine(lines).collect()}
    assert bad == {4, 5, 6, 7}
    good = {r.line_no for r in csv_lines.good_registry(lines).collect()}
    assert good == {1, 2, 3, 8, 9}


def test_readings_line_rules_on_hand_made_lines(spark):
    # Made-up readings lines covering each time and value spelling.
    rows = [
        (1, "r.csv", 1, "S1,100,2026-03-01T00:14:59,20.5\r"),
        (2, "r.csv", 2, "S1,100,2026-03-01 00:14:59.123, 20.5"),
        (3, "r.csv", 3, "S1,100,2026-03-01T00:14:59.123456Z,NaN"),
        (4, "r.csv", 4, "S1,100,01/03/2026 00:14,20.5"),
        (5, "r.csv", 5, "S1,100,2026-03-01T00:14:59,n/a"),
        (6, "r.csv", 6, "S1,100,2026-03-01T00:14:59,"),
        (7, "r.csv", 7, '"S1",100,2026-03-01T01:14:59+01:00,1e1'),
        (8, "r.csv", 8, "sensor_id,channel_id,date,temperature"),
        (9, "r.csv", 9, ""),
        (10, "r.csv", 10, "S1 ,100,2026-03-01T00:00:00,1,extra"),
    ]
    lines = _lines(spark, rows)
    parsed = {r.line_no: r for r in csv_lines.parse_readings(lines.drop("line_id")).collect()}
    assert parsed[1].date.isoformat() == "2026-03-01T00:14:59"
    assert parsed[2].date.isoformat() == "2026-03-01T00:14:59.123000" and parsed[2].temperature == 20.5
    assert math.isnan(parsed[3].temperature)
    assert parsed[4].date is None and parsed[4].temperature == 20.5
    assert parsed[5].temperature is None and parsed[6].temperature is None
    assert parsed[7].sensor_id == "S1" and parsed[7].date.isoformat() == "2026-03-01T00:14:59"
    assert parsed[7].temperature == 10.0
    assert parsed[8].date is None and parsed[8].temperature is None
    assert 9 not in parsed
    assert parsed[10].sensor_id == "S1 "
    bad = {r.line_id for r in csv_lines.readings_quarantine(lines).collect()}
    assert bad == {4, 5, 8, 9, 10}


def _brute_readings(pdf):
    bad, good = set(), {}
    for r in pdf.itertuples():
        text = brute.strip_cr(r.line)
        if text.strip() == "":
            bad.add(r.line_id)
            continue
        f = brute.csv_fields(text)
        f4 = [None if x == "" else x for x in (f + [None] * 4)[:4]]
        when, value = brute.parse_time(f4[2]), brute.parse_number(f4[3])
        if len(f) != 4 or f4[0] is None or f4[1] is None or when is None or (f4[3] is not None and value is None):
            bad.add(r.line_id)
        good[(r.file_name, r.line_no)] = (f4[0], f4[1], when, value)
    return bad, good


def _same(a, b):
    return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isnan(x) and math.isnan(y))
               for x, y in zip(a, b))
