"""Schemas, time zones and writer options given by the caller."""

from __future__ import annotations

import glob
from slotwise.sources import csv_lines


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "line string")


def test_any_schema_binds_fields_by_position(spark):
    lines = _lines(spark, ['a,7,2026-03-01,true,"x,y",more', "b,7.5,soon,maybe", "", "c\r", "c\r", '" d",+8,,false,'])
    rows = csv_lines.parse_with_schema(lines, "who string, n long, day date, ok boolean, who2 string")
    assert rows.columns == ["who", "n", "day", "ok", "who2"]
    got = sorted((r[0], r[1], r[2] and r[2].isoformat(), r[3], r[4]) for r in rows.collect())
    assert got == [
        (" d", 8, None, False, None),
        ("a", 7, "2026-03-01", True, "x,y"),
        ("b", None, None, None, None),
        ("c", None, None, None, None),
        ("c", None, None, None, None),
    ]
