"""Plain-Python statements of the line rules, used to check the Spark versions."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from datetime import datetime, timezone

SLOT_FIELDS = ["timeSlotStart", "location", "tempMin", "tempMax", "tempAvg", "tempCnt", "presence", "presenceCnt"]
NUMERIC = {"tempMin", "tempMax", "tempAvg", "tempCnt", "presenceCnt"}


def csv_fields(line: str) -> list:
    return next(csv.reader(io.StringIO(line), quotechar='"', skipinitialspace=False))


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def parse_time(text):
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?)(Z|[+-]\d{2}:?\d{2})?", text)
    if not m:
        return None
    zone = m.group(3) or "Z"
    if zone == "Z":
        zone = "+00:00"
    try:
        value = datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{zone}")
    except ValueError:
        return None
    return value.astimezone(timezone.utc).replace(tzinfo=None)


def parse_number(text):
    if text is None:
        return None
    if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
        return float(text.strip())
    if text.strip() == "NaN":
        return float("nan")
    return None


def good_slot_line(line: str) -> bool:
    try:
        obj = json.loads(line, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    if any(k not in SLOT_FIELDS for k in obj):
        return False
    ts = obj.get("timeSlotStart")
    if not isinstance(ts, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", ts):
        return False
    try:
        datetime.fromisoformat(ts)
    except ValueError:
        return False
    for k in NUMERIC:
        v = obj.get(k)
        if v is None or isinstance(v, bool):
            if isinstance(v, bool):
                return False
            continue
        if isinstance(v, str):
            if v not in ("NaN", "Infinity", "-Infinity"):
                return False
        elif not isinstance(v, (int, float)):
            return False
    p = obj.get("presence")
    if p is not None and not isinstance(p, bool):
        return False
    return not any(isinstance(v, (dict, list)) for v in obj.values())


def slot_number(v):
    if v is None:
        return None
    if isinstance(v, str):
        return {"NaN": math.nan, "Infinity": math.inf, "-Infinity": -math.inf}[v]
    return float(v)
