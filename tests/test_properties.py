"""Property tests: the slot report and hourly rollup against plain-Python versions of their rules."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from slotwise.plans.rollups import hourly_rollup_of
from slotwise.plans.slot_report import compute_slot_report
from slotwise.schemas import READINGS_SCHEMA, REGISTRY_SCHEMA
from tests.compare import rows_equal

START = datetime(2020, 1, 1, 0, 0)
END = datetime(2020, 1, 1, 2, 0)
SLOT = timedelta(minutes=15)

# Small alphabets so that keys collide, repeat, differ only by a space, or are null.
SENSORS = st.sampled_from(["A", "B", "A ", None])
CHANNELS = st.sampled_from(["100", "300", None])
LOCATIONS = st.sampled_from(["Hall", "hall", "Hall ", "", None])
VALUES = st.one_of(st.none(), st.just(float("nan")), st.floats(-50, 50, allow_nan=False).map(lambda v: round(v, 2)))
# Times from 15 minutes before the range to 15 minutes after, often on slot boundaries.
OFFSETS = st.one_of(
    st.integers(-900, 8100).map(lambda s: START + timedelta(seconds=s)),
    st.integers(-1, 9).map(lambda k: START + k * SLOT),
    st.none(),
)

registry_rows = st.lists(st.tuples(SENSORS, CHANNELS, st.just("temperature"), LOCATIONS), max_size=6)
reading_rows = st.lists(st.tuples(SENSORS, CHANNELS, OFFSETS, VALUES), max_size=25)


def slot_of(t: datetime) -> datetime:
    return START + ((t - START) // SLOT) * SLOT


def brute_report(readings, registry):
    groups: dict = {}
    for sensor, channel, when, value in readings:
        if when is None or not (START < when < END) or sensor is None or channel is None:
            continue
        for r_sensor, r_channel, _kind, location in registry:
            if r_sensor == sensor and r_channel == channel:
                groups.setdefault((slot_of(when), location), []).append(value)
    rows = []
    for (slot, location), values in groups.items():
        present = [v for v in values if v is not None]
        numbers = [v for v in present if not math.isnan(v)]
        has_nan = len(numbers) < len(present)
        t_min = min(numbers) if numbers else 0.0
        t_max = math.nan if has_nan else (max(present) if present else 0.0)
        t_avg = math.nan if has_nan else (sum(present) / len(present) if present else 0.0)
        rows.append((slot, location if location is not None else "", t_min, t_max, t_avg, len(present), True, 1))
    used = {slot for slot, _ in groups}
    slot = START
    while slot <= END:
        if slot not in used:
            rows.append((slot, "", 0.0, 0.0, 0.0, 0, False, 0))
        slot += SLOT
    return sorted(rows, key=lambda r: (r[0], r[1]))


def brute_hourly(report):
    groups: dict = {}
    for row in report:
        hour = row[0].replace(minute=0)
        groups.setdefault((hour, row[1]), []).append(row)
    out = []
    for (hour, location), rows in sorted(groups.items()):
        rows = sorted(rows, key=lambda r: (r[0], r[4]))
        numbers = [r[2] for r in rows if not math.isnan(r[2])]
        t_min = min(numbers) if numbers else math.nan
        t_max = math.nan if any(math.isnan(r[3]) for r in rows) else max(r[3] for r in rows)
        fold = rows[0][4]
        for r in rows[1:]:
            fold = (fold + r[4]) / 2
        out.append((hour.strftime("%Y-%m-%dT%H:%M"), location, t_min, t_max, fold,
                    float(sum(r[5] for r in rows)), any(r[6] for r in rows), float(sum(r[7] for r in rows))))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(readings=reading_rows, registry=registry_rows)
def test_slot_report_and_rollup_follow_their_rules(spark, readings, registry):
    r_df = spark.createDataFrame(readings, READINGS_SCHEMA)
    g_df = spark.createDataFrame(registry, REGISTRY_SCHEMA)
    report = compute_slot_report(r_df, g_df, START.isoformat(), END.isoformat())
    got = [tuple(r) for r in report.collect()]
    expected = brute_report(readings, registry)
    ok, message = rows_equal(got, expected)
    assert ok, message
    assert [r[:2] for r in got] == sorted(r[:2] for r in got)
    hourly = [tuple(r) for r in hourly_rollup_of(report).collect()]
    ok, message = rows_equal(hourly, brute_hourly(expected))
    assert ok, message
