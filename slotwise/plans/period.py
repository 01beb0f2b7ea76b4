"""The standard observation period of the reports."""

from slotwise.functions.timeutil import parse_instant

START = "2026-03-01T00:00:00"
END = "2026-04-01T00:00:00"

START_US = parse_instant(START)
END_US = parse_instant(END)
