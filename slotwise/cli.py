"""Command-line jobs.

    python -m slotwise.cli slot-report REGISTRY_CSV READINGS_CSV START END OUT
    python -m slotwise.cli hourly SLOT_JSON_FOLDER OUT
    python -m slotwise.cli backfill-days REGISTRY_CSV READINGS_CSV FIRST_DAY LAST_DAY OUT

START and END are ISO local times read as UTC (e.g. 2026-03-01T00:00:00);
days are ISO dates. Each job replaces its output folder. The session comes
from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import sys
from datetime import date

from pyspark.sql import SparkSession

from slotwise.plans import jobs
from slotwise.sources import csv_lines, slot_json


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="slotwise")
    sub = parser.add_subparsers(dest="job", required=True)
    slot = sub.add_parser("slot-report", help="CSV files to the gap-filled 15-minute slot report (JSON lines)")
    slot.add_argument("registry")
    slot.add_argument("readings")
    slot.add_argument("start")
    slot.add_argument("end")
    slot.add_argument("out")
    hourly = sub.add_parser("hourly", help="a slot-report JSON folder to the hourly rollup (JSON lines)")
    hourly.add_argument("slots")
    hourly.add_argument("out")
    days = sub.add_parser("backfill-days", help="the slot report of each UTC day into OUT/day=..., resumable")
    days.add_argument("registry")
    days.add_argument("readings")
    days.add_argument("first_day")
    days.add_argument("last_day")
    days.add_argument("out")
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command-line job; returns the process exit code."""
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"slotwise-{args.job}").getOrCreate()
    try:
        if args.job == "slot-report":
            jobs.slot_report_job(spark, args.registry, args.readings, args.start, args.end, args.out)
        elif args.job == "hourly":
            jobs.hourly_rollup_job(spark, args.slots, args.out)
        else:
            registry = csv_lines.read_registry_csv(spark, args.registry)
            readings = csv_lines.read_readings_csv(spark, args.readings)
            written = jobs.backfill_slot_report_by_day(
                readings, registry, date.fromisoformat(args.first_day), date.fromisoformat(args.last_day), args.out
            )
            print(f"wrote {len(written)} day(s)")
    except slot_json.BadSlotLine as err:
        print(str(err), file=sys.stderr)
        return 2
    except ValueError as err:
        print(str(err), file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
