"""slotwise: sensor time-series rollups on Spark.

Readings from building sensors are joined to a sensor registry, reduced to
per-location statistics in fixed time slots, gap-filled so every slot of a
range appears, and merged into coarser (hourly, daily) rollups. CSV and JSON
line sources are parsed and validated with built-in Spark expressions, and
file jobs write JSON lines atomically enough to be rerun safely.

Every operator is a plain function from DataFrame(s) to DataFrame, so it can be
composed with ``DataFrame.transform`` and runs unchanged on a laptop or a
cluster.
"""

from slotwise.schemas import (
    HOURLY_OUTPUT_SCHEMA,
    READINGS_SCHEMA,
    REGISTRY_SCHEMA,
    SLOT_RECORD_SCHEMA,
    SLOT_REPORT_SCHEMA,
)

__all__ = [
    "HOURLY_OUTPUT_SCHEMA",
    "READINGS_SCHEMA",
    "REGISTRY_SCHEMA",
    "SLOT_RECORD_SCHEMA",
    "SLOT_REPORT_SCHEMA",
]
