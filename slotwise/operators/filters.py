"""Row filters on readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.timeutil import instant


def time_range_filter(readings: DataFrame, start_us: int, end_us: int, col: str = "date") -> DataFrame:
    """Keep rows with ``start < col < end``; both bounds exclusive, null never kept.

    The bounds are literals on the raw time column, so Catalyst pushes both
    comparisons into the Parquet scan and row groups outside the range are
    skipped.
    """
    c = F.col(col)
    return readings.where((c > instant(start_us)) & (c < instant(end_us)))


def keyed(readings: DataFrame) -> DataFrame:
    """Drop readings whose sensor or channel id is null; they can never join."""
    return readings.where(F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull())
