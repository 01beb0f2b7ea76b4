"""Time spine and gap filling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.timeutil import MICROS, floor_to


def time_spine(spark: SparkSession, start_us: int, end_us: int, seconds: int, name: str = "timeSlotStart") -> DataFrame:
    """One row per slot from the slot holding ``start`` through the one holding ``end``.

    Slots are epoch-aligned and floor division is used, so bounds before 1970
    align the same way as later ones.
    """
    step = seconds * MICROS
    lo = floor_to(start_us, seconds)
    hi = floor_to(end_us, seconds)
    return spark.range(lo, hi + step, step).select(F.timestamp_micros("id").alias(name))


#: What a slot without any data shows.
EMPTY_SLOT = {"location": "", "tempMin": 0.0, "tempMax": 0.0, "tempAvg": 0.0, "tempCnt": 0, "presence": False, "presenceCnt": 0}


def gap_fill(data_rows: DataFrame, slots: DataFrame, placeholder: dict | None = None) -> DataFrame:
    """Every data row, and one placeholder for each of ``slots`` that has none.

    ``slots`` holds the key columns of a slot. The placeholder's other columns
    have the given values, or null. Data rows must differ from each other, as
    rows grouped by slot and location do.

    Every data row leaves a mark that its slot has data. A task reduces its
    marks to one per slot before they meet the slot's placeholder, so the
    statistics are computed once, and neither a slot's locations nor its marks
    ever come together in one task.
    """
    columns, keys = data_rows.columns, slots.columns
    blank = {c: F.lit((placeholder or {}).get(c)).cast(data_rows.schema[c].dataType) for c in columns if c not in keys}
    empty = [blank[c].alias(c) if c in blank else F.col(c) for c in columns]
    own, filled = F.lit(True), F.lit(True)
    row = F.struct(*columns, own.alias("_own"), filled.alias("_filled"))
    mark = F.struct(*empty, (~own).alias("_own"), filled.alias("_filled"))
    marked = data_rows.select(F.inline(F.array(row, mark)))
    candidates = slots.select(*empty, (~own).alias("_own"), (~filled).alias("_filled"))
    reduced = marked.unionByName(candidates).groupBy(*columns, "_own").agg(F.max("_filled").alias("_filled"))
    return reduced.where(F.col("_own") | ~F.col("_filled")).select(*columns)
