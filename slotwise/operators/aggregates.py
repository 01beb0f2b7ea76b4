"""Mergeable statistics over readings.

Per group the partial state is ``(_min, _max, _sum, _cnt, _rows)``: Spark's
``min``/``max`` (NaN ranks above every number, so a NaN wins ``max`` and loses
``min`` unless every value is NaN), the sum and count of non-null values, and
the number of rows including null values. Every field merges by min, max or
sum, so the state is built map-side and combined after the shuffle, and a
registry multiplicity ``m`` scales ``_sum``, ``_cnt`` and ``_rows`` without
repeating rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.timeutil import bucket_start
from slotwise.operators.filters import keyed, time_range_filter
from slotwise.operators.joins import (
    KEYS,
    dealt,
    join_weights,
    registry_weights,
    small_enough_to_broadcast,
)


def partial_stats(
    df: DataFrame,
    keys: list,
    value: Column | None = None,
    weight: str | None = None,
    counts: dict | None = None,
) -> DataFrame:
    """Partial statistics of ``value`` per ``keys``, each row weighted by ``weight``.

    ``counts`` maps output names to row predicates; each becomes a weighted
    count of the rows where the predicate holds.
    """
    v = F.col("temperature") if value is None else value
    w = F.col(weight) if weight else F.lit(1).cast("long")
    extra = [
        F.sum(F.when(pred, w).otherwise(F.lit(0))).cast("long").alias(name)
        for name, pred in (counts or {}).items()
    ]
    return df.groupBy(*keys).agg(
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        F.sum(v * w).alias("_sum"),
        F.sum(F.when(v.isNotNull(), w).otherwise(F.lit(0))).cast("long").alias("_cnt"),
        F.sum(w).cast("long").alias("_rows"),
        *extra,
    )


def merge_partials(df: DataFrame, keys: list, weight: str | None = None, counts: tuple = ()) -> DataFrame:
    """Combine partial statistics per ``keys``, scaling the additive parts by ``weight``."""
    w = F.col(weight) if weight else F.lit(1).cast("long")
    return df.groupBy(*keys).agg(
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
        F.sum(F.col("_sum") * w).alias("_sum"),
        F.sum(F.col("_cnt") * w).cast("long").alias("_cnt"),
        F.sum(F.col("_rows") * w).cast("long").alias("_rows"),
        *[F.sum(F.col(name) * w).cast("long").alias(name) for name in counts],
    )


def mean() -> Column:
    """Mean of the non-null values, null when there are none (never divides by zero)."""
    return F.when(F.col("_cnt") > 0, F.col("_sum") / F.col("_cnt"))


def counted_readings(readings: DataFrame, start_us: int, end_us: int, seconds: int) -> DataFrame:
    """Readings strictly inside the bounds with both ids set, tagged with their slot."""
    return keyed(time_range_filter(readings, start_us, end_us)).withColumn(
        "slot", bucket_start("date", seconds)
    )


def located_partials(
    readings: DataFrame,
    registry: DataFrame,
    start_us: int,
    end_us: int,
    seconds: int,
    value: Column | None = None,
    counts: dict | None = None,
    empty_for_null: bool = False,
    max_broadcast_rows: int | None = None,
) -> DataFrame:
    """Partial statistics per epoch-aligned slot of ``seconds`` and location.

    Counted readings are those strictly inside the bounds that match a
    registry row on sensor and channel; each counts once per matching
    registry row. With ``empty_for_null`` a null location and '' are one
    location, ''. Output columns: ``slot``, ``location``, the partial state and
    the ``counts``.

    Plan: when the registry passes its size check, readings are joined
    map-side to the broadcast registry weights and aggregated once per slot
    and location. Otherwise readings are dealt and reduced per sensor, channel and
    slot (which spreads a hot sensor's rows over tasks by slot), then
    shuffle-joined to the weights and merged.
    """
    v = F.col("temperature") if value is None else value
    rows = counted_readings(readings, start_us, end_us, seconds).select(
        *KEYS, "slot", v.alias("_value"), *[pred.alias(f"_p_{name}") for name, pred in (counts or {}).items()]
    )
    preds = {name: F.col(f"_p_{name}") for name in (counts or {})}
    reg = registry
    if empty_for_null:
        reg = registry.withColumn("location", F.coalesce(F.col("location"), F.lit("")))
    weights = registry_weights(reg)
    group = ["slot", "location"]
    if small_enough_to_broadcast(registry, max_broadcast_rows):
        joined = join_weights(rows, weights, broadcast=True)
        return partial_stats(joined, group, F.col("_value"), weight="m", counts=preds)
    per_sensor = partial_stats(dealt(rows, *KEYS, "slot"), [*KEYS, "slot"], F.col("_value"), counts=preds)
    joined = join_weights(per_sensor, weights, broadcast=False)
    return merge_partials(joined, group, weight="m", counts=tuple(preds))


def slot_stats_columns() -> list:
    """Slot statistics as the slot report computes them, before gap filling.

    tempMin is the smallest non-NaN value (0 when every non-null value is
    NaN, null when every value is null); tempMax and tempAvg are the maximum
    and mean (NaN if any value is NaN, 0 when every value is null); tempCnt is
    the number of non-null values.
    """
    return [
        F.nanvl(F.col("_min"), F.lit(0.0)).alias("tempMin"),
        F.coalesce(F.col("_max"), F.lit(0.0)).alias("tempMax"),
        F.coalesce(mean(), F.lit(0.0)).alias("tempAvg"),
        F.col("_cnt").alias("tempCnt"),
    ]


def true_stats_columns() -> list:
    """Plain statistics: NaN ranks above numbers, null when no value is non-null."""
    return [
        F.col("_min").alias("tempMin"),
        F.col("_max").alias("tempMax"),
        mean().alias("tempAvg"),
    ]
