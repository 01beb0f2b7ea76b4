"""Joining readings to the sensor registry.

A reading counts once per registry row with the same ``sensor_id`` and
``channel_id`` (exact text, nulls never match). Repeated registry rows are
therefore folded into a multiplicity before any join: the registry becomes
``(sensor_id, channel_id, location, m)``, so a block of copies in the registry
can neither blow up the join nor skew one of its tasks.

Broadcasting is used only after the registry's rows and bytes have been checked
against their bounds; above them the plan pre-aggregates readings per sensor, channel
and slot and uses a shuffle join, whose inputs are then
bounded per key by the number of slots and locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest registry (in raw rows) that is broadcast to every task. Raw rows
# bound the deduplicated weights table from above. A session can change it
# with the setting below.
BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_ROWS_SETTING = "slotwise.registry.broadcastMaxRows"
# Largest text of such a registry, since locations are free text of any length.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024

KEYS = ["sensor_id", "channel_id"]


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting beyond)."""
    return df.limit(max_rows + 1).count() <= max_rows


def registry_weights(registry: DataFrame, extra: tuple[str, ...] = ("location",)) -> DataFrame:
    """Registry folded to distinct ``(sensor_id, channel_id, *extra)`` with multiplicity ``m``."""
    return (
        registry.where(F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull())
        .groupBy(*KEYS, *extra)
        .agg(F.count(F.lit(1)).alias("m"))
    )


def small_enough_to_broadcast(registry: DataFrame, max_rows: int | None = None) -> bool:
    """Whether the registry passes the size check for a broadcast join.

    The bound is ``max_rows`` when given, else the session setting
    ``slotwise.registry.broadcastMaxRows``, else 500,000 rows. The ids,
    channel types and locations of these rows may take 128 MiB together.
    """
    if max_rows is None:
        setting = registry.sparkSession.conf.get(BROADCAST_MAX_ROWS_SETTING, None)
        max_rows = int(setting) if setting else BROADCAST_MAX_ROWS
    texts = [c for c in (*KEYS, "channel_type", "location") if c in registry.columns]
    size = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in texts), F.lit(0).cast("long"))
    # Sizes are taken before the limit, so that no text is shuffled to count it.
    found = registry.select(size.alias("size")).limit(max_rows + 1).agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= BROADCAST_MAX_BYTES


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt by ``keys`` to the session's number of shuffle partitions.

    For groups about as many as rows: combining those where they are read saves
    no shuffling, but fills a task's memory with the groups of a whole file
    split. Spark never merges partitions of a given number, so each
    task's share stays small.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def join_weights(readings: DataFrame, weights: DataFrame, broadcast: bool) -> DataFrame:
    """Inner equi-join of readings to registry weights on sensor and channel.

    Without ``broadcast`` both sides are shuffled. That has to be asked for: a
    registry's files are so much smaller than its rows that Spark would take
    them for a small table and send them to every task after all.
    """
    if broadcast:
        return readings.join(F.broadcast(weights), KEYS, "inner")
    return dealt(readings, *KEYS).join(dealt(weights, *KEYS).hint("merge"), KEYS, "inner")


# Hot-key splitting for the shuffle join: a key holding at least HOT_SHARE of
# a sample of the readings is spread over HOT_SPLITS join keys.
HOT_SAMPLE = 0.01
HOT_SHARE = 0.01
HOT_SPLITS = 32


def hot_keys(readings: DataFrame, share: float = HOT_SHARE, fraction: float = HOT_SAMPLE, seed: int = 17) -> list:
    """``(sensor_id, channel_id)`` pairs holding at least ``share`` of a sample of the readings.

    At most ``1 / share`` pairs can qualify, so the list brought to the
    driver has a fixed bound whatever the data size.
    """
    sample = readings.select(*KEYS).sample(fraction=fraction, seed=seed).where(
        F.col("sensor_id").isNotNull() & F.col("channel_id").isNotNull()
    )
    total = sample.count()
    if total == 0:
        return []
    hot = sample.groupBy(*KEYS).count().where(F.col("count") >= F.lit(share * total))
    return [(r["sensor_id"], r["channel_id"]) for r in hot.select(*KEYS).limit(int(1 / share) + 1).collect()]


def split_hot_join(readings: DataFrame, weights: DataFrame, hot: list, splits: int = HOT_SPLITS) -> DataFrame:
    """Shuffle join of readings to weights with each hot key spread over ``splits`` keys.

    Rows of a hot key take a salt from a hash of their time and value; the
    hot keys' weight rows (a handful each) are repeated once per salt. Other
    keys keep salt 0, so their join is unchanged.
    """
    if not hot:
        return readings.join(weights, KEYS, "inner")
    spark = readings.sparkSession
    hot_df = F.broadcast(spark.createDataFrame(hot, "sensor_id string, channel_id string").withColumn("_hot", F.lit(True)))
    salted = readings.join(hot_df, KEYS, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64("date", "temperature"), F.lit(splits))).otherwise(F.lit(0)),
    )
    spread = weights.join(hot_df, KEYS, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))).otherwise(
            F.array(F.lit(0).cast("long"))
        )),
    )
    return salted.drop("_hot").join(spread.drop("_hot"), [*KEYS, "_salt"], "inner").drop("_salt")


# Join keys that every sensor's rows are spread over where hot ones can't be looked up first.
SPLITS = 8


def spread_join(readings: DataFrame, weights: DataFrame, splits: int = SPLITS) -> DataFrame:
    """Shuffle join of readings to weights with every key spread over ``splits`` keys.

    For streams, which cannot be sampled for hot keys: a busy sensor's rows go
    to several tasks, at the price of ``splits`` copies of the weights, which
    are never gathered for a broadcast.
    """
    salts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long")))
    salted = readings.withColumn("_salt", F.pmod(F.xxhash64("date", "temperature"), F.lit(splits)))
    return salted.join(weights.withColumn("_salt", salts).hint("merge"), [*KEYS, "_salt"], "inner").drop("_salt")


def enrich(readings: DataFrame, registry: DataFrame, max_rows: int | None = None) -> DataFrame:
    """One row per reading and matching registry row, with location and channel type.

    This is the literal join: a reading matching two registry rows appears
    twice. Copies of a registry row are folded into a multiplicity before the
    join and the matches are repeated after it, so a block of copies never
    forms one huge key group inside the join. The registry is broadcast only
    when its size check passes; otherwise the shuffle join spreads each hot
    sensor-channel key (found in a sample of the readings) over several join
    keys, so no task receives a hot key's readings alone.
    """
    weights = registry_weights(registry, extra=("channel_type", "location"))
    if small_enough_to_broadcast(registry, max_rows):
        joined = readings.join(F.broadcast(weights), KEYS, "inner")
    else:
        joined = split_hot_join(readings, weights, hot_keys(readings))
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("m"))).alias("_copy")
    return joined.select(
        "sensor_id", "channel_id", "date", "temperature", "channel_type", "location", copies
    ).drop("_copy")
