"""Session helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` or the SparkContext's checkpoint
    directory; there is no fallback to a machine-local folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder."""
    return f"{shared_dir(spark)}/slotwise-{name}-{uuid.uuid4().hex[:12]}"


#: Keeps the state of streams in files beside the executors' heap, within a fixed share of memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session chose a state store itself.

    A stream takes its settings when it starts, so the session has its own back afterwards.
    """
    provider = next(iter(STATE_ON_DISK))
    chosen = spark.conf.get(provider)
    default = chosen.endswith(".HDFSBackedStateStoreProvider")
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK} if default else {}
    try:
        for name in before:
            spark.conf.set(name, STATE_ON_DISK[name])
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
