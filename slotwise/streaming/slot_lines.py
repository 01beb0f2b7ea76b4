"""Routing slot-report JSON lines as they arrive: records on, bad lines aside.

Each line is checked alone (the quarantine rule of the batch reader), so the
stream holds no state. Every micro-batch writes its records and its bad lines
into folders named by the batch id, replacing them, so a batch replayed after
a restart rewrites the same folders and no line is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from slotwise.sources import slot_json

SLOT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def lines_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Slot-report lines ``(line_id, run_id, line)`` arriving as Parquet files under ``source``."""
    reader = spark.readStream.schema(SLOT_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_routing(stream: DataFrame, checkpoint: str, records_dir: str, quarantine_dir: str) -> StreamingQuery:
    """Start routing; records and quarantined lines land under ``batch=<id>`` folders."""

    def route(batch: DataFrame, batch_id: int) -> None:
        checked = slot_json.check_lines(batch)
        slot_json.records(checked).write.mode("overwrite").parquet(f"{records_dir}/batch={batch_id}")
        bad = checked.where("NOT _good").select("line_id", "run_id", "line")
        bad.write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}")

    return (
        stream.writeStream.foreachBatch(route)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_routed(spark: SparkSession, folder: str) -> DataFrame:
    """All rows routed to ``folder`` so far (records or quarantined lines)."""
    return spark.read.parquet(folder).drop("batch")
