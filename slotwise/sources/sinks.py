"""JSON-lines sinks and committed-folder readers.

Sinks write with Spark's ``overwrite`` mode, so a target folder is replaced as
a whole, and Spark's output committer writes the ``_SUCCESS`` marker only once
every task has committed. Readers here refuse a folder without that marker,
so the output of a stopped run is never taken for a complete one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions.timeutil import epoch_micros, wallclock_text
from slotwise.schemas import SLOT_FIELDS

# Slot-report JSON as written by the slot job: time as printed text.
SLOT_JSON_SCHEMA = T.StructType(
    [
        T.StructField("timeSlotStart", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("tempMin", T.DoubleType()),
        T.StructField("tempMax", T.DoubleType()),
        T.StructField("tempAvg", T.DoubleType()),
        T.StructField("tempCnt", T.LongType()),
        T.StructField("presence", T.BooleanType()),
        T.StructField("presenceCnt", T.IntegerType()),
    ]
)

HOURLY_JSON_SCHEMA = T.StructType(
    [
        T.StructField("timeSlotStart", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("tempMin", T.DoubleType()),
        T.StructField("tempMax", T.DoubleType()),
        T.StructField("tempAvg", T.DoubleType()),
        T.StructField("tempCnt", T.DoubleType()),
        T.StructField("presence", T.BooleanType()),
        T.StructField("presenceCnt", T.DoubleType()),
    ]
)


class IncompleteOutput(RuntimeError):
    """A folder has no commit marker: it is missing or a run did not finish."""


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a committed Spark output (its ``_SUCCESS`` marker)."""
    try:
        spark.read.text(path.rstrip("/") + "/_SUCCESS").limit(1).collect()
        return True
    except AnalysisException:
        return False


def require_committed(spark: SparkSession, path: str) -> None:
    """Raise :class:`IncompleteOutput` unless ``path`` holds a committed output."""
    if not is_committed(spark, path):
        raise IncompleteOutput(f"{path} has no commit marker; its run is missing or did not finish")


def slot_json_frame(report: DataFrame, keep: tuple[str, ...] = (), zone: str = "UTC") -> DataFrame:
    """Slot-report rows as written to JSON: local ``yyyy-MM-ddTHH:mm:ss`` of ``zone`` without offset."""
    dtype = report.schema["timeSlotStart"].dataType
    start = F.col("timeSlotStart") if zone == "UTC" else F.from_utc_timestamp("timeSlotStart", zone)
    return report.select(
        *keep,
        wallclock_text(epoch_micros(start, dtype)).alias("timeSlotStart"),
        *[c for c in SLOT_FIELDS if c != "timeSlotStart"],
    )


def write_json_lines(
    df: DataFrame,
    path: str,
    order_by: list[str],
    single_file: bool = True,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Write ``df`` as JSON lines replacing ``path``; null fields are written.

    ``options`` are passed on to Spark's JSON writer (such as ``compression``).

    With ``single_file`` the rows go to one output file (one per partition
    folder when ``partition_by`` is given), in ``order_by`` order. That last
    step runs in as many tasks as there are output files; without it the
    rows are range-partitioned and each part file holds one ordered range.
    """
    parts = partition_by or []
    if single_file:
        out = (df.repartition(*parts) if parts else df.repartition(1)).sortWithinPartitions(*parts, *order_by)
    else:
        out = df.orderBy(*parts, *order_by)
    writer = out.write.mode("overwrite").option("ignoreNullFields", "false").options(**(options or {}))
    if parts:
        writer = writer.partitionBy(*parts)
    writer.json(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Records of a committed JSON-lines folder, read with a fixed schema."""
    require_committed(spark, path)
    return spark.read.schema(schema).json(path)
