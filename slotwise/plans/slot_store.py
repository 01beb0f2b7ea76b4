"""One slot table from overlapping slot-report runs.

Slot-report runs cover one to three days and overlap, so the same slot and
location can appear in several runs with different values. The store keeps,
for every slot, the rows of a single winning run:

* only runs whose every line is good are eligible (a run with a bad line is
  the output of a broken job);
* the winner of a slot is the newest eligible run holding that slot, newest
  meaning latest in folder order (largest ``line_id``);
* a run's repeated block of lines is stored once.

Taking whole slots from one run keeps each slot's placeholder and data rows
consistent; every slot and location therefore comes from a single run, named
in ``run_id``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotwise.functions.timeutil import epoch_micros, utc_day
from slotwise.operators.joins import has_at_most
from slotwise.schemas import SLOT_FIELDS
from slotwise.session import fresh_dir
from slotwise.sources import slot_json
from slotwise.sources.tables import table

# Eligible runs up to this count are broadcast to the record join.
RUNS_BROADCAST_MAX = 1_000_000


def _eligible_records(lines: DataFrame) -> DataFrame:
    """Records of the runs in ``lines`` whose every line is good, with the run's ``run_seq``."""
    checked = slot_json.check_lines(lines)
    runs = checked.groupBy("run_id").agg(
        F.max("line_id").alias("run_seq"), F.sum((~F.col("_good")).cast("long")).alias("_bad")
    )
    # One row per run: materialized once so sizing and joining it share one pass over the lines.
    eligible = runs.where(F.col("_bad") == 0).select("run_id", "run_seq").checkpoint()
    if has_at_most(eligible, RUNS_BROADCAST_MAX):
        eligible = F.broadcast(eligible)
    return slot_json.records(checked).join(eligible, "run_id")


def _winners(recs: DataFrame) -> DataFrame:
    """Rows of the newest run per slot; a slot's rows are its runs times its locations."""
    newest = F.max("run_seq").over(Window.partitionBy("timeSlotStart"))
    rows = recs.withColumn("_newest", newest).where(F.col("run_seq") == F.col("_newest")).drop("_newest")
    return rows.dropDuplicates(["run_id", *SLOT_FIELDS])


def _as_table(rows: DataFrame) -> DataFrame:
    ntz = rows.schema["timeSlotStart"].dataType
    return rows.orderBy("timeSlotStart", "location").select(
        F.timestamp_micros(epoch_micros("timeSlotStart", ntz)).alias("timeSlotStart"),
        "location",
        "tempMin",
        "tempMax",
        "tempAvg",
        F.col("tempCnt").cast("long").alias("tempCnt"),
        "presence",
        F.col("presenceCnt").cast("int").alias("presenceCnt"),
        "run_id",
    )


def merge_runs(lines: DataFrame) -> DataFrame:
    """The slot table from ``(run_id, line_id, line)`` of many runs."""
    return _as_table(_winners(_eligible_records(lines)))


class SlotStore:
    """A slot table at ``path``, partitioned by UTC day, merged run batch by run batch.

    Each batch holds whole runs (all lines of a folder). Its eligible records
    compete with the stored rows of the days it touches only: per slot the
    newest run wins, its rows replace the slot's rows, and those days are
    checkpointed and rewritten with dynamic partition overwrite. Because the
    newest run is the one with the largest line id wherever it comes from,
    applying runs in several batches, in any order, gives the same table as
    merging them all at once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _stored(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path)
        except AnalysisException:
            return None

    def upsert(self, lines: DataFrame) -> int:
        """Merge a batch of whole runs; returns the number of days rewritten."""
        recs = _winners(_eligible_records(lines))
        recs = recs.withColumn("day", utc_day(F.timestamp_micros(epoch_micros("timeSlotStart", recs.schema["timeSlotStart"].dataType))))
        recs = recs.checkpoint()
        days = recs.select("day").distinct()
        n_days = days.count()
        if n_days == 0:
            return 0
        stored = self._stored()
        if stored is not None:
            current = stored.join(F.broadcast(days) if n_days <= 100_000 else days, "day", "left_semi")
            recs = _winners(current.select(*recs.columns).unionByName(recs))
        merged = recs.checkpoint()
        (
            merged.repartition("day", F.hour("timeSlotStart"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(self.path)
        )
        return n_days

    def table(self) -> DataFrame:
        """The store as a slot table, ordered by slot and location."""
        return _as_table(self.spark.read.parquet(self.path).drop("day"))


def slot_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slot store after merging every run in ``slot_lines`` into a new store table."""
    store = SlotStore(spark, fresh_dir(spark, "slot-store"))
    store.upsert(table(spark, data_dir, "slot_lines"))
    return store.table()
