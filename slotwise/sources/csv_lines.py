"""Registry and readings CSV sources.

The sources work on a DataFrame of raw lines ``(file_name, line_no, line)``,
which is what a text scan of the files gives (:func:`read_lines`), so the
same rules apply to files on storage and to lines already held in a table:

* a final carriage return is dropped and blank lines give no row;
* fields split at commas outside double quotes, quotes removed, nothing
  trimmed; the first four fields are used, missing ones are null, an empty
  one is null;
* readings: ``date`` accepts ISO times ('T' or space, up to six fraction
  digits, optional 'Z' or offset; UTC without one), ``temperature`` a decimal
  number or NaN; a bad field nulls only itself.

The quarantine functions return the lines a strict reader would reject,
with their source position, so good rows can load while bad ones are kept
aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.functions.csvline import field_count, fields, is_blank, parse_as, parse_number, parse_time, without_cr

REGISTRY_FIELDS = ["sensor_id", "channel_id", "channel_type", "location"]
READINGS_FIELDS = ["sensor_id", "channel_id", "date", "temperature"]
UNTYPED_FIELDS = ["_c0", "_c1", "_c2", "_c3"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``(file_name, line)``.

    Spark's text scan splits files across tasks and does not number lines;
    line positions are only known when the lines come from a table that
    carries them.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
    )


def _clean(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_text", without_cr(F.col("line")))


def _position(lines: DataFrame) -> list:
    return [c for c in ("file_name", "line_no") if c in lines.columns]


def _parsed(lines: DataFrame, names: list[str]) -> DataFrame:
    clean = _clean(lines).where(~is_blank(F.col("_text")))
    return clean.select(*_position(lines), fields(F.col("_text"), names).alias("_f"))


def parse_registry(lines: DataFrame) -> DataFrame:
    """Registry rows from CSV lines: four string columns, nothing trimmed."""
    return _parsed(lines, REGISTRY_FIELDS).select(*_position(lines), *[F.col(f"_f.{n}").alias(n) for n in REGISTRY_FIELDS])


def parse_untyped(lines: DataFrame) -> DataFrame:
    """CSV lines as string columns ``_c0`` to ``_c3`` named by position."""
    return _parsed(lines, UNTYPED_FIELDS).select(*[F.col(f"_f.{n}").alias(n) for n in UNTYPED_FIELDS])


def parse_with_schema(lines: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Rows of CSV lines under any flat schema, whose columns take the fields in order.

    A field that is no value of its column's type is null and leaves the
    others as they are; missing fields are null, and fields beyond the schema
    are ignored.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    names = [f"f{i}" for i in range(len(schema.fields))]
    parsed = _parsed(lines, names)
    return parsed.select(*[parse_as(F.col(f"_f.{n}"), f.dataType).alias(f.name) for n, f in zip(names, schema.fields)])


def parse_readings(lines: DataFrame) -> DataFrame:
    """Typed readings from CSV lines; an unparsable time or value becomes null."""
    return _parsed(lines, READINGS_FIELDS).select(
        *_position(lines),
        F.col("_f.sensor_id").alias("sensor_id"),
        F.col("_f.channel_id").alias("channel_id"),
        parse_time(F.col("_f.date")).alias("date"),
        parse_number(F.col("_f.temperature")).alias("temperature"),
    )


def _bad_shape(text: Column, f: Column) -> Column:
    return (
        is_blank(text)
        | (field_count(text) != 4)
        | f["sensor_id"].isNull()
        | f["channel_id"].isNull()
    )


def _check_registry(lines: DataFrame) -> DataFrame:
    checked = _clean(lines).withColumn("_f", fields(F.col("_text"), REGISTRY_FIELDS))
    return checked.withColumn("_bad", _bad_shape(F.col("_text"), F.col("_f")))


def _check_readings(lines: DataFrame) -> DataFrame:
    checked = _clean(lines).withColumn("_f", fields(F.col("_text"), READINGS_FIELDS))
    f = F.col("_f")
    checked = checked.withColumn("_date", parse_time(f["date"])).withColumn("_value", parse_number(f["temperature"]))
    bad_value = f["temperature"].isNotNull() & F.col("_value").isNull()
    bad = _bad_shape(F.col("_text"), f) | F.col("_date").isNull() | bad_value
    return checked.withColumn("_bad", bad)


def registry_quarantine(lines: DataFrame) -> DataFrame:
    """Registry lines that are blank, lack or exceed four fields, or have an empty id."""
    return _check_registry(lines).where(F.col("_bad")).select(*lines.columns)


def readings_quarantine(lines: DataFrame) -> DataFrame:
    """Readings lines a strict reader rejects: bad shape, empty id, unparsable
    time (e.g. ``01/03/2026 00:14`` or a header), or a value that is neither
    empty, a number nor NaN (e.g. ``n/a``)."""
    return _check_readings(lines).where(F.col("_bad")).select(*lines.columns)


def good_registry(lines: DataFrame) -> DataFrame:
    """Registry rows of the lines that pass the quarantine rule."""
    checked = _check_registry(lines).where(~F.col("_bad"))
    return checked.select(*_position(lines), *[F.col(f"_f.{n}").alias(n) for n in REGISTRY_FIELDS])


def good_readings(lines: DataFrame) -> DataFrame:
    """Typed readings of the lines that pass the quarantine rule."""
    checked = _check_readings(lines).where(~F.col("_bad"))
    return checked.select(
        *_position(lines),
        F.col("_f.sensor_id").alias("sensor_id"),
        F.col("_f.channel_id").alias("channel_id"),
        F.col("_date").alias("date"),
        F.col("_value").alias("temperature"),
    )


def checked_readings(lines: DataFrame) -> DataFrame:
    """Every readings line with its typed fields and a ``quarantined`` flag (one parse)."""
    checked = _check_readings(lines)
    return checked.select(
        *lines.columns,
        F.col("_f.sensor_id").alias("sensor_id"),
        F.col("_f.channel_id").alias("channel_id"),
        F.col("_date").alias("date"),
        F.col("_value").alias("temperature"),
        F.col("_bad").alias("quarantined"),
    )


def checked_registry(lines: DataFrame) -> DataFrame:
    """Every registry line with its fields and a ``quarantined`` flag (one parse)."""
    checked = _check_registry(lines)
    return checked.select(
        *lines.columns,
        *[F.col(f"_f.{n}").alias(n) for n in REGISTRY_FIELDS],
        F.col("_bad").alias("quarantined"),
    )


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Registry rows of the header-less CSV files under ``path`` (four string columns)."""
    return parse_registry(read_lines(spark, path)).drop("file_name")


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed readings of the header-less CSV files under ``path``; bad fields become null."""
    return parse_readings(read_lines(spark, path)).drop("file_name")


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """The CSV files under ``path`` as string columns ``_c0`` to ``_c3``."""
    return parse_untyped(read_lines(spark, path))


def read_csv_with_schema(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The header-less CSV files under ``path`` as a table with the given flat schema."""
    return parse_with_schema(read_lines(spark, path), schema)
