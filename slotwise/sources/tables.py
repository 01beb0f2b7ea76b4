"""Reading the sensor tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``sensor_registry`` table."""
    return table(spark, data_dir, "sensor_registry")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``readings`` table."""
    return table(spark, data_dir, "readings")
