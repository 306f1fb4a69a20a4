"""Readers for the export, its later deliveries, the pollutant list and the
station register.

Every reader declares its schema, so a file with a missing or mistyped column
fails at read time instead of producing wrong results later.  The export
reader also records where each row came from (file path and row index within
the file), which is what "first row" means for the metadata repair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.schema import (
    DELTA_SCHEMA,
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    POLLUTANTS_SCHEMA,
    MUNICIPALITIES_SCHEMA,
    STATIONS_SCHEMA,
)

EXPORT = "aq_daily_export"
DELTA = "aq_export_delta"
POLLUTANTS = "aq_pollutants"
STATIONS = "aq_stations"
MUNICIPALITIES = "aq_municipalities"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet table per name."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, path: str, *, with_position: bool = True) -> DataFrame:
    """The wide daily export: 40 declared columns, plus ``src_file`` and
    ``src_row`` (row index inside its file) when ``with_position``."""
    df = spark.read.schema(EXPORT_SCHEMA).parquet(path)
    if not with_position:
        return df
    return df.select(
        *EXPORT_COLUMNS,
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )


def read_delta(spark: SparkSession, path: str) -> DataFrame:
    """Later deliveries of the export: the export's columns plus delivery time and batch."""
    return spark.read.schema(DELTA_SCHEMA).parquet(path)


def read_pollutants(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POLLUTANTS_SCHEMA).parquet(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STATIONS_SCHEMA).parquet(path)


def export_of(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return read_export(spark, table_path(data_dir, EXPORT), **kw)


def delta_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_delta(spark, table_path(data_dir, DELTA))


def pollutants_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pollutants(spark, table_path(data_dir, POLLUTANTS))


def stations_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stations(spark, table_path(data_dir, STATIONS))


def municipalities_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MUNICIPALITIES_SCHEMA).parquet(table_path(data_dir, MUNICIPALITIES))
