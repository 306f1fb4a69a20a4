"""The whole load in one call: portal CSV to the typed raw table, to bronze, to the geo table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.plans.bronze import bronze_of, save_bronze
from smogline.plans.geo import write_geo
from smogline.session import COMPACT
from smogline.sources.csv_export import read_export_csv


def load_export_csv(spark: SparkSession, csv_path: str, output_dir: str, *, mode: str = "errorifexists") -> DataFrame:
    """Write tables ``raw``, ``bronze`` and ``geo`` below ``output_dir`` from CSV files and return bronze.

    ``raw`` has the export's 40 typed columns and the place of each line (``src_file``,
    ``src_row``), by which metadata donors are chosen; files count in the order of their paths.
    """
    out = output_dir.rstrip("/")
    read_export_csv(spark, csv_path, with_position=True).write.options(**COMPACT).mode(mode).parquet(f"{out}/raw")
    save_bronze(bronze_of(spark.read.parquet(f"{out}/raw")), f"{out}/bronze", mode)
    write_geo(spark, f"{out}/bronze", f"{out}/geo", mode=mode)
    return spark.read.parquet(f"{out}/bronze")
