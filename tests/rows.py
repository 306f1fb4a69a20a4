"""Daily rows made up for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from smogline.schema import BRONZE_COLUMNS, HOUR_COLUMNS

NUMBERS = ["latitud", "longitud", "altitud", *HOUR_COLUMNS]
CODES = ["codi_eoi", "codi_ine", "codi_comarca", "magnitud", "src_row"]


def daily_rows(spark: SparkSession, changes: list[dict]) -> DataFrame:
    """Repaired daily rows of one station, pollutant and day, each with its ``changes``."""
    names = [c for c in BRONZE_COLUMNS if c not in ("data_hora", "valor")] + HOUR_COLUMNS + ["day", "src_file", "src_row"]
    kind = lambda c: "double" if c in NUMBERS else "long" if c in CODES else "date" if c == "day" else "string"
    same = {"codi_eoi": 1, "nom_estacio": "station", "magnitud": 8, "contaminant": "NO2", "day": dt.date(2024, 1, 1), "src_file": "file"}
    rows = [{**same, "src_row": i, **change} for i, change in enumerate(changes)]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ", ".join(f"{n} {kind(n)}" for n in names))
