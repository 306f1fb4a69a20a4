"""Table layouts of the air-quality export and the tables derived from it.

The open-data export delivers one wide row per station, pollutant and day with
24 hourly columns.  Stored tables use lower-case snake-case names; the CSV the
portal ships uses the original Catalan header, listed in ``SOURCE_HEADER``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Hour columns of the export, h01 .. h24 (hour 24 is midnight of the same day).
HOUR_COLUMNS = [f"h{h:02d}" for h in range(1, 25)]

# Identifying and descriptive columns that precede the hour columns.
EXPORT_ID_COLUMNS = [
    "codi_eoi",
    "nom_estacio",
    "data",
    "magnitud",
    "contaminant",
    "unitats",
    "tipus_estacio",
    "area_urbana",
    "codi_ine",
    "municipi",
    "codi_comarca",
    "nom_comarca",
]
POSITION_COLUMNS = ["altitud", "latitud", "longitud"]

EXPORT_COLUMNS = EXPORT_ID_COLUMNS + HOUR_COLUMNS + POSITION_COLUMNS + ["georeferencia"]

_LONG_COLUMNS = {"codi_eoi", "magnitud", "codi_ine", "codi_comarca"}
_DOUBLE_COLUMNS = set(HOUR_COLUMNS) | set(POSITION_COLUMNS)


def _export_type(name: str) -> T.DataType:
    if name in _LONG_COLUMNS:
        return T.LongType()
    if name in _DOUBLE_COLUMNS:
        return T.DoubleType()
    return T.StringType()


EXPORT_SCHEMA = T.StructType([T.StructField(c, _export_type(c), True) for c in EXPORT_COLUMNS])

DELTA_SCHEMA = T.StructType(
    list(EXPORT_SCHEMA.fields)
    + [
        T.StructField("delivered_at", T.TimestampType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

POLLUTANTS_SCHEMA = T.StructType(
    [
        T.StructField("magnitud", T.LongType(), True),
        T.StructField("contaminant", T.StringType(), True),
        T.StructField("unitats", T.StringType(), True),
        T.StructField("descripcio", T.StringType(), True),
        T.StructField("llindar_horari", T.DoubleType(), True),
        T.StructField("factor_ugm3", T.DoubleType(), True),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("codi_eoi", T.LongType(), True),
        T.StructField("nom_estacio", T.StringType(), True),
        T.StructField("tipus_estacio", T.StringType(), True),
        T.StructField("area_urbana", T.StringType(), True),
        T.StructField("codi_ine", T.LongType(), True),
        T.StructField("municipi", T.StringType(), True),
        T.StructField("codi_comarca", T.LongType(), True),
        T.StructField("nom_comarca", T.StringType(), True),
        T.StructField("altitud", T.DoubleType(), True),
        T.StructField("latitud", T.DoubleType(), True),
        T.StructField("longitud", T.DoubleType(), True),
        T.StructField("data_alta", T.DateType(), True),
        T.StructField("data_baixa", T.DateType(), True),
        T.StructField("magnituds", T.ArrayType(T.LongType()), True),
    ]
)

MUNICIPALITIES_SCHEMA = (
    "codi_ine long, municipi string, codi_comarca long, nom_comarca string, poblacio long, superficie_km2 double, "
    "latitud double, longitud double"
)

# The portal's CSV header, in the order it ships, paired with the stored names.
SOURCE_HEADER = (
    ["CODI EOI", "NOM ESTACIO", "DATA", "MAGNITUD", "CONTAMINANT", "UNITATS",
     "TIPUS ESTACIO", "AREA URBANA", "CODI INE", "MUNICIPI", "CODI COMARCA", "NOM COMARCA"]
    + [f"{h:02d}h" for h in range(1, 25)]
    + ["ALTITUD", "LATITUD", "LONGITUD", "Georeferència"]
)
SOURCE_TO_STORED = dict(zip(SOURCE_HEADER, EXPORT_COLUMNS))

# Columns a metadata donor may fill on a reading without a station name.  The
# municipality code and the county are never filled.
FILL_COLUMNS = [
    "nom_estacio",
    "contaminant",
    "unitats",
    "tipus_estacio",
    "area_urbana",
    "municipi",
    "altitud",
    "latitud",
    "longitud",
]

# The bronze table: one row per non-missing hourly reading, in this order.
BRONZE_COLUMNS = [
    "codi_eoi",
    "nom_estacio",
    "codi_ine",
    "municipi",
    "codi_comarca",
    "nom_comarca",
    "tipus_estacio",
    "area_urbana",
    "latitud",
    "longitud",
    "altitud",
    "magnitud",
    "contaminant",
    "unitats",
    "data_hora",
    "valor",
]

# Columns that record where a reading came from: its hour column (1..24), the
# export file and the row inside that file.  They define "first" for the donor
# search and the station catalog, and are kept on the stored bronze table.
ORDER_COLUMNS = ["hour_slot", "src_file", "src_row"]

GEO_COLUMNS = [c for c in BRONZE_COLUMNS if c not in ("latitud", "longitud")] + ["geometry"]

POINT_TYPE = T.StructType(
    [
        T.StructField("x", T.DoubleType(), True),
        T.StructField("y", T.DoubleType(), True),
        T.StructField("srid", T.IntegerType(), True),
    ]
)
