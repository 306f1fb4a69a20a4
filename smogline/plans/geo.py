"""Geography: the geo table with point geometry, the station catalog, county
summaries, map markers, distance queries between stations and grid means.

The catalog holds one row per station, so it grows with the square root of
the data, not with the readings; joins against it are broadcast after a
checked row count.  Distance queries never compare all station pairs: they
join grid cells (see ``smogline.operators.spatial``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.geo import make_point
from smogline.operators.components import connected_components
from smogline.operators.reshape import first_reading_slot
from smogline.operators.spatial import nearest_k, pairs_within
from smogline.plans.aggregates import annual_station_means
from smogline.plans.bronze import bronze_folder, repaired_rows
from smogline.plans.common import SERIES, bronze, hourly_values, series_days
from smogline.schema import GEO_COLUMNS, ORDER_COLUMNS
from smogline.session import COMPACT, _hadoop_fs, broadcast_if_small, conform, stored_path, stored_table
from smogline.sources.geoparquet import read_geoparquet, write_geoparquet
from smogline.sources.tables import EXPORT, table_path

GEO_SPEC = (
    "codi_eoi bigint, nom_estacio string, codi_ine bigint, municipi string, codi_comarca bigint, "
    "nom_comarca string, tipus_estacio string, area_urbana string, altitud double, magnitud bigint, "
    "contaminant string, unitats string, data_hora timestamp_ntz, valor double, "
    "geometry struct<x:double,y:double,srid:int>"
)
CATALOG_SPEC = (
    "codi_eoi bigint, nom_estacio string, codi_ine bigint, municipi string, codi_comarca bigint, "
    "nom_comarca string, tipus_estacio string, area_urbana string, altitud double, lat double, lon double"
)
STATION_LIMIT = 1_000_000


def to_geo(bronze_df: DataFrame) -> DataFrame:
    """Replace latitude and longitude with a point (x = longitude, y = latitude, EPSG:4326)."""
    return bronze_df.withColumn("geometry", make_point("longitud", "latitud")).drop("latitud", "longitud")


def in_files(spark: SparkSession, path: str, n_files: int) -> DataFrame:
    """The table written at ``path`` in ``n_files`` partitions, made by joining those in which it is read.

    Rows move one by one, which takes many times the table's space, only if it has fewer files.
    """
    table = spark.read.parquet(path)
    if table.rdd.getNumPartitions() < n_files:
        finer = spark.newSession()  # the caller's settings stay as they are
        finer.conf.set("spark.sql.files.minPartitionNum", 4 * n_files)
        table = finer.read.parquet(path)
    return table.coalesce(n_files) if table.rdd.getNumPartitions() >= n_files else table.repartition(n_files)


def write_geo(spark: SparkSession, bronze_path: str, output_path: str, *, n_files: int = 10,
              geoparquet_path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Batch job: read written bronze, add geometry, write ``n_files`` Parquet files,
    and optionally a GeoParquet copy with WKB points.  Returns the geo table read back."""
    geo = to_geo(in_files(spark, bronze_path, n_files)).select(*GEO_COLUMNS)
    geo.write.options(**COMPACT).mode(mode).parquet(output_path)
    written = spark.read.parquet(output_path)
    if geoparquet_path is not None:
        write_geoparquet(written, geoparquet_path)
    return written


def geo_folder(spark: SparkSession, data_dir: str, n_files: int = 10) -> str:
    """Folder of the geo table of the present export, written if need be."""

    def build() -> DataFrame:
        return to_geo(in_files(spark, bronze_folder(spark, data_dir), n_files)).select(*GEO_COLUMNS)

    return stored_path(spark, f"geo{n_files}", [table_path(data_dir, EXPORT)], build, version="2")


def geo_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo table: the written bronze table with point geometry."""
    return spark.read.parquet(geo_folder(spark, data_dir))


def geoparquet_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder of the geo table's GeoParquet copy, written if need be."""
    target = geo_folder(spark, data_dir) + "-geoparquet"
    fs, p, _ = _hadoop_fs(spark, target)
    if not fs.exists(p):
        write_geoparquet(geo_rows(spark, data_dir), target)
    return target


def geo_bronze_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze with a point geometry instead of latitude and longitude; one row per bronze row.

    The geo table is written in 10 files from the written bronze table, and a
    GeoParquet copy with WKB points and the EPSG:4326 CRS is written beside it.
    """
    geoparquet_folder(spark, data_dir)
    return conform(geo_rows(spark, data_dir), GEO_SPEC)


def geoparquet_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geo table as other tools share it: read back from its GeoParquet files."""
    return conform(read_geoparquet(spark, geoparquet_folder(spark, data_dir)), GEO_SPEC)


def station_catalog_of(repaired: DataFrame) -> DataFrame:
    """Attributes of each station's first reading in bronze order (hour column, file, row).

    A daily row's first reading stands for all of them, so the 24 times more readings aren't compared.
    """
    attrs = ["nom_estacio", "codi_ine", "municipi", "codi_comarca", "nom_comarca", "tipus_estacio", "area_urbana",
             "altitud", "latitud", "longitud"]
    first = F.min_by(F.struct(*attrs), F.struct(*ORDER_COLUMNS)).alias("r")
    rows = repaired.where(F.col("codi_eoi").isNotNull()).withColumn("hour_slot", first_reading_slot(repaired))
    out = rows.where(F.col("hour_slot").isNotNull()).groupBy("codi_eoi").agg(first)
    return out.select(
        "codi_eoi", *[F.col(f"r.{c}").alias(c) for c in attrs[:-2]],
        F.col("r.latitud").alias("lat"), F.col("r.longitud").alias("lon"),
    )


def catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, EXPORT)
    return stored_table(
        spark, "catalog", [path], lambda: station_catalog_of(repaired_rows(spark, data_dir)), version="3"
    )


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station: attributes and position of its first row in the geo table."""
    return conform(catalog_rows(spark, data_dir), CATALOG_SPEC)


def county_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county: station count, centre of the stations and stations per area class."""
    c = catalog_rows(spark, data_dir).where(F.col("nom_comarca").isNotNull())
    area = F.col("area_urbana")
    out = c.groupBy("nom_comarca").agg(
        F.count("*").alias("n_stations"),
        F.avg("lat").alias("centre_lat"),
        F.avg("lon").alias("centre_lon"),
        F.count(F.when(area == "urban", 1)).alias("n_urban"),
        F.count(F.when(area == "suburban", 1)).alias("n_suburban"),
        F.count(F.when(area == "rural", 1)).alias("n_rural"),
    )
    return conform(
        out,
        "nom_comarca string, n_stations bigint, centre_lat double, centre_lon double, n_urban bigint, "
        "n_suburban bigint, n_rural bigint",
    )


def county_station_markers(spark: SparkSession, data_dir: str, county: str | None = None) -> DataFrame:
    """Name and position of every catalogued station in one county (default: the county with most stations)."""
    c = catalog_rows(spark, data_dir)
    if county is None:
        top = (
            c.where(F.col("nom_comarca").isNotNull()).groupBy("nom_comarca").count()
            .orderBy(F.desc("count"), F.asc("nom_comarca")).limit(1).collect()
        )
        county = top[0]["nom_comarca"] if top else None
    out = c.where(F.col("nom_comarca") == F.lit(county))
    return conform(out, "codi_eoi bigint, nom_estacio string, lat double, lon double")


def geo_series_lookup(spark: SparkSession, data_dir: str, glob: str | None = None, station: str | None = None,
                      pollutant: str | None = None) -> DataFrame:
    """Rows of one named series from every geo file matching ``glob``; no match is an error.

    The name filters are pushed into the Parquet scan of all matched files.
    """
    from smogline.plans.series import NAMED, most_frequent_pair

    geo = spark.read.parquet(glob or f"{geo_folder(spark, data_dir)}/part-*.parquet")
    if station is None or pollutant is None:
        station, pollutant = most_frequent_pair(bronze(spark, data_dir), NAMED)
    out = geo.where((F.col("nom_estacio") == F.lit(station)) & (F.col("contaminant") == F.lit(pollutant)))
    return conform(out, "data_hora timestamp_ntz, valor double")


def positioned_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_rows(spark, data_dir).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("codi_eoi").alias("id"), "lat", "lon"
    )


def nearest_stations(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every positioned station, its ``k`` nearest others by great-circle distance."""
    out = nearest_k(positioned_stations(spark, data_dir), k).select(
        F.col("id").alias("codi_eoi"), "rank", F.col("neighbour").alias("neighbour_eoi"), "distance_km"
    )
    return conform(out, "codi_eoi bigint, rank int, neighbour_eoi bigint, distance_km double")


def stations_within_radius(spark: SparkSession, data_dir: str, radius_km: float = 10.0) -> DataFrame:
    """All unordered pairs of positioned stations at most ``radius_km`` apart."""
    out = pairs_within(positioned_stations(spark, data_dir), radius_km).select(
        F.col("id_a").alias("eoi_a"), F.col("id_b").alias("eoi_b"), "distance_km"
    )
    return conform(out, "eoi_a bigint, eoi_b bigint, distance_km double")


def proximity_components(spark: SparkSession, data_dir: str, radius_km: float = 5.0) -> DataFrame:
    """Clusters of stations linked by chains of neighbours within ``radius_km``."""
    pts = positioned_stations(spark, data_dir)
    linked = connected_components(pairs_within(pts, radius_km), "id_a", "id_b").withColumnRenamed("node", "id")
    labels = pts.select("id").join(linked, "id", "left").select("id", F.coalesce("component", "id").alias("label"))
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    out = labels.join(sizes, "label").select(
        F.col("id").alias("codi_eoi"), F.col("label").alias("component_id"), "component_size"
    )
    return conform(out, "codi_eoi bigint, component_id bigint, component_size bigint")


def grid_cell_means(spark: SparkSession, data_dir: str, cell_deg: float = 0.1) -> DataFrame:
    """Annual mean per pollutant over a grid of ``cell_deg`` cells, stations placed by catalog position."""
    cells = positioned_stations(spark, data_dir).select(
        F.col("id").alias("codi_eoi"),
        (F.floor(F.col("lat") * (1 / cell_deg)) / (1 / cell_deg)).alias("cell_lat"),
        (F.floor(F.col("lon") * (1 / cell_deg)) / (1 / cell_deg)).alias("cell_lon"),
    )
    b = bronze(spark, data_dir).where(F.col("magnitud").isNotNull())
    per_station = b.groupBy("codi_eoi", "magnitud", F.year("data_hora").alias("year")).agg(
        F.sum("valor").alias("total"), F.count("valor").alias("n")
    )
    placed = per_station.join(broadcast_if_small(cells, STATION_LIMIT), "codi_eoi")
    out = placed.groupBy("cell_lat", "cell_lon", "magnitud", "year").agg(
        (F.sum("total") / F.sum("n")).alias("mean_valor"),
        F.count("codi_eoi").alias("n_stations"),
        F.sum("n").alias("n_readings"),
    )
    return conform(
        out,
        "cell_lat double, cell_lon double, magnitud bigint, year int, mean_valor double, n_stations bigint, "
        "n_readings bigint",
    )


def county_pollutant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counties ranked by the mean of their stations' annual means, per pollutant and year."""
    a = annual_station_means(spark, data_dir)
    counties = catalog_rows(spark, data_dir).where(F.col("nom_comarca").isNotNull()).select("codi_eoi", "nom_comarca")
    placed = a.join(broadcast_if_small(counties, STATION_LIMIT), "codi_eoi")
    out = placed.groupBy("magnitud", "year", "nom_comarca").agg(
        F.avg("mean_valor").alias("county_mean"), F.count("*").alias("n_stations")
    )
    w = Window.partitionBy("magnitud", "year").orderBy(F.desc("county_mean"), F.asc("nom_comarca"))
    out = out.withColumn("rank", F.row_number().over(w))
    return conform(
        out, "magnitud bigint, year int, nom_comarca string, county_mean double, n_stations bigint, rank int"
    )


def pearson(x: F.Column, y: F.Column, n: F.Column) -> F.Column:
    """Pearson coefficient over rows where both sides are present; null below
    three pairs or when either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    vx, vy, cxy = F.var_samp(xs), F.var_samp(ys), F.covar_samp(xs, ys)
    return F.when((n >= 3) & (vx > 0) & (vy > 0), cxy / F.sqrt(vx * vy))


def neighbour_correlation(spark: SparkSession, data_dir: str, radius_km: float = 10.0) -> DataFrame:
    """Correlation of each pollutant between stations within ``radius_km`` over their shared hours."""
    pairs = pairs_within(positioned_stations(spark, data_dir), radius_km).select(
        F.col("id_a").alias("eoi_a"), F.col("id_b").alias("eoi_b")
    )
    # Whole days are matched, so that 24 times fewer rows are moved than hours.
    d = series_days(spark, data_dir).select(*SERIES, "day", "value")
    a = d.join(broadcast_if_small(pairs, 1_000_000), d.codi_eoi == pairs.eoi_a).select(
        "eoi_a", "eoi_b", "magnitud", "day", F.col("value").alias("x")
    )
    b = d.select(F.col("codi_eoi").alias("eoi_b"), "magnitud", "day", F.col("value").alias("y"))
    hours = a.join(b, ["eoi_b", "magnitud", "day"]).select("eoi_a", "eoi_b", "magnitud", F.inline(F.arrays_zip("x", "y")))
    j = hours.where("x is not null and y is not null")
    out = j.groupBy("eoi_a", "eoi_b", "magnitud").agg(F.count("*").alias("n_hours"), pearson(F.col("x"), F.col("y"), F.count("*")).alias("correlation"))
    return conform(out, "eoi_a bigint, eoi_b bigint, magnitud bigint, n_hours bigint, correlation double")


CORRELATION_SCHEMA = "codi_eoi long, mag_a long, mag_b long, n_hours long, correlation double"


def _station_correlations(pdf):
    """Pairwise-complete Pearson correlations between the pollutants of one station."""
    import numpy as np
    import pandas as pd

    wide = pdf.pivot_table(index="h", columns="magnitud", values="value", aggfunc="first")
    codes = list(wide.columns)
    present = wide.notna().to_numpy(dtype=np.int64)
    shared = present.T @ present
    corr = wide.corr(method="pearson", min_periods=3).to_numpy()
    rows = []
    for i in range(len(codes)):
        for j in range(i + 1, len(codes)):
            n = int(shared[i, j])
            if n >= 1:
                c = corr[i, j]
                rows.append((codes[i], codes[j], n, None if (n < 3 or not np.isfinite(c)) else float(c)))
    station = pdf["codi_eoi"].iloc[0]
    return pd.DataFrame({
        "codi_eoi": [station] * len(rows), "mag_a": [r[0] for r in rows], "mag_b": [r[1] for r in rows],
        "n_hours": [r[2] for r in rows], "correlation": [r[3] for r in rows],
    })


def pollutant_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each pair of pollutant codes at each station over their shared hours.

    Hourly values are grouped by station (one shuffle); each station's hours
    form an hours-by-pollutants matrix whose pairwise-complete correlations
    are computed in one vectorised step, so no row per pollutant pair and
    hour is ever materialised.  A station's matrix is bounded by its time
    span and the fixed list of pollutant codes.
    """
    from smogline.functions.time import epoch_hours

    h = hourly_values(spark, data_dir).select("codi_eoi", "magnitud", epoch_hours("data_hora").alias("h"), "value")
    out = h.groupBy("codi_eoi").applyInPandas(_station_correlations, CORRELATION_SCHEMA)
    return conform(out, "codi_eoi bigint, mag_a bigint, mag_b bigint, n_hours bigint, correlation double")


# DuckDB statements over views named like the tables.
def _with_bronze(body: str) -> str:
    from smogline.plans.bronze import BRONZE_CTE_SQL

    return f"WITH {BRONZE_CTE_SQL}{body if body.startswith(',') else chr(10) + body}"


STATION_CATALOG_SQL = _with_bronze("""
SELECT codi_eoi, nom_estacio, codi_ine, municipi, codi_comarca, nom_comarca, tipus_estacio, area_urbana, altitud,
       latitud AS lat, longitud AS lon
FROM (SELECT *, row_number() OVER (PARTITION BY codi_eoi ORDER BY hour_slot, src_row) AS k
      FROM bronze WHERE codi_eoi IS NOT NULL) WHERE k = 1""")

COUNTY_REPORT_SQL = _with_bronze("""
SELECT nom_comarca, count(*) AS n_stations, avg(latitud) AS centre_lat, avg(longitud) AS centre_lon,
       count(*) FILTER (WHERE area_urbana = 'urban') AS n_urban,
       count(*) FILTER (WHERE area_urbana = 'suburban') AS n_suburban,
       count(*) FILTER (WHERE area_urbana = 'rural') AS n_rural
FROM (SELECT *, row_number() OVER (PARTITION BY codi_eoi ORDER BY hour_slot, src_row) AS k
      FROM bronze WHERE codi_eoi IS NOT NULL)
WHERE k = 1 AND nom_comarca IS NOT NULL GROUP BY 1""")

def _with_catalog(body: str) -> str:
    from smogline.plans.bronze import BRONZE_CTE_SQL

    sep = "" if body.startswith(",") else "\n"
    return f"""WITH {BRONZE_CTE_SQL},
cat AS (SELECT codi_eoi, nom_comarca, latitud AS lat, longitud AS lon
        FROM (SELECT *, row_number() OVER (PARTITION BY codi_eoi ORDER BY hour_slot, src_row) AS k
              FROM bronze WHERE codi_eoi IS NOT NULL) WHERE k = 1){sep}{body}"""


GRID_CELL_MEANS_SQL = _with_catalog("""
SELECT floor(c.lat * 10) / 10 AS cell_lat, floor(c.lon * 10) / 10 AS cell_lon, b.magnitud,
       CAST(year(b.data_hora) AS INTEGER) AS year, avg(b.valor) AS mean_valor,
       count(DISTINCT b.codi_eoi) AS n_stations, count(*) AS n_readings
FROM bronze b JOIN cat c ON b.codi_eoi = c.codi_eoi
WHERE b.magnitud IS NOT NULL AND c.lat IS NOT NULL AND c.lon IS NOT NULL
GROUP BY 1, 2, 3, 4""")

COUNTY_POLLUTANT_RANKING_SQL = _with_catalog("""
SELECT magnitud, year, nom_comarca, county_mean, n_stations,
       CAST(row_number() OVER (PARTITION BY magnitud, year ORDER BY county_mean DESC, nom_comarca) AS INTEGER) AS rank
FROM (SELECT a.magnitud, a.year, c.nom_comarca, avg(a.mean_valor) AS county_mean, count(*) AS n_stations
      FROM (SELECT codi_eoi, magnitud, CAST(year(data_hora) AS INTEGER) AS year, avg(valor) AS mean_valor
            FROM bronze WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL GROUP BY 1, 2, 3) a
      JOIN cat c ON a.codi_eoi = c.codi_eoi WHERE c.nom_comarca IS NOT NULL
      GROUP BY 1, 2, 3)""")

# Great-circle distance on a sphere of radius 6,371 km, as in the Spark expression.
_HAVERSINE_SQL = (
    "2 * 6371.0 * asin(sqrt(least(greatest(pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) "
    "* cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2), 0), 1)))"
)
STATIONS_WITHIN_RADIUS_SQL = _with_catalog(f"""
SELECT a.codi_eoi AS eoi_a, b.codi_eoi AS eoi_b, {_HAVERSINE_SQL} AS distance_km
FROM cat a JOIN cat b ON a.codi_eoi < b.codi_eoi
WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
  AND {_HAVERSINE_SQL} <= 10""")

COUNTY_STATION_MARKERS_SQL = _with_catalog(""",
firsts AS (SELECT codi_eoi, nom_estacio, nom_comarca, latitud AS lat, longitud AS lon
         FROM (SELECT *, row_number() OVER (PARTITION BY codi_eoi ORDER BY hour_slot, src_row) AS k
               FROM bronze WHERE codi_eoi IS NOT NULL) WHERE k = 1),
top AS (SELECT nom_comarca AS c FROM firsts WHERE nom_comarca IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT codi_eoi, nom_estacio, lat, lon FROM firsts, top WHERE nom_comarca = top.c""")

NEAREST_STATIONS_SQL = _with_catalog(f"""
SELECT codi_eoi, CAST(rank AS INTEGER) AS rank, neighbour_eoi, distance_km FROM (
  SELECT a.codi_eoi, b.codi_eoi AS neighbour_eoi, {_HAVERSINE_SQL} AS distance_km,
         row_number() OVER (PARTITION BY a.codi_eoi ORDER BY {_HAVERSINE_SQL}, b.codi_eoi) AS rank
  FROM cat a JOIN cat b ON a.codi_eoi <> b.codi_eoi
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL)
WHERE rank <= 3""")

GEO_BRONZE_BUILD_SQL = _with_bronze("""
SELECT codi_eoi, nom_estacio, codi_ine, municipi, codi_comarca, nom_comarca, tipus_estacio, area_urbana, altitud,
       magnitud, contaminant, unitats, data_hora, valor,
       struct_pack(x := longitud, y := latitud, srid := CAST(4326 AS INTEGER)) AS geometry
FROM bronze""")

GEO_SERIES_LOOKUP_SQL = _with_bronze(""",
top AS (SELECT nom_estacio AS s, contaminant AS p FROM bronze WHERE nom_estacio IS NOT NULL AND contaminant IS NOT NULL
        GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1)
SELECT data_hora, valor FROM bronze, top WHERE nom_estacio = top.s AND contaminant = top.p""")

_HOURLY_CTE = """,
hv AS (SELECT codi_eoi, magnitud, data_hora, avg(valor) AS v FROM bronze
       WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL GROUP BY 1, 2, 3)"""
_PEARSON_SQL = (
    "CASE WHEN count(*) >= 3 AND var_samp(a.v) > 0 AND var_samp(b.v) > 0 "
    "THEN covar_samp(a.v, b.v) / sqrt(var_samp(a.v) * var_samp(b.v)) END"
)
POLLUTANT_CORRELATION_SQL = _with_bronze(_HOURLY_CTE + f"""
SELECT a.codi_eoi, a.magnitud AS mag_a, b.magnitud AS mag_b, count(*) AS n_hours, {_PEARSON_SQL} AS correlation
FROM hv a JOIN hv b ON a.codi_eoi = b.codi_eoi AND a.data_hora = b.data_hora AND a.magnitud < b.magnitud
GROUP BY 1, 2, 3""")

NEIGHBOUR_CORRELATION_SQL = _with_catalog(_HOURLY_CTE + f""",
pairs AS (SELECT a.codi_eoi AS eoi_a, b.codi_eoi AS eoi_b FROM cat a JOIN cat b ON a.codi_eoi < b.codi_eoi
          WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND b.lat IS NOT NULL AND b.lon IS NOT NULL
            AND {_HAVERSINE_SQL} <= 10)
SELECT p.eoi_a, p.eoi_b, a.magnitud, count(*) AS n_hours, {_PEARSON_SQL} AS correlation
FROM pairs p JOIN hv a ON a.codi_eoi = p.eoi_a
JOIN hv b ON b.codi_eoi = p.eoi_b AND b.magnitud = a.magnitud AND b.data_hora = a.data_hora
GROUP BY 1, 2, 3""")
