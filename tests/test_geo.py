"""Geo table, catalog, county report and distance queries."""

import glob
import json
import math
import os

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from oracle import assert_same_rows
from smogline.plans import geo


def test_catalog_matches_sql(spark, small):
    assert_same_rows(geo.station_catalog(spark, small), geo.STATION_CATALOG_SQL, small)


def test_catalog_matches_sql_on_odd_rows(spark, odd):
    assert_same_rows(geo.station_catalog(spark, odd), geo.STATION_CATALOG_SQL, odd)


def test_county_report_matches_sql(spark, small):
    assert_same_rows(geo.county_report(spark, small), geo.COUNTY_REPORT_SQL, small)


def test_geo_rows_keep_count_and_positions(spark, small):
    from smogline.plans.bronze import bronze_build

    g = geo.geo_bronze_build(spark, small)
    b = bronze_build(spark, small)
    assert g.count() == b.count()
    assert g.where(F.col("geometry.srid") != 4326).count() == 0
    assert g.where(F.col("geometry.x").isNull()).count() == b.where(F.col("longitud").isNull()).count()


def test_geoparquet_copy_has_wkb_points_and_crs(spark, small):
    geo.geo_bronze_build(spark, small)
    folder = geo.geo_folder(spark, small).replace("file:", "") + "-geoparquet"
    files = sorted(glob.glob(os.path.join(folder, "*.parquet")))
    assert files
    table = pq.read_table(files[0])
    meta = json.loads(table.schema.metadata[b"geo"])
    assert meta["columns"]["geometry"]["encoding"] == "WKB"
    assert meta["columns"]["geometry"]["crs"]["id"]["code"] == 4326
    wkb = next(v for v in table.column("geometry").to_pylist() if v is not None)
    assert len(wkb) == 21 and wkb[0] == 1 and int.from_bytes(wkb[1:5], "little") == 1


def test_glob_without_match_is_an_error(spark, small, tmp_path):
    with pytest.raises(Exception):
        geo.geo_series_lookup(spark, small, glob=str(tmp_path / "nothing-*.parquet")).collect()


@pytest.mark.parametrize("name", ["grid_cell_means", "county_pollutant_ranking", "stations_within_radius"])
def test_matches_sql(spark, small, name):
    sql = getattr(geo, f"{name.upper()}_SQL")
    assert_same_rows(getattr(geo, name)(spark, small), sql, small)


@pytest.mark.parametrize("name", ["county_station_markers", "nearest_stations", "geo_bronze_build", "geo_series_lookup"])
def test_more_match_sql(spark, small, name):
    sql = getattr(geo, f"{name.upper()}_SQL")
    assert_same_rows(getattr(geo, name)(spark, small), sql, small)


def test_catalog_finds_first_readings_in_daily_rows(spark):
    from rows import daily_rows

    days = daily_rows(spark, [{"nom_estacio": "late", "h05": 1.0}, {"nom_estacio": "first", "h02": 2.0}, {"nom_estacio": "no readings"}])
    catalog = geo.station_catalog_of(days)
    assert [r.nom_estacio for r in catalog.collect()] == ["first"]
    assert "Expand" not in catalog._jdf.queryExecution().toString()


def test_table_with_enough_files_is_joined_without_moving_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(0, 1200, 1, 12).write.parquet(path)
    joined = geo.in_files(spark, path, 10)
    assert joined.rdd.getNumPartitions() == 10
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in joined.collect()) == list(range(1200))
