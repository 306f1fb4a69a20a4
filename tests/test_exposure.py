"""Exposure reports against their DuckDB statements, and the load from CSV against the stored export."""

import pytest

from pyspark.sql import functions as F

from oracle import assert_same_rows
from smogline.plans import exposure
from smogline.plans.bronze import BRONZE_SQL
from smogline.plans.load import load_export_csv
from smogline.schema import BRONZE_COLUMNS, EXPORT_COLUMNS, SOURCE_HEADER


@pytest.mark.parametrize("name", ["daily_pollution_index", "station_exceedance_streaks", "county_population_exposure"])
def test_matches_sql(spark, small, name):
    assert assert_same_rows(getattr(exposure, name)(spark, small), getattr(exposure, f"{name.upper()}_SQL"), small)


def test_csv_files_give_the_same_bronze_however_lines_are_split(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/aq_daily_export.parquet").select(
        *[F.col(c).alias(s) for c, s in zip(EXPORT_COLUMNS, SOURCE_HEADER)]
    ).orderBy("_metadata.row_index").toPandas()
    for n, sizes in enumerate([(len(lines),), (100, 7, len(lines))]):
        (tmp_path / f"csv{n}").mkdir()
        start = 0
        for k, size in enumerate(sizes):
            lines.iloc[start : start + size].astype({c: "Int64" for c in ("CODI EOI", "MAGNITUD", "CODI INE", "CODI COMARCA")}).to_csv(
                tmp_path / f"csv{n}" / f"{k}.csv", index=False)
            start += size
        bronze = load_export_csv(spark, str(tmp_path / f"csv{n}"), str(tmp_path / f"out{n}"))
        assert bronze.columns == BRONZE_COLUMNS
        assert_same_rows(bronze, BRONZE_SQL, small)
        assert spark.read.parquet(str(tmp_path / f"out{n}/geo")).count() == bronze.count()
