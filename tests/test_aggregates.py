"""Aggregates against their DuckDB statements on the shared tables."""

import pytest

from oracle import assert_same_rows
from smogline.plans import aggregates as A

CASES = [
    (A.daily_means, A.DAILY_MEANS_SQL),
    (A.annual_station_means, A.ANNUAL_STATION_MEANS_SQL),
    (A.monthly_county_means, A.MONTHLY_COUNTY_MEANS_SQL),
    (A.diurnal_profile, A.DIURNAL_PROFILE_SQL),
    (A.weekday_profile, A.WEEKDAY_PROFILE_SQL),
    (A.station_percentiles, A.STATION_PERCENTILES_SQL),
    (A.weekly_mean_by_year, A.WEEKLY_MEAN_BY_YEAR_SQL),
    (A.exceedance_counts, A.EXCEEDANCE_COUNTS_SQL),
    (A.station_type_gap, A.STATION_TYPE_GAP_SQL),
    (A.hierarchy_rollup, A.HIERARCHY_ROLLUP_SQL),
    (A.trend_slope, A.TREND_SLOPE_SQL),
    (A.yoy_change, A.YOY_CHANGE_SQL),
    (A.top_polluted_stations, A.TOP_POLLUTED_STATIONS_SQL),
    (A.unit_normalized_readings, A.UNIT_NORMALIZED_READINGS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), sql, small)


@pytest.mark.parametrize("query,sql", CASES[:6], ids=[q.__name__ for q, _ in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_approx_percentiles_within_rank_error(spark, small):
    exact = A.station_percentiles(spark, small).select("codi_eoi", "magnitud", "year", "n_readings")
    approx = A.approx_station_percentiles(spark, small)
    assert approx.count() == exact.count()
    from smogline.plans.common import series_readings
    from pyspark.sql import functions as F

    r = series_readings(spark, small).withColumn("year", F.year("data_hora"))
    bounds = r.groupBy("codi_eoi", "magnitud", "year").agg(
        F.percentile("valor", [0.49, 0.51, 0.94, 0.96, 0.97, 0.99]).alias("b")
    )
    j = approx.join(bounds, ["codi_eoi", "magnitud", "year"])
    bad = j.where(
        (F.col("p50") < F.col("b")[0]) | (F.col("p50") > F.col("b")[1])
        | (F.col("p95") < F.col("b")[2]) | (F.col("p95") > F.col("b")[3])
        | (F.col("p98") < F.col("b")[4]) | (F.col("p98") > F.col("b")[5])
    )
    assert bad.count() == 0


def test_approx_distinct_within_five_percent(spark, small):
    from pyspark.sql import functions as F
    from smogline.plans.common import bronze

    b = bronze(spark, small).where("nom_comarca IS NOT NULL AND codi_eoi IS NOT NULL AND magnitud IS NOT NULL")
    exact = b.groupBy("nom_comarca", F.year("data_hora").alias("year")).agg(
        F.countDistinct("codi_eoi", "magnitud", "data_hora").alias("exact")
    )
    j = A.approx_distinct_station_hours(spark, small).join(exact, ["nom_comarca", "year"])
    assert j.where(F.abs(F.col("approx_distinct") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0


def test_pivot_columns_follow_pollutant_list(spark, small):
    df = A.station_pollutant_pivot(spark, small)
    assert df.columns[:2] == ["codi_eoi", "m1"] and df.columns[-2:] == ["n_other", "n_total"]
    from pyspark.sql import functions as F

    m = [c for c in df.columns if c.startswith("m")]
    assert df.where(sum(F.col(c) for c in m) + F.col("n_other") != F.col("n_total")).count() == 0
