"""Profiles computed on wide rows equal the same profiles computed on unpivoted rows."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from smogline.plans import profiling as P
from smogline.plans.bronze import timed_readings_of
from smogline.sources.tables import export_of

TIMED = P.TIMED_ATTRIBUTES + ["data_hora", "valor"]


def _patterns(df):
    nulls = [F.when(F.col(c).isNull() | (F.isnan(c) if c in ("altitud", "latitud", "longitud", "valor") else F.lit(False)),
                    F.lit(c)) for c in TIMED]
    return df.withColumn("null_columns", F.concat_ws(",", *nulls))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_patterns_equal_unpivoted(spark, small):
    t = _patterns(timed_readings_of(export_of(spark, small)))
    want = t.groupBy("null_columns").agg(F.count("*").alias("n_rows")).select(F.lit("all").alias("scope"), "*")
    want = want.unionByName(t.where("nom_estacio IS NOT NULL").groupBy("null_columns").agg(
        F.count("*").alias("n_rows")).select(F.lit("named").alias("scope"), "*"))
    got = P.missingness_patterns(spark, small).select("scope", "null_columns", "n_rows")
    assert same(got, want)


def test_head_rows_equal_sorted_unpivoted(spark, small):
    n = 7_777
    t = _patterns(timed_readings_of(export_of(spark, small)))
    w = Window.orderBy("hour_slot", "src_file", "src_row")
    head = t.withColumn("k", F.row_number().over(w)).where(F.col("k") <= n)
    want = head.groupBy("null_columns").agg(F.count("*").alias("n_rows"))
    assert same(P.head_rows_missingness(spark, small, n=n), want)


def test_monthly_rates_equal_unpivoted(spark, small):
    t = timed_readings_of(export_of(spark, small)).withColumn("month", F.trunc(F.to_date("data_hora"), "month"))
    got = {(r.month, r.column_name): r.null_share for r in P.missingness_rates_by_month(spark, small).collect()}
    row = t.groupBy("month").agg(F.avg(F.col("valor").isNull().cast("double")).alias("v")).collect()
    for r in row:
        assert abs(got[(r.month, "valor")] - r.v) < 1e-12


def test_schema_profile_lists_every_column(spark, small):
    rows = P.schema_profile(spark, small).orderBy("position").collect()
    assert [r.column_name for r in rows][:3] == ["codi_eoi", "nom_estacio", "data"]
    assert len(rows) == 40 and rows[0].data_type == "bigint" and rows[12].data_type == "double"


def test_schema_profile_matches_sql(spark, small):
    from oracle import assert_same_rows

    assert_same_rows(P.schema_profile(spark, small), P.SCHEMA_PROFILE_SQL, small)
