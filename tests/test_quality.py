"""Data-quality queries against DuckDB statements, and properties."""

import pytest

from pyspark.sql import functions as F

from oracle import assert_same_rows
from smogline.plans import quality as Q
from smogline.plans import register as R

CASES = [
    (Q.gap_runs, Q.GAP_RUNS_SQL),
    (Q.stuck_value_runs, Q.STUCK_VALUE_RUNS_SQL),
    (Q.pollution_episodes, Q.POLLUTION_EPISODES_SQL),
    (Q.rolling_8h_daily_max, Q.ROLLING_8H_DAILY_MAX_SQL),
    (Q.suspect_readings, Q.SUSPECT_READINGS_SQL),
    (Q.gap_fill_interpolation, Q.GAP_FILL_INTERPOLATION_SQL),
    (Q.daily_coverage, Q.DAILY_COVERAGE_SQL),
    (R.station_type_history, R.STATION_TYPE_HISTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), sql, small)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_zscore_matches_direct_window(spark, small):
    from smogline.plans.common import hourly_values
    from smogline.functions.time import epoch_hours
    from pyspark.sql import Window

    h = hourly_values(spark, small).withColumn("_h", epoch_hours("data_hora"))
    w = Window.partitionBy("codi_eoi", "magnitud").orderBy("_h").rangeBetween(-720, -1)
    direct = (
        h.withColumn("n", F.count("value").over(w)).withColumn("m", F.avg("value").over(w))
        .withColumn("s", F.stddev_samp("value").over(w))
        .where((F.col("n") >= 168) & (F.col("s") > 0))
        .withColumn("z", (F.col("value") - F.col("m")) / F.col("s"))
        .where(F.abs("z") > 4)
    )
    got = Q.rolling_zscore_anomalies(spark, small)
    assert got.count() == direct.count()
    j = got.join(direct, ["codi_eoi", "magnitud", "data_hora"])
    assert j.where(F.abs(F.col("window_std") - F.col("s")) > 1e-6 * F.col("s")).count() == 0


def test_validation_lists_all_checks(spark, small):
    rows = {r.check: r.n_rows for r in Q.export_validation(spark, small).collect()}
    assert set(rows) == set(Q.VALIDATION_CHECKS)
    export = spark.read.parquet(f"{small}/aq_daily_export.parquet")
    assert rows["unnamed"] == export.where("nom_estacio IS NULL").count()
    distinct = export.distinct().count()
    assert rows["exact_repeat"] == export.count() - distinct


def test_validation_quarantines_rejected_rows(spark, tmp_path):
    from smogline.schema import EXPORT_COLUMNS, EXPORT_SCHEMA

    def row(codi, mag, date):
        r = dict.fromkeys(EXPORT_COLUMNS)
        r.update(codi_eoi=codi, magnitud=mag, data=date, nom_estacio="A", h01=1.0)
        return tuple(r[c] for c in EXPORT_COLUMNS)

    # Made-up rows: one good, one impossible date, one unknown pollutant, one null station.
    export = spark.createDataFrame(
        [row(1, 8, "01/01/2024"), row(1, 8, "31/02/2024"), row(1, 99, "02/01/2024"), row(None, 8, " 3/1/2024")],
        EXPORT_SCHEMA,
    )
    pollutants = spark.createDataFrame([(8,)], "magnitud bigint")
    counts = {r.check: r.n_rows for r in Q.validate_export(spark, export, pollutants, str(tmp_path / "q")).collect()}
    assert counts["bad_date"] == 1 and counts["unknown_pollutant"] == 1 and counts["null_station"] == 1
    q = spark.read.parquet(str(tmp_path / "q"))
    assert q.count() == 3
    assert sorted(x for r in q.collect() for x in r.failed_checks) == ["bad_date", "null_station", "unknown_pollutant"]


def test_validation_counts_repeats_of_every_key(spark, tmp_path):
    from smogline.schema import EXPORT_COLUMNS, EXPORT_SCHEMA

    def row(codi, date, reading):
        r = dict.fromkeys(EXPORT_COLUMNS)
        r.update(codi_eoi=codi, magnitud=8, data=date, h01=reading)
        return tuple(r[c] for c in EXPORT_COLUMNS)

    # Made-up rows: copies without a station or a real date, a day written in two ways, equal NaN readings.
    export = spark.createDataFrame(
        [row(None, "01/01/2024", 1.0)] * 3 + [row(1, "never", 1.0)] * 2 + [row(None, "02/01/2024", v) for v in (1.0, 2.0)]
        + [row(1, "03/01/2024", 1.0), row(1, " 03/01/2024", 1.0)] + [row(2, "03/01/2024", float("nan"))] * 2
        + [row(3, "03/01/2024", 1.0)],
        EXPORT_SCHEMA,
    )
    pollutants = spark.createDataFrame([(8,)], "magnitud bigint")
    counts = {r.check: r.n_rows for r in Q.validate_export(spark, export, pollutants, str(tmp_path / "q")).collect()}
    assert counts["exact_repeat"] == 2 + 1 + 1
    assert counts["key_conflict"] == 2


@pytest.mark.parametrize("name", ["metadata_conflicts", "conflicting_duplicates"])
def test_export_checks_match_sql(spark, small, odd, name):
    for d in (small, odd):
        assert_same_rows(getattr(Q, name)(spark, d), getattr(Q, f"{name.upper()}_SQL"), d)


def test_constant_window_has_no_outliers():
    import pandas as pd

    score = Q._trailing_zscores(720, 168, 4.0)
    flagged = lambda values: score(pd.DataFrame({"codi_eoi": 1, "magnitud": 8, "h": range(len(values)), "value": values}))["h"].tolist()
    assert flagged([50.0, 1.0] * 400 + [0.3] * 721 + [0.4]) == []  # thirty equal days and a step
    assert flagged([1.0, 2.0] * 400 + [90.0]) == [800]
