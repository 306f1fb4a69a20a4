"""Bronze build: hand-written cases for the repair rules, timestamps and dates,
and agreement with the DuckDB statement on the shared tables."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from oracle import assert_same_rows
from smogline.plans import bronze
from smogline.plans.bronze import bronze_of
from smogline.schema import EXPORT_COLUMNS, EXPORT_SCHEMA, HOUR_COLUMNS


def wide_row(codi, mag, date, name, typ, lat, readings, county=None):
    row = {c: None for c in EXPORT_COLUMNS}
    row.update(codi_eoi=codi, magnitud=mag, data=date, nom_estacio=name, tipus_estacio=typ, latitud=lat,
               longitud=(2.0 if lat else 0.0), altitud=(10.0 if lat else 0.0), nom_comarca=county,
               contaminant=("NO2" if name else None), unitats=("µg/m3" if name else None))
    for h, v in readings.items():
        row[f"h{h:02d}"] = v
    return row


# Ten rows in file order; the expectations follow the repair rules.
CASES = [
    wide_row(1, 8, "01/01/2024", "A", "traffic", 41.5, {2: 10.0}, "X"),
    wide_row(1, 8, "02/01/2024", "A", "background", 41.5, {1: 20.0, 24: 30.0}, "X"),
    wide_row(1, 8, "03/01/2024", None, None, 0.0, {1: 0.0}),
    wide_row(1, 14, "03/01/2024", None, None, 0.0, {1: 5.0}),
    wide_row(1, 8, "04/01/2024", "A", "traffic", 0.0, {1: 7.0}, "X"),
    wide_row(2, 8, "01/01/2024", "B", "traffic", 41.0, {}, "Y"),
    wide_row(2, 8, "02/01/2024", None, None, 0.0, {1: 9.0}),
    wide_row(3, 8, "01/01/2024", "C", "traffic", 0.0, {1: 1.0}, "Z"),
    wide_row(3, 8, "31/03/2024", "C", "traffic", 42.0, {2: 2.0}, "Z"),
    wide_row(3, 8, "1/4/2024", None, "industrial", 0.0, {1: 3.0}),
]


@pytest.fixture(scope="module")
def cases_bronze(spark):
    df = spark.createDataFrame([tuple(r[c] for c in EXPORT_COLUMNS) for r in CASES], EXPORT_SCHEMA)
    df = df.withColumn("src_file", F.lit("f")).withColumn("src_row", F.monotonically_increasing_id())
    rows = bronze_of(df.coalesce(1)).collect()
    return {(r.codi_eoi, r.magnitud, r.data_hora): r for r in rows}, rows


def ts(y, m, d, h):
    return dt.datetime(y, m, d, h)


def test_one_row_per_present_reading(cases_bronze):
    _, rows = cases_bronze
    assert len(rows) == 10


def test_donor_is_first_by_hour_column_then_row(cases_bronze):
    by_key, _ = cases_bronze
    r3 = by_key[(1, 8, ts(2024, 1, 3, 1))]
    assert (r3.nom_estacio, r3.tipus_estacio, r3.latitud) == ("A", "background", 41.5)
    assert r3.valor == 0.0
    assert r3.nom_comarca is None


def test_hour_24_is_midnight_of_the_same_day(cases_bronze):
    by_key, _ = cases_bronze
    assert by_key[(1, 8, ts(2024, 1, 2, 0))].valor == 30.0


def test_no_donor_leaves_recipient_unchanged(cases_bronze):
    by_key, _ = cases_bronze
    assert by_key[(1, 14, ts(2024, 1, 3, 1))].nom_estacio is None
    assert by_key[(2, 8, ts(2024, 1, 2, 1))].nom_estacio is None


def test_named_rows_are_not_repaired(cases_bronze):
    by_key, _ = cases_bronze
    assert by_key[(1, 8, ts(2024, 1, 4, 1))].latitud is None


def test_daylight_saving_does_not_shift_hours(cases_bronze):
    by_key, _ = cases_bronze
    assert (3, 8, ts(2024, 3, 31, 2)) in by_key


def test_own_values_win_and_null_donor_cells_stay_null(cases_bronze):
    by_key, _ = cases_bronze
    r10 = by_key[(3, 8, ts(2024, 4, 1, 1))]
    assert (r10.nom_estacio, r10.tipus_estacio, r10.latitud) == ("C", "industrial", None)


def test_bad_date_fails_the_job(spark):
    row = wide_row(1, 8, "31/02/2024", "A", "traffic", 41.5, {1: 1.0})
    df = spark.createDataFrame([tuple(row[c] for c in EXPORT_COLUMNS)], EXPORT_SCHEMA)
    df = df.withColumn("src_file", F.lit("f")).withColumn("src_row", F.lit(0).cast("long"))
    with pytest.raises(Exception):
        bronze_of(df).collect()


def test_nan_readings_are_missing(spark):
    row = wide_row(1, 8, "01/01/2024", "A", "traffic", 41.5, {1: float("nan"), 2: 4.0})
    df = spark.createDataFrame([tuple(row[c] for c in EXPORT_COLUMNS)], EXPORT_SCHEMA)
    df = df.withColumn("src_file", F.lit("f")).withColumn("src_row", F.lit(0).cast("long"))
    assert [r.valor for r in bronze_of(df).collect()] == [4.0]


def test_unpivot_gives_24_rows_per_export_row(spark, small):
    export = spark.read.parquet(f"{small}/aq_daily_export.parquet")
    assert bronze.hourly_long(spark, small).count() == 24 * export.count()
    assert set(r.hora for r in bronze.hourly_long(spark, small).select("hora").distinct().collect()) == {
        f"{h:02d}h" for h in range(1, 25)
    }


def test_bronze_matches_sql(spark, small):
    assert assert_same_rows(bronze.bronze_build(spark, small), bronze.BRONZE_SQL, small) > 0


def test_bronze_matches_sql_on_odd_rows(spark, odd):
    assert assert_same_rows(bronze.bronze_build(spark, odd), bronze.BRONZE_SQL, odd) > 0


def test_bronze_does_not_depend_on_partitioning(spark, small):
    from smogline.sources.tables import export_of

    a = bronze_of(export_of(spark, small)).select("codi_eoi", "magnitud", "data_hora", "valor", "nom_estacio",
                                                  "tipus_estacio")
    b = bronze_of(export_of(spark, small).repartition(7)).select(*a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hour_columns_cover_all_24(spark):
    assert len(HOUR_COLUMNS) == 24


DERIVED = [
    (bronze.hourly_long, bronze.HOURLY_LONG_SQL),
    (bronze.timed_readings, bronze.TIMED_READINGS_SQL),
    (bronze.incomplete_stations, bronze.INCOMPLETE_STATIONS_SQL),
    (bronze.metadata_donors, bronze.METADATA_DONORS_SQL),
    (bronze.imputation_audit, bronze.IMPUTATION_AUDIT_SQL),
]


@pytest.mark.parametrize("query,sql", DERIVED, ids=[q.__name__ for q, _ in DERIVED])
def test_derived_tables_match_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small), sql, small)


@pytest.mark.parametrize("query,sql", DERIVED[2:], ids=[q.__name__ for q, _ in DERIVED[2:]])
def test_derived_tables_match_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def test_csv_ingest_equals_export(spark, small, tmp_path):
    from smogline.schema import EXPORT_COLUMNS, SOURCE_TO_STORED
    from smogline.sources.csv_export import EXPORT_CSV_INGEST_SQL, read_export_csv

    stored_to_source = {v: k for k, v in SOURCE_TO_STORED.items()}
    export = spark.read.parquet(f"{small}/aq_daily_export.parquet")
    # Columns in reverse order: binding is by header name.
    export.select(*[F.col(c).alias(stored_to_source[c]) for c in reversed(EXPORT_COLUMNS)]).write.option(
        "header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False).csv(str(tmp_path / "csv"))
    assert_same_rows(read_export_csv(spark, str(tmp_path / "csv")), EXPORT_CSV_INGEST_SQL, small)


def test_csv_ingest_rejects_bad_tokens_and_headers(spark, tmp_path):
    from smogline.schema import SOURCE_HEADER
    from smogline.sources.csv_export import read_export_csv

    row = ["1", "A", "01/01/2024", "8"] + [""] * 8 + ["NA", "NaN", "2.5"] + [""] * 21 + ["0", "41.1", "2.1", ""]
    good = tmp_path / "good.csv"
    good.write_text(",".join(SOURCE_HEADER) + "\n" + ",".join(row) + "\n", encoding="utf-8")
    r = read_export_csv(spark, str(good)).collect()[0]
    assert r.h01 is None and r.h02 is None and r.h03 == 2.5
    bad = tmp_path / "bad.csv"
    bad_row = list(row)
    bad_row[14] = "n/d"
    bad.write_text(",".join(SOURCE_HEADER) + "\n" + ",".join(bad_row) + "\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_export_csv(spark, str(bad)).collect()
    wrong = tmp_path / "wrong.csv"
    wrong.write_text(",".join(SOURCE_HEADER[:-1] + ["Extra"]) + "\n" + ",".join(row) + "\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_export_csv(spark, str(wrong))


@pytest.mark.parametrize("token", ["nan", "inf", "1d", "2.5f", "Infinity", "0x10"])
def test_csv_rejects_what_only_java_calls_a_number(spark, tmp_path, token):
    from smogline.schema import SOURCE_HEADER
    from smogline.sources.csv_export import read_export_csv

    row = ["1", "A", "01/01/2024", "8"] + [""] * 8 + [token] + [""] * 27
    (tmp_path / "bad.csv").write_text(",".join(SOURCE_HEADER) + "\n" + ",".join(row) + "\n", encoding="utf-8")
    with pytest.raises(Exception, match="non-numeric"):
        read_export_csv(spark, str(tmp_path / "bad.csv")).collect()


def test_csv_rejects_a_quoted_line_break(spark, tmp_path):
    from smogline.schema import SOURCE_HEADER
    from smogline.sources.csv_export import read_export_csv

    row = ["1", '"A\nB"', "01/01/2024", "8"] + [""] * 36
    (tmp_path / "broken.csv").write_text(",".join(SOURCE_HEADER) + "\n" + ",".join(row) + "\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_export_csv(spark, str(tmp_path / "broken.csv")).select("codi_eoi").collect()


def test_input_cap_counts_over_all_files(spark, tmp_path):
    from smogline.sources.csv_export import first_blocks

    for i in range(4):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.parquet(str(tmp_path / f"n={i}"))
    files = spark.read.parquet(*[str(tmp_path / f"n={i}") for i in range(4)])
    sizes = [r[0] for r in files.select("_metadata.file_size", "_metadata.file_path").distinct().orderBy("file_path").collect()]
    for n in range(1, 5):
        for n_bytes in (sum(sizes[:n]), sum(sizes[:n]) - 1):
            assert sorted(r.id for r in first_blocks(files, 1, n_bytes).collect()) == list(range(10 * n))
    assert first_blocks(files, 99).count() == 40
    cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", spark.conf.get("spark.sql.files.maxPartitionBytes"))  # a task for each file
    try:
        assert first_blocks(files, 1, sum(sizes[:2])).rdd.getNumPartitions() == 2
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", cost)


def test_written_bronze_has_its_columns_only(spark, small):
    from smogline.schema import BRONZE_COLUMNS

    stored = bronze.bronze_build(spark, small)
    assert spark.read.parquet(stored.inputFiles()[0]).columns == BRONZE_COLUMNS


def test_changed_export_gives_new_tables(spark, small, tmp_path):
    from smogline.plans import geo

    export = spark.read.parquet(f"{small}/aq_daily_export.parquet")
    for part in ("nom_estacio is null or codi_eoi % 2 = 0", "codi_eoi % 2 = 1"):
        export.where(part).write.mode("overwrite").parquet(str(tmp_path / "aq_daily_export.parquet"))
        n = bronze.bronze_build(spark, str(tmp_path)).count()
        assert geo.geo_bronze_build(spark, str(tmp_path)).count() == n
        copy = geo.geo_folder(spark, str(tmp_path)) + "-geoparquet"
        assert spark.read.parquet(copy).count() == n
