import datetime as dt

from pyspark.sql import functions as F

from smogline.plans.aggregates import daily_means
from smogline.plans.common import hourly_values
from smogline.schema import EXPORT_SCHEMA, HOUR_COLUMNS


def export_row(station, day, **hours):
    """A row with the readings given, made up for the test."""
    row = {f.name: None for f in EXPORT_SCHEMA} | {"codi_eoi": station, "magnitud": 8, "data": day, "nom_estacio": "A"} | hours
    return tuple(row[f.name] for f in EXPORT_SCHEMA)


def write_export(spark, folder, rows):
    spark.createDataFrame(rows, EXPORT_SCHEMA).write.parquet(f"{folder}/aq_daily_export.parquet")
    return str(folder)


def test_repeated_days_are_combined_hour_by_hour(spark, tmp_path):
    first, last = HOUR_COLUMNS[0], HOUR_COLUMNS[-1]
    nan = float("nan")
    data = write_export(spark, tmp_path, [
        export_row(1, "02/01/2020", **{first: 4.0, last: 1.0}),
        export_row(1, "02/01/2020", **{first: 8.0, last: nan}),
        export_row(1, "03/01/2020", **{first: 5.0}),
        export_row(None, "03/01/2020", **{first: 6.0}),
    ])
    found = {(r.data_hora, r.n, r.total, r.vmin, r.vmax, r.value) for r in hourly_values(spark, data).collect()}
    assert found == {
        (dt.datetime(2020, 1, 2, 0), 1, 1.0, 1.0, 1.0, 1.0),
        (dt.datetime(2020, 1, 2, 1), 2, 12.0, 4.0, 8.0, 6.0),
        (dt.datetime(2020, 1, 3, 1), 1, 5.0, 5.0, 5.0, 5.0),
    }


def test_jobs_by_series_move_no_hours(spark, tmp_path):
    data = write_export(spark, tmp_path, [export_row(s, "02/01/2020", **{HOUR_COLUMNS[0]: 4.0}) for s in range(3)])
    hourly_values(spark, data)
    daily = daily_means(spark, data)
    assert daily.where(F.col("n_hours") == 1).count() == 3
    assert "Exchange" not in daily._jdf.queryExecution().executedPlan().toString()
