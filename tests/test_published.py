"""Tables replaced while others read them, and GeoParquet files, also after writes that failed."""

import datetime as dt
import json
import os
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from smogline.plans import features, refresh
from smogline.plans.bronze import bronze_build
from smogline.plans.exposure import weighted_gini


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_features_never_look_ahead(spark):
    days = spark.sql("SELECT s AS codi_eoi, 8L AS magnitud, date_add(DATE'2024-01-01', d) AS day, CAST(s * d AS DOUBLE) AS target "
                     "FROM (SELECT explode(array(1L, 2L, 3L)) AS s), (SELECT explode(sequence(0, 39)) AS d)")
    stations = spark.createDataFrame([(1, 5, "traffic", "urban"), (2, 5, "traffic", "urban")], "codi_eoi long, codi_comarca long, tipus_estacio string, area_urbana string")
    changed = days.withColumn("target", F.when(F.col("day") == "2024-01-20", 1e6).otherwise(F.col("target")))
    a, b = (features.day_features(d, stations) for d in (days, changed))
    early = "day < '2024-01-20'"
    assert same(a.where(early), b.where(early))
    on_day = F.col("day") == "2024-01-20"
    assert same(a.where(on_day).drop("target"), b.where(on_day).drop("target")) and not same(a, b)


def test_gini_equals_the_pair_formula(spark):
    people = [(3.0, 10), (1.0, 500), (7.5, 20), (3.0, 1), (0.5, 90)]
    for factor, weight in ((1, 1), (40, 1), (1, 7)):
        rows = spark.createDataFrame([("k", x * factor, p * weight) for x, p in people], "k string, x double, p long")
        got = weighted_gini(rows, ["k"], "x", "p").first()
        total, mean = sum(p for _, p in people), sum(x * p for x, p in people) / sum(p for _, p in people)
        assert got.gini == pytest.approx(sum(p * q * abs(x - y) for x, p in people for y, q in people) / (2 * total**2 * mean))


def test_days_are_summed_before_they_are_matched(spark):
    # Hours made up for the test.
    rows = [(1, 8, dt.datetime(2024, 1, day, hour), 1, 2.0) for day in (1, 2) for hour in range(24)]
    hourly = spark.createDataFrame(rows, "codi_eoi long, magnitud long, data_hora timestamp_ntz, n long, total double")
    found = {(r.codi_eoi, r.magnitud, r.day, r.n, r.total) for r in refresh.day_sums(hourly).collect()}
    assert found == {(1, 8, dt.date(2024, 1, day), 24, 48.0) for day in (1, 2)}
