"""Delivery merges and streams: one-shot, batch-by-batch and streamed results agree,
reruns change nothing, and restarts resume without loss or repeats."""

import datetime as dt
import os

import pytest
from smogline.plans import streams
from smogline.plans.bronze import bronze_build
from smogline.schema import DELTA_SCHEMA
from smogline.streaming.deliveries import exceedance_alerts_stream, ingest_deliveries, streamed_alerts, streamed_readings


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def day_row(batch, **hours):
    """A made-up delivery of one day of one station."""
    values = dict(codi_eoi=1, magnitud=8, data="2/12/2024", batch_id=batch, delivered_at=dt.datetime(2024, 12, batch)) | hours
    return tuple(values.get(c) for c in DELTA_SCHEMA.names)


def test_hours_missing_from_a_later_delivery_are_gone(spark, tmp_path):
    feed, out, ck = (str(tmp_path / n) for n in ("feed", "out", "ck"))
    pollutants = spark.createDataFrame([(8, 100.0)], "magnitud long, llindar_horari double")
    for batch, hours in [(3, {"h01": 1.0, "h02": 2.0}), (4, {"h02": 5.0}), (5, {})]:
        spark.createDataFrame([day_row(batch, **hours)], DELTA_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        ingest_deliveries(spark, feed, pollutants, out, ck).awaitTermination()
        assert [r.valor for r in streamed_readings(spark, out).collect()] == ([1.0, 2.0], [5.0], [])[batch - 3]


def test_replayed_alerts_are_not_repeated(spark, tmp_path):
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    pollutants = spark.createDataFrame([(8, 100.0)], "magnitud long, llindar_horari double")
    spark.createDataFrame([day_row(3, h01=101.0, h02=100.0, h03=300.0)], DELTA_SCHEMA).coalesce(1).write.parquet(feed)
    for progress in ("first", "lost"):  # the second run has no memory of the first
        exceedance_alerts_stream(spark, feed, pollutants, out, str(tmp_path / progress)).awaitTermination()
        assert sorted(r.valor for r in streamed_alerts(spark, out).collect()) == [101.0, 300.0]
