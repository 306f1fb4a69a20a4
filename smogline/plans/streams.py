"""Queries answered by running the delivery streams to the end of the feed.

Each call starts the stream with an available-now trigger on a fresh output
and checkpoint folder under the shared work folder, waits for it to consume
the whole feed, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogline.session import conform, scratch_path
from smogline.sources.tables import DELTA, pollutants_of, table_path
from smogline.streaming.deliveries import (
    daily_means_stream,
    exceedance_alerts_stream,
    ingest_deliveries,
    latest_per_series,
    streamed_alerts,
    streamed_daily_means,
    streamed_readings,
)

READINGS_SPEC = (
    "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, batch_id bigint, delivered_at timestamp"
)


def run_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    run = scratch_path(spark, "delivery-ingest")
    q = ingest_deliveries(spark, table_path(data_dir, DELTA), pollutants_of(spark, data_dir), f"{run}/out",
                          f"{run}/checkpoint")
    q.awaitTermination()
    return streamed_readings(spark, f"{run}/out")


def bronze_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly readings from the delivery stream; the latest delivery of a station, pollutant and day decides."""
    return conform(run_ingest(spark, data_dir), READINGS_SPEC)


def stream_latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent reading of every station and pollutant in the streamed readings table."""
    return conform(
        latest_per_series(run_ingest(spark, data_dir)),
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, batch_id bigint",
    )


def stream_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means per station and pollutant from on-time deliveries."""
    run = scratch_path(spark, "delivery-daily")
    q = daily_means_stream(spark, table_path(data_dir, DELTA), pollutants_of(spark, data_dir), f"{run}/out",
                           f"{run}/checkpoint")
    q.awaitTermination()
    spec = "codi_eoi bigint, magnitud bigint, day date, mean_valor double, n_hours int, batch_id bigint"
    return conform(streamed_daily_means(spark, f"{run}/out"), spec)


def stream_exceedance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First alert per station, pollutant and hour with a reading above the alert threshold."""
    run = scratch_path(spark, "delivery-alerts")
    q = exceedance_alerts_stream(spark, table_path(data_dir, DELTA), pollutants_of(spark, data_dir),
                                 f"{run}/out", f"{run}/checkpoint")
    q.awaitTermination()
    spec = (
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, threshold double, "
        "first_batch_id bigint, first_delivered_at timestamp"
    )
    return conform(streamed_alerts(spark, f"{run}/out"), spec)
