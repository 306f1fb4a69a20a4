"""Structured Streaming jobs over the delivery feed.

Deliveries are read as a file stream with a declared schema, and each job keeps its
progress in a checkpoint folder.  A micro-batch replayed after a stop changes nothing, and no
step can lose what an earlier one wrote.

* ``ingest_deliveries``: appends to a delivery store, merges it and publishes the hourly
  readings of the latest delivery of each station, pollutant and day.
* ``daily_means_stream``: stateful per-day means with an event-time timeout, so a key's
  state is dropped once its day is past the lateness limit.
* ``exceedance_alerts_stream``: each alert is written once; a replay finds its alerts
  already present and writes only what is missing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from smogline.functions.time import reading_timestamp
from smogline.functions.values import is_missing
from smogline.operators.reshape import unpivot_hours
from smogline.operators.deliveries import KEY, classify_deliveries
from smogline.schema import DELTA_SCHEMA, HOUR_COLUMNS
from smogline.session import _hadoop_fs, broadcast_if_small
from smogline.sources.delivery_store import DeliveryStore

READINGS = "codi_eoi long, magnitud long, data_hora timestamp_ntz, valor double, batch_id long, delivered_at timestamp, day date"
ALERTS = (
    "codi_eoi long, magnitud long, data_hora timestamp_ntz, valor double, threshold double, "
    "first_batch_id long, first_delivered_at timestamp, year int"
)


def read_delivery_stream(spark: SparkSession, path: str, bytes_per_trigger: int = 256 * 1024 * 1024) -> DataFrame:
    """The delivery feed at ``path`` (a folder of Parquet files or a single file) as a stream.

    A file stream watches a folder; a single file is read by watching its
    folder with a filter on the file's name.  A micro-batch takes the waiting files up to
    ``bytes_per_trigger``: each has costs of its own, so a backlog of small files isn't taken one by one.
    """
    reader = spark.readStream.schema(DELTA_SCHEMA).option("maxBytesPerTrigger", bytes_per_trigger)
    fs, p, _ = _hadoop_fs(spark, path)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _hadoop_fs(spark, path)
    return fs.exists(p)


def read_appended(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The rows appended to ``path`` so far, none if nothing was written yet."""
    return spark.read.schema(schema).parquet(path) if _exists(spark, path) else spark.createDataFrame([], schema)


def _valid_rows(batch: DataFrame, pollutants: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = classify_deliveries(batch, pollutants)
    valid = rows.where(F.col("reason").isNull()).withColumn("data", F.trim("data")).drop("reason")
    return valid, rows.where(F.col("reason").isNotNull())


def ingest_deliveries(spark: SparkSession, delta_path: str, pollutants: DataFrame, out_dir: str,
                      checkpoint_dir: str, *, available_now: bool = True, merge_every: int = 1):
    """Stream deliveries into the delivery store at ``out_dir`` and upsert its hourly readings.

    Every ``merge_every``-th micro-batch merges what was appended and publishes the readings; a
    feed of many small files may merge less often.  Invalid rows go to the store's quarantine.
    A micro-batch replayed after a stop finds its rows in the store and adds nothing.
    """
    store = DeliveryStore(spark, out_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            store.append(batch, pollutants)
        finally:
            batch.unpersist()
        if (epoch + 1) % merge_every == 0:
            store.merge()
            store.publish_readings()

    writer = read_delivery_stream(spark, delta_path).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly readings table of the deliveries streamed into ``out_dir``, none if nothing was merged yet.

    The latest delivery of a station, pollutant and day alone gives that day's readings, so
    hours that it lacks are gone even if an earlier delivery had them.
    """
    store = DeliveryStore(spark, out_dir)
    return store.readings() if store.hourly.newest() else spark.createDataFrame([], READINGS)


def latest_per_series(readings: DataFrame) -> DataFrame:
    """The reading with the latest ``data_hora`` of every station and pollutant."""
    best = F.max_by(F.struct("data_hora", "valor", "batch_id"), F.struct("data_hora", "batch_id", "valor"))
    return readings.groupBy("codi_eoi", "magnitud").agg(best.alias("b")).select("codi_eoi", "magnitud", "b.*")


DAILY_STATE = "batch_id long, delivered_ms long, mean_valor double, n_hours int, deadline_ms long"
DAILY_OUTPUT = "codi_eoi long, magnitud long, day date, mean_valor double, n_hours int, batch_id long, delivered_ms long"


def _daily_state_update(key, pdfs: Iterator[pd.DataFrame], state):
    if state.hasTimedOut:
        state.remove()
        return
    best = state.get if state.exists else None
    for pdf in pdfs:
        for row in pdf.itertuples(index=False):
            cand = (int(row.batch_id), int(row.delivered_ms), row.row_mean, int(row.n_hours), int(row.deadline_ms))
            if best is None or (cand[0], cand[1]) > (best[0], best[1]):
                best = cand
    state.update(best)
    wm = state.getCurrentWatermarkMs()
    state.setTimeoutTimestamp(max(int(best[4]), int(wm) + 1))
    codi, mag, day = key
    yield pd.DataFrame({
        "codi_eoi": [codi], "magnitud": [mag], "day": [day], "mean_valor": [best[2]],
        "n_hours": [best[3]], "batch_id": [best[0]], "delivered_ms": [best[1]],
    })


def daily_means_stream(spark: SparkSession, delta_path: str, pollutants: DataFrame, out_dir: str,
                       checkpoint_dir: str, *, late_hours: int = 72):
    """Daily means from on-time deliveries; the latest on-time delivery of a key decides.

    A row is on time when delivered at most ``late_hours`` after the end of
    its reading day (UTC).  Keys keep state until the watermark on delivery
    time passes that limit, then their state is dropped.
    """
    out = out_dir.rstrip("/")
    stream = read_delivery_stream(spark, delta_path)
    codes = broadcast_if_small(pollutants.select(F.col("magnitud").alias("_code")).distinct(), 100_000)
    day = F.to_date(F.try_to_timestamp(F.trim("data"), F.lit("d/M/yyyy")))
    s = stream.withColumn("day", day).join(codes, stream.magnitud == codes._code)
    s = s.where(F.col("codi_eoi").isNotNull() & F.col("day").isNotNull())
    day_end = (F.datediff("day", F.lit("1970-01-01").cast("date")).cast("long") + 1) * 86400
    deadline = day_end + late_hours * 3600
    s = s.where(F.unix_seconds("delivered_at") <= deadline)
    present = [F.when(~is_missing(h), F.col(h)) for h in HOUR_COLUMNS]
    n = sum((~is_missing(h)).cast("int") for h in HOUR_COLUMNS)
    s = s.select(
        "codi_eoi", "magnitud", "day", "batch_id", "delivered_at",
        (F.unix_micros("delivered_at") / 1000).cast("long").alias("delivered_ms"),
        (deadline * 1000).alias("deadline_ms"),
        n.alias("n_hours"),
        F.aggregate(F.array(*present), F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))).alias("_sum"),
    ).withColumn("row_mean", F.when(F.col("n_hours") > 0, F.col("_sum") / F.col("n_hours")))
    agg = s.withWatermark("delivered_at", "0 seconds").groupBy("codi_eoi", "magnitud", "day").applyInPandasWithState(
        _daily_state_update, DAILY_OUTPUT, DAILY_STATE, "update", GroupStateTimeout.EventTimeTimeout
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{out}/daily")

    return agg.writeStream.outputMode("update").foreachBatch(handle).option(
        "checkpointLocation", checkpoint_dir
    ).trigger(availableNow=True).start()


def streamed_daily_means(spark: SparkSession, out_dir: str) -> DataFrame:
    """The daily means streamed into ``out_dir``, each from its latest on-time delivery."""
    cols = ["mean_valor", "n_hours", "batch_id", "delivered_ms"]
    best = F.max_by(F.struct(*cols), F.struct("batch_id", "delivered_ms")).alias("b")
    daily = read_appended(spark, f"{out_dir.rstrip('/')}/daily", DAILY_OUTPUT)
    return daily.groupBy("codi_eoi", "magnitud", "day").agg(best).select("codi_eoi", "magnitud", "day", "b.*")


def exceedance_alerts_stream(spark: SparkSession, delta_path: str, pollutants: DataFrame, out_dir: str,
                             checkpoint_dir: str):
    """One alert per station, pollutant and hour, from the first delivery showing a reading above threshold."""
    out = out_dir.rstrip("/")
    thr = broadcast_if_small(
        pollutants.where(F.col("llindar_horari").isNotNull()).select("magnitud", F.col("llindar_horari").alias("threshold")),
        100_000,
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        valid, _ = _valid_rows(batch, pollutants)
        long = unpivot_hours(valid.select(*KEY, "batch_id", "delivered_at", *HOUR_COLUMNS), drop_missing=True)
        long = long.withColumn("data_hora", reading_timestamp(F.col("day"), F.col("hour_slot")))
        hot = long.join(thr, "magnitud").where(F.col("valor") > F.col("threshold"))
        first = F.min_by(F.struct("batch_id", "delivered_at"), F.struct("batch_id", "delivered_at"))
        k = ["codi_eoi", "magnitud", "data_hora"]
        firsts = hot.groupBy(*k).agg(first.alias("f"))
        alerts = hot.join(firsts, k).where(
            (F.col("batch_id") == F.col("f.batch_id")) & (F.col("delivered_at") == F.col("f.delivered_at"))
        ).groupBy(*k, "threshold", "batch_id", "delivered_at").agg(F.max("valor").alias("valor")).select(
            *k, "valor", "threshold", F.col("batch_id").alias("first_batch_id"),
            F.col("delivered_at").alias("first_delivered_at"), F.year("data_hora").alias("year"),
        )
        alerts = alerts.persist()
        try:
            # Only the years at hand are read back, whether or not an earlier write of them was finished.
            years = broadcast_if_small(alerts.select("year").distinct())
            seen = streamed_alerts(spark, out).join(years, "year", "left_semi").select(*k)
            # A year's alerts are few; by days or tasks they would lie in more files than can be listed quickly.
            new = alerts.join(seen, k, "left_anti").repartition("year")
            new.write.mode("append").partitionBy("year").parquet(f"{out}/alerts")
        finally:
            alerts.unpersist()

    return read_delivery_stream(spark, delta_path).writeStream.foreachBatch(handle).option(
        "checkpointLocation", checkpoint_dir
    ).trigger(availableNow=True).start()


def streamed_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts raised so far in ``out_dir``."""
    return read_appended(spark, f"{out_dir.rstrip('/')}/alerts", ALERTS)
