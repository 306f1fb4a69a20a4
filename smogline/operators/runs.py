"""Runs in hourly series: gaps, repeated values, threshold episodes, rolling
windows and interpolation.

Series are keyed by station and pollutant code and ordered by whole hours
since 1970 (``epoch_hours``).  All windows are partitioned by series, whose
size is bounded by its time span, and use running frames that Spark
evaluates in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogline.functions.time import epoch_hours, hours_to_timestamp


def with_hour_index(df: DataFrame, ts: str = "data_hora") -> DataFrame:
    return df.withColumn("_h", epoch_hours(ts))


def gaps(hours: DataFrame, keys: list[str]) -> DataFrame:
    """Maximal runs of missing whole hours between a series' present hours.

    ``hours`` has one row per series and present ``data_hora``.
    Output: keys, ``gap_start``, ``gap_end``, ``n_hours``.
    """
    h = with_hour_index(hours)
    w = Window.partitionBy(*keys).orderBy("_h")
    h = h.withColumn("_prev", F.lag("_h").over(w)).where(F.col("_h") - F.col("_prev") > 1)
    return h.select(
        *keys,
        hours_to_timestamp(F.col("_prev") + 1).alias("gap_start"),
        hours_to_timestamp(F.col("_h") - 1).alias("gap_end"),
        (F.col("_h") - F.col("_prev") - 1).alias("n_hours"),
    )


def islands(df: DataFrame, keys: list[str], breaks: F.Column) -> DataFrame:
    """Adds ``_run``, a running count of ``breaks`` per series in ``_h`` order; rows of one run share it."""
    w = Window.partitionBy(*keys).orderBy("_h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("_run", F.sum(breaks.cast("long")).over(w))


def interpolate(values: DataFrame, keys: list[str], max_gap: int) -> DataFrame:
    """Linear interpolation across gaps of at most ``max_gap`` missing hours.

    ``values`` has one row per series and present ``data_hora`` with
    ``value``.  Each present hour emits itself plus the filled hours up to the
    next present hour, so no join is needed.
    """
    h = with_hour_index(values)
    w = Window.partitionBy(*keys).orderBy("_h")
    h = h.withColumn("_nh", F.lead("_h").over(w)).withColumn("_nv", F.lead("value").over(w))
    gap = F.col("_nh") - F.col("_h") - 1
    steps = F.when((gap >= 1) & (gap <= max_gap), F.sequence(F.lit(0), gap.cast("int"))).otherwise(F.array(F.lit(0)))
    e = h.select(*keys, "_h", "value", "_nh", "_nv", F.explode(steps).alias("_s"))
    frac = F.col("_s") / (F.col("_nh") - F.col("_h"))
    return e.select(
        *keys,
        hours_to_timestamp(F.col("_h") + F.col("_s")).alias("data_hora"),
        F.when(F.col("_s") == 0, F.col("value"))
        .otherwise(F.col("value") + (F.col("_nv") - F.col("value")) * frac)
        .alias("valor"),
        (F.col("_s") > 0).alias("filled"),
    )
