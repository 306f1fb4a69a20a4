"""Wide-to-long reshaping of the hourly export and timestamp construction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.time import parse_day_strict, reading_timestamp
from smogline.functions.values import nan_to_null
from smogline.schema import HOUR_COLUMNS


def unpivot_hours(wide: DataFrame, *, drop_missing: bool = False) -> DataFrame:
    """One row per hour column of each wide row: 24 rows per input row.

    Adds ``hour_slot`` (1..24), ``hora`` (the source label, '01h'..'24h') and
    ``valor`` (NaN read as null).  With ``drop_missing`` the rows without a
    reading are removed.  Catalyst plans the unpivot as an ``Expand`` inside
    one code-generated stage, so no shuffle is involved.
    """
    ids = [c for c in wide.columns if c not in HOUR_COLUMNS]
    long = wide.unpivot(ids, HOUR_COLUMNS, "hour_col", "valor")
    long = long.select(
        *ids,
        F.substring("hour_col", 2, 2).cast("int").alias("hour_slot"),
        F.concat(F.substring("hour_col", 2, 2), F.lit("h")).alias("hora"),
        nan_to_null("valor").alias("valor"),
    )
    if drop_missing:
        long = long.where(F.col("valor").isNotNull())
    return long


def first_reading_slot(wide: DataFrame) -> F.Column:
    """The first hour column (1..24) of a wide row holding a reading, null if none."""
    slots = [F.when(F.col(h).isNotNull() & ~F.isnan(F.col(h)), F.lit(i)) for i, h in enumerate(HOUR_COLUMNS, 1)]
    return F.coalesce(*slots)


def with_day(wide: DataFrame, *, strict: bool = True) -> DataFrame:
    """Adds ``day``, the export's day-first date; a bad date fails the job when ``strict``."""
    from smogline.functions.time import parse_day

    day = parse_day_strict("data") if strict else parse_day("data")
    return wide.withColumn("day", day)


def with_reading_time(long: DataFrame) -> DataFrame:
    """Adds ``data_hora`` from ``day`` and ``hour_slot``; hour 24 is 00:00 of the same day."""
    return long.withColumn("data_hora", reading_timestamp(F.col("day"), F.col("hour_slot")))
