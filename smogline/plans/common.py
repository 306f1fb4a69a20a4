"""Shared inputs of the analytical jobs: bronze readings and hourly series values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.time import reading_timestamp
from smogline.functions.values import is_missing
from smogline.plans.bronze import bronze_rows, repaired_rows
from smogline.schema import HOUR_COLUMNS
from smogline.session import broadcast_if_small, parts_for, stored_buckets
from smogline.sources.tables import EXPORT, pollutants_of, table_path

SERIES = ["codi_eoi", "magnitud"]


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings with order columns (see ``bronze_rows``)."""
    return bronze_rows(spark, data_dir)


def series_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings whose station and pollutant codes are both present."""
    return bronze(spark, data_dir).where(F.col("codi_eoi").isNotNull() & F.col("magnitud").isNotNull())


def combined_days(repaired: DataFrame) -> DataFrame:
    """One row per station, pollutant and day with ``value``, the mean of each hour from 0 to 23.

    Days that the export holds several times also have ``repeated``: number, sum, lowest and
    highest of each hour's readings.  For all others, these follow from the value.
    """
    hours = F.array(*[F.when(~is_missing(h), F.col(h)) for h in HOUR_COLUMNS[-1:] + HOUR_COLUMNS[:-1]])  # hour 24 is hour 0
    days = repaired.groupBy(*SERIES, "day").agg(F.collect_list(hours).alias("rows"))

    def summary(hour: F.Column) -> F.Column:
        present = F.array_compact(F.transform("rows", lambda row: row[hour]))
        return F.struct(
            F.size(present).cast("long").alias("n"), F.aggregate(present, F.lit(0.0), lambda a, b: a + b).alias("total"),
            F.array_min(present).alias("vmin"), F.array_max(present).alias("vmax"),
        )

    several = F.size("rows") > 1
    days = days.withColumn("repeated", F.when(several, F.transform(F.sequence(F.lit(0), F.lit(23)), summary)))
    means = F.transform("repeated", lambda r: F.when(r.n > 0, r.total / r.n))
    return days.select(*SERIES, "day", F.when(several, means).otherwise(F.col("rows")[0]).alias("value"), "repeated")


def hours_of(days: DataFrame) -> DataFrame:
    """One row per hour with readings of ``combined_days``."""
    hours = days.select(*SERIES, "day", "repeated", F.posexplode("value").alias("hour", "value")).where("value is not null")
    known = F.get("repeated", F.col("hour"))
    return hours.select(
        *SERIES, reading_timestamp(F.col("day"), F.col("hour")).alias("data_hora"), F.coalesce(known.n, F.lit(1).cast("long")).alias("n"),
        *[F.coalesce(known[c], "value").alias(c) for c in ("total", "vmin", "vmax")], "value",
    )


def series_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """``combined_days`` of the export, written once per export state with each series in one file."""
    path = table_path(data_dir, EXPORT)

    def build() -> DataFrame:
        return combined_days(repaired_rows(spark, data_dir).where(F.col("codi_eoi").isNotNull() & F.col("magnitud").isNotNull()))

    return stored_buckets(spark, "hourly", [path], build, SERIES, parts_for(spark, path), order="day", version="2")


def hourly_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station, pollutant and hour: ``n`` readings, their ``total``,
    ``vmin``, ``vmax`` and ``value`` (the mean).

    Repeated readings of one hour are combined here once; the sums let later
    jobs rebuild exact means over all readings, repeats included.  The table is
    stored by days, each series in one file, so that jobs by series move no rows.
    """
    return hours_of(series_days(spark, data_dir))


def thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pollutant codes with an hourly alert threshold; a fixed list, broadcast after a size check."""
    p = pollutants_of(spark, data_dir).where(F.col("llindar_horari").isNotNull())
    return broadcast_if_small(p.select("magnitud", F.col("llindar_horari").alias("threshold")), 100_000)
