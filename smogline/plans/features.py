"""Daily feature rows for forecasting models: nothing in a row but its target comes from its own day or later."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.plans.aggregates import DAILY_MEANS_SQL, daily_means
from smogline.plans.common import SERIES
from smogline.session import broadcast_if_small, conform
from smogline.sources.tables import pollutants_of, stations_of


def day_features(days: DataFrame, stations: DataFrame) -> DataFrame:
    """Features of each series' days.

    ``days`` has one row per station, pollutant and ``day`` with its ``target``; ``stations`` has one
    row per station with its county, type and area class.  Windows count calendar days, so days
    without readings are gaps and not skipped.
    """
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    known = days.join(broadcast_if_small(stations), "codi_eoi", "left").withColumn("n_day", number)

    # What the other stations of the county add up to: those before this one and those after it.
    # Running sums from both ends need no subtraction, which would lose digits beside a spike.
    here = Window.partitionBy("codi_comarca", "magnitud", "n_day")
    ends = [here.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("codi_eoi"), F.desc("codi_eoi"))]
    total = sum(F.coalesce(F.sum("target").over(w), F.lit(0.0)) for w in ends)
    others = sum(F.count("target").over(w) for w in ends)
    known = known.withColumns({"others_total": total, "others": others})
    county = known.where(F.col("codi_comarca").isNotNull()).groupBy("codi_comarca", "magnitud", (F.col("n_day") + 1).alias("n_day")).agg(
        F.avg("target").alias("county_mean")
    )

    series = Window.partitionBy(*SERIES).orderBy("n_day")
    ago = lambda first, last: series.rangeBetween(-first, -last)
    rows = known.select(
        *SERIES, "day", "n_day", "target", "codi_comarca", "tipus_estacio", "area_urbana",
        F.max("target").over(ago(1, 1)).alias("lag_1"),
        F.max("target").over(ago(7, 7)).alias("lag_7"),
        F.avg("target").over(ago(7, 1)).alias("mean_7"),
        F.avg("target").over(ago(28, 1)).alias("mean_28"),
        F.max(F.try_divide("others_total", "others")).over(ago(1, 1)).alias("others_mean"),
    )
    rows = rows.join(county, ["codi_comarca", "magnitud", "n_day"], "left")
    # A station without a reading the day before has no part in the county's mean of that day.
    county_lag = F.when(F.col("lag_1").isNull(), F.col("county_mean")).otherwise(F.col("others_mean"))
    return rows.select(
        *SERIES, "day", "target", "lag_1", "lag_7", "mean_7", "mean_28",
        F.when(F.col("codi_comarca").isNotNull(), county_lag).alias("county_lag_1"),
        (F.weekday("day") + 1).alias("weekday"), F.dayofyear("day").alias("day_of_year"), "tipus_estacio", "area_urbana",
    )


def series_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily means of all listed pollutants in µg/m3, with lags, trailing means, the county and the calendar."""
    factors = broadcast_if_small(pollutants_of(spark, data_dir).select("magnitud", "factor_ugm3"), 100_000)
    days = daily_means(spark, data_dir).join(factors, "magnitud").select(
        *SERIES, "day", (F.col("mean_valor") * F.col("factor_ugm3")).alias("target")
    )
    register = stations_of(spark, data_dir).groupBy("codi_eoi").agg(
        F.min(F.struct("codi_comarca", "tipus_estacio", "area_urbana")).alias("s")
    )
    return conform(
        day_features(days, register.select("codi_eoi", "s.*")),
        "codi_eoi bigint, magnitud bigint, day date, target double, lag_1 double, lag_7 double, mean_7 double, "
        "mean_28 double, county_lag_1 double, weekday int, day_of_year int, tipus_estacio string, area_urbana string",
    )


SERIES_DAY_FEATURES_SQL = f"""
WITH d AS (
    SELECT m.codi_eoi, m.magnitud, m.day, m.mean_valor * p.factor_ugm3 AS target, s.codi_comarca, s.tipus_estacio, s.area_urbana
    FROM ({DAILY_MEANS_SQL}) m JOIN aq_pollutants p ON m.magnitud = p.magnitud LEFT JOIN aq_stations s ON m.codi_eoi = s.codi_eoi
)
SELECT codi_eoi, magnitud, day, target,
       max(target) OVER (series RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS lag_1,
       max(target) OVER (series RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING) AS lag_7,
       avg(target) OVER (series RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_7,
       avg(target) OVER (series RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS mean_28,
       (SELECT avg(o.target) FROM d o WHERE o.codi_comarca = d.codi_comarca AND o.magnitud = d.magnitud
        AND o.day = d.day - 1 AND o.codi_eoi <> d.codi_eoi) AS county_lag_1,
       CAST(isodow(day) AS INTEGER) AS weekday, CAST(dayofyear(day) AS INTEGER) AS day_of_year, tipus_estacio, area_urbana
FROM d WINDOW series AS (PARTITION BY codi_eoi, magnitud ORDER BY day)"""
