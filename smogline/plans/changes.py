"""What changes over the years: seasons apart from trends, the counties behind a rise or fall, and one scale for all pollutants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.time import month_start
from smogline.operators.quantiles import exact_quantiles
from smogline.plans.aggregates import ANNUAL_STATION_MEANS_SQL, annual_station_means
from smogline.plans.bronze import BRONZE_CTE_SQL
from smogline.plans.common import SERIES, bronze, hourly_values
from smogline.plans.geo import STATION_CATALOG_SQL, station_catalog
from smogline.session import broadcast_if_small, conform
from smogline.sources.tables import stations_of


def decompose(months: DataFrame, keys: list[str]) -> DataFrame:
    """``months`` (``keys``, month, valor) with its trend, season and remainder.

    The trend is the centred mean of a year, its two outermost months counting half, and exists
    only where no month of it is missing.  A season exists only if every calendar month has a
    trend in some year; the twelve then add up to 0.
    """
    around = Window.partitionBy(*keys).orderBy("_m")
    wide, inner = around.rangeBetween(-6, 6), around.rangeBetween(-5, 5)
    rows = months.withColumn("_m", F.year("month") * 12 + F.month("month")).withColumn(
        "trend", F.when(F.count("valor").over(wide) == 13, (F.sum("valor").over(wide) + F.sum("valor").over(inner)) / 24)
    ).withColumn("_of_year", F.month("month"))
    usual = rows.where("trend is not null").groupBy(*keys, "_of_year").agg(F.avg(F.col("valor") - F.col("trend")).alias("_usual"))
    series = Window.partitionBy(*keys)
    seasons = usual.select(
        *keys, "_of_year", F.when(F.count("*").over(series) == 12, F.col("_usual") - F.avg("_usual").over(series)).alias("season")
    )
    return rows.join(seasons, [*keys, "_of_year"], "left").select(
        *keys, "month", "valor", "trend", "season", (F.col("valor") - F.col("trend") - F.col("season")).alias("remainder")
    )


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means of every series, split into trend, yearly season and remainder."""
    months = hourly_values(spark, data_dir).groupBy(*SERIES, month_start("data_hora").alias("month")).agg(
        (F.sum("total") / F.sum("n")).alias("valor")
    )
    return conform(
        decompose(months, SERIES),
        "codi_eoi bigint, magnitud bigint, month date, valor double, trend double, season double, remainder double",
    )


SEASONAL_DECOMPOSITION_SQL = f"""WITH {BRONZE_CTE_SQL},
m AS (
    SELECT codi_eoi, magnitud, CAST(date_trunc('month', data_hora) AS DATE) AS month, avg(valor) AS valor
    FROM bronze WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL GROUP BY 1, 2, 3
),
t AS (
    SELECT a.codi_eoi, a.magnitud, a.month, any_value(a.valor) AS valor,
           CASE WHEN count(*) = 13 THEN sum(b.valor * CASE WHEN abs(datediff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
    FROM m a JOIN m b ON a.codi_eoi = b.codi_eoi AND a.magnitud = b.magnitud AND abs(datediff('month', a.month, b.month)) <= 6
    GROUP BY 1, 2, 3
),
u AS (SELECT codi_eoi, magnitud, month(month) AS k, avg(valor - trend) AS usual FROM t WHERE trend IS NOT NULL GROUP BY 1, 2, 3),
y AS (SELECT codi_eoi, magnitud, avg(usual) AS middle FROM u GROUP BY 1, 2 HAVING count(*) = 12)
SELECT t.*, u.usual - y.middle AS season, t.valor - t.trend - (u.usual - y.middle) AS remainder
FROM t LEFT JOIN u ON t.codi_eoi = u.codi_eoi AND t.magnitud = u.magnitud AND month(t.month) = u.k
LEFT JOIN y ON t.codi_eoi = y.codi_eoi AND t.magnitud = y.magnitud"""


def county_change_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each county adds to a pollutant's change from one year to the next.

    Only stations with readings in both years count, so that opening or closing one changes
    nothing.  The contributions of a pollutant and year add up to the network's mean change.
    """
    register = stations_of(spark, data_dir).groupBy("codi_eoi").agg(F.min("codi_comarca").alias("here"), F.lit(True).alias("known"))
    counties = station_catalog(spark, data_dir).select("codi_eoi", "codi_comarca").join(register, "codi_eoi", "left").select(
        "codi_eoi", F.when(F.col("known"), F.col("here")).otherwise(F.col("codi_comarca")).alias("codi_comarca")
    ).where("codi_comarca is not null")
    year_before = Window.partitionBy(*SERIES).orderBy("year").rangeBetween(-1, -1)
    change = F.col("mean_valor") - F.max("mean_valor").over(year_before)
    changes = annual_station_means(spark, data_dir).withColumn("change", change).where("change is not null").join(
        broadcast_if_small(counties), "codi_eoi"
    )
    here = changes.groupBy("codi_comarca", "magnitud", "year").agg(F.count("*").alias("n_stations"), F.sum("change").alias("total"))
    network = Window.partitionBy("magnitud", "year")
    everywhere = F.sum("n_stations").over(network)
    return conform(
        here.withColumns({"contribution": F.col("total") / everywhere, "network_change": F.sum("total").over(network) / everywhere}),
        "codi_comarca bigint, magnitud bigint, year int, n_stations bigint, contribution double, network_change double",
    )


COUNTY_CHANGE_CONTRIBUTIONS_SQL = f"""
WITH a AS ({ANNUAL_STATION_MEANS_SQL}),
c AS (
    SELECT k.codi_eoi, CASE WHEN s.codi_eoi IS NULL THEN k.codi_comarca ELSE s.codi_comarca END AS codi_comarca
    FROM ({STATION_CATALOG_SQL}) k LEFT JOIN aq_stations s ON k.codi_eoi = s.codi_eoi
),
d AS (
    SELECT c.codi_comarca, a.magnitud, a.year, a.mean_valor - b.mean_valor AS change
    FROM a JOIN a b ON a.codi_eoi = b.codi_eoi AND a.magnitud = b.magnitud AND a.year = b.year + 1
    JOIN c ON a.codi_eoi = c.codi_eoi AND c.codi_comarca IS NOT NULL
),
n AS (SELECT magnitud, year, count(*) AS n, avg(change) AS network_change FROM d GROUP BY 1, 2)
SELECT d.codi_comarca, d.magnitud, d.year, count(*) AS n_stations, sum(d.change) / any_value(n.n) AS contribution,
       any_value(n.network_change) AS network_change
FROM d JOIN n ON d.magnitud = n.magnitud AND d.year = n.year GROUP BY 1, 2, 3"""


def robust_scaled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading as its distance from the pollutant's median, in interquartile ranges.

    Models can then learn from all pollutants at once, whatever their units and outliers.
    """
    rows = bronze(spark, data_dir).where("magnitud is not null").select(*SERIES, "data_hora", "valor")
    # One row for each pollutant code.
    quartiles = broadcast_if_small(exact_quantiles(rows, ["magnitud"], "valor", [0.25, 0.5, 0.75]), 100_000)
    q = F.col("quantiles")
    scaled = F.try_divide(F.col("valor") - q[1], q[2] - q[0])
    return conform(
        rows.join(quartiles, "magnitud", "left").withColumn("scaled", scaled),
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, scaled double",
    )


ROBUST_SCALED_READINGS_SQL = f"""WITH {BRONZE_CTE_SQL},
q AS (
    SELECT magnitud, quantile_cont(valor, 0.5) AS middle, quantile_cont(valor, 0.75) - quantile_cont(valor, 0.25) AS spread
    FROM bronze GROUP BY 1
)
SELECT b.codi_eoi, b.magnitud, b.data_hora, b.valor, (b.valor - q.middle) / nullif(q.spread, 0) AS scaled
FROM bronze b JOIN q ON b.magnitud = q.magnitud"""
