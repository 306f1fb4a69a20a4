"""What people breathe: worst readings against alert thresholds, and means weighted by population."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.time import epoch_hours
from smogline.plans.aggregates import ANNUAL_STATION_MEANS_SQL, annual_station_means
from smogline.plans.bronze import BRONZE_CTE_SQL
from smogline.operators.spatial import pairs_between
from smogline.plans.common import SERIES, hourly_values, thresholds
from smogline.plans.geo import STATION_CATALOG_SQL, station_catalog
from smogline.session import broadcast_if_small, conform
from smogline.sources.tables import municipalities_of, stations_of


def daily_pollution_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station and day by its worst reading relative to the alert threshold.

    An index above 1 means that a threshold was exceeded.  Of equal ratios the smallest
    pollutant code counts, then the earliest hour.
    """
    h = hourly_values(spark, data_dir).join(thresholds(spark, data_dir).where("threshold > 0"), "magnitud")
    h = h.withColumn("ratio", F.col("vmax") / F.col("threshold")).withColumn("day", F.to_date("data_hora"))
    worst = F.max(F.struct("ratio", (-F.col("magnitud")).alias("m"), (-epoch_hours("data_hora")).alias("e"), "data_hora"))
    # One row per pollutant and day first, so that pollutants can be counted without a distinct count.
    out = h.groupBy(*SERIES, "day").agg(worst.alias("w")).groupBy("codi_eoi", "day").agg(
        F.max("w").alias("w"), F.count("*").alias("n_pollutants")
    )
    out = out.select("codi_eoi", "day", F.col("w.ratio").alias("pollution_index"), (-F.col("w.m")).alias("worst_magnitud"),
                     F.col("w.data_hora").alias("worst_hour"), "n_pollutants")
    return conform(
        out,
        "codi_eoi bigint, day date, pollution_index double, worst_magnitud bigint, worst_hour timestamp_ntz, n_pollutants int",
    )


DAILY_POLLUTION_INDEX_SQL = f"""WITH {BRONZE_CTE_SQL},
rated AS (
    SELECT b.codi_eoi, CAST(b.data_hora AS DATE) AS day, b.magnitud, b.data_hora, b.valor / p.llindar_horari AS ratio
    FROM bronze b JOIN aq_pollutants p ON b.magnitud = p.magnitud AND p.llindar_horari > 0 WHERE b.codi_eoi IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY codi_eoi, day ORDER BY ratio DESC, magnitud, data_hora) AS rn FROM rated
)
SELECT r.codi_eoi, r.day, r.ratio AS pollution_index, r.magnitud AS worst_magnitud, r.data_hora AS worst_hour, n.n_pollutants
FROM ranked r JOIN (SELECT codi_eoi, day, count(DISTINCT magnitud) AS n_pollutants FROM rated GROUP BY 1, 2) n
  ON r.codi_eoi = n.codi_eoi AND r.day = n.day
WHERE r.rn = 1"""


def station_exceedance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive days above the alert threshold for each station and pollutant.

    A day without readings ends a run; of equally long runs the earliest is given.
    """
    h = hourly_values(spark, data_dir).join(thresholds(spark, data_dir), "magnitud")
    days = h.groupBy(*SERIES, F.to_date("data_hora").alias("day")).agg(
        F.max((F.col("vmax") > F.col("threshold")).cast("int")).alias("over")
    )
    # Day number less the exceeding days so far is the same throughout a run and grows after it.
    number = F.datediff("day", F.lit("1970-01-01").cast("date"))
    run = number - F.sum("over").over(Window.partitionBy(*SERIES).orderBy("day"))
    over_day = F.when(F.col("over") == 1, F.col("day"))
    runs = days.withColumn("run", run).groupBy(*SERIES, "run").agg(
        F.sum("over").alias("n"), F.min(over_day).alias("streak_start"), F.max(over_day).alias("streak_end")
    )
    longest = F.max_by(F.struct("n", "streak_start", "streak_end"), F.struct("n", -F.col("run"))).alias("s")
    out = runs.groupBy(*SERIES).agg(longest, F.sum("n").alias("n_days_exceeding"))
    return conform(
        out.select(*SERIES, F.col("s.n").alias("longest_days"), "s.streak_start", "s.streak_end", "n_days_exceeding"),
        "codi_eoi bigint, magnitud bigint, longest_days int, streak_start date, streak_end date, n_days_exceeding bigint",
    )


STATION_EXCEEDANCE_STREAKS_SQL = f"""WITH {BRONZE_CTE_SQL},
days AS (
    SELECT b.codi_eoi, b.magnitud, CAST(b.data_hora AS DATE) AS day, max(b.valor) > any_value(p.llindar_horari) AS over
    FROM bronze b JOIN aq_pollutants p ON b.magnitud = p.magnitud AND p.llindar_horari IS NOT NULL
    WHERE b.codi_eoi IS NOT NULL GROUP BY 1, 2, 3
),
runs AS (
    SELECT codi_eoi, magnitud, min(day) AS a, max(day) AS b, count(*) AS n
    FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY codi_eoi, magnitud ORDER BY day) AS INTEGER) AS run
          FROM days WHERE over)
    GROUP BY codi_eoi, magnitud, run
),
best AS (SELECT *, row_number() OVER (PARTITION BY codi_eoi, magnitud ORDER BY n DESC, a) AS rn FROM runs)
SELECT s.codi_eoi, s.magnitud, coalesce(b.n, 0) AS longest_days, b.a AS streak_start, b.b AS streak_end, s.n_days_exceeding
FROM (SELECT codi_eoi, magnitud, count(*) FILTER (WHERE over) AS n_days_exceeding FROM days GROUP BY 1, 2) s
LEFT JOIN best b ON s.codi_eoi = b.codi_eoi AND s.magnitud = b.magnitud AND b.rn = 1"""


def county_population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual means of each county's municipalities weighted by their inhabitants.

    A station lies where the register says, or the catalog if it isn't registered.  Only
    municipalities with known inhabitants count; ``share_covered`` is the part of the county's
    people who live in one with a station.
    """
    towns = municipalities_of(spark, data_dir).where("codi_ine is not null and poblacio > 0").groupBy("codi_ine").agg(
        F.min(F.struct("codi_comarca", "poblacio", "superficie_km2")).alias("t")
    ).select("codi_ine", "t.*")
    register = stations_of(spark, data_dir).groupBy("codi_eoi").agg(F.min("codi_ine").alias("here"), F.lit(True).alias("known"))
    catalog = station_catalog(spark, data_dir).select("codi_eoi", "codi_ine")
    place = catalog.join(register, "codi_eoi", "left").select(
        "codi_eoi", F.when(F.col("known"), F.col("here")).otherwise(F.col("codi_ine")).alias("codi_ine")
    )
    means = annual_station_means(spark, data_dir).join(broadcast_if_small(place), "codi_eoi")
    local = means.groupBy("codi_ine", "magnitud", "year").agg(F.avg("mean_valor").alias("local_mean"))
    covered = local.join(broadcast_if_small(towns), "codi_ine").groupBy("codi_comarca", "magnitud", "year").agg(
        F.sum(F.col("local_mean") * F.col("poblacio")).alias("weighted"),
        F.sum("poblacio").alias("people_covered"),
        F.sum("superficie_km2").alias("area"),
    )
    people = towns.groupBy("codi_comarca").agg(F.sum("poblacio").alias("people"))
    out = covered.join(people, "codi_comarca").select(
        "codi_comarca", "magnitud", "year", (F.col("weighted") / F.col("people_covered")).alias("exposure"), "people_covered",
        (F.col("people_covered") / F.col("people")).alias("share_covered"),
        F.try_divide("people_covered", "area").alias("people_per_km2"),
    )
    return conform(
        out,
        "codi_comarca bigint, magnitud bigint, year int, exposure double, people_covered bigint, share_covered double, "
        "people_per_km2 double",
    )


COUNTY_POPULATION_EXPOSURE_SQL = f"""
WITH towns AS (SELECT * FROM aq_municipalities WHERE poblacio > 0),
places AS (
    SELECT c.codi_eoi, CASE WHEN s.codi_eoi IS NULL THEN c.codi_ine ELSE s.codi_ine END AS codi_ine
    FROM ({STATION_CATALOG_SQL}) c LEFT JOIN aq_stations s ON c.codi_eoi = s.codi_eoi
),
locals AS (
    SELECT p.codi_ine, a.magnitud, a.year, avg(a.mean_valor) AS local_mean
    FROM ({ANNUAL_STATION_MEANS_SQL}) a JOIN places p ON a.codi_eoi = p.codi_eoi GROUP BY 1, 2, 3
)
SELECT t.codi_comarca, l.magnitud, l.year, sum(l.local_mean * t.poblacio) / sum(t.poblacio) AS exposure,
       CAST(sum(t.poblacio) AS BIGINT) AS people_covered,
       sum(t.poblacio) / (SELECT sum(poblacio) FROM towns c WHERE c.codi_comarca = t.codi_comarca) AS share_covered,
       sum(t.poblacio) / nullif(sum(t.superficie_km2), 0) AS people_per_km2
FROM locals l JOIN towns t ON l.codi_ine = t.codi_ine GROUP BY 1, 2, 3"""


def estimates_around(places: DataFrame, stations: DataFrame, means: DataFrame, radius_km: float) -> DataFrame:
    """Level at each place as the mean of the stations within ``radius_km``, weighted by 1 / distance².

    ``places`` and ``stations`` have ``id``, ``lat`` and ``lon``; ``means`` has a station's ``mean_valor`` for
    each ``codi_eoi``, ``magnitud`` and ``year``.  Stations closer than 1 km count as 1 km away.
    """
    near = pairs_between(places, stations, radius_km).select(
        F.col("id_a").alias("id"), F.col("id_b").alias("codi_eoi"), F.greatest("distance_km", F.lit(1.0)).alias("km")
    )
    weight = 1 / F.pow("km", F.lit(2.0))
    found = means.join(broadcast_if_small(near), "codi_eoi").groupBy("id", "magnitud", "year").agg(
        (F.sum(weight * F.col("mean_valor")) / F.sum(weight)).alias("mean"),
        F.min("mean_valor").alias("low"), F.max("mean_valor").alias("high"),
        F.count("*").alias("n_stations"), F.min("km").alias("nearest_km"),
    )
    # Rounding must not take a mean of equal values past them.
    return found.withColumn("estimate", F.greatest("low", F.least("high", "mean"))).drop("mean", "low", "high")


def municipality_pollution_map(spark: SparkSession, data_dir: str, radius_km: float = 50.0) -> DataFrame:
    """Annual level of each pollutant in every municipality with a station within reach, whatever its borders."""
    towns = municipalities_of(spark, data_dir).where("codi_ine is not null").groupBy("codi_ine").agg(
        F.min(F.struct("latitud", "longitud")).alias("p")
    )
    places = towns.select(F.col("codi_ine").alias("id"), F.col("p.latitud").alias("lat"), F.col("p.longitud").alias("lon")).dropna()
    stations = station_catalog(spark, data_dir).select(F.col("codi_eoi").alias("id"), "lat", "lon").dropna()
    found = estimates_around(places, stations, annual_station_means(spark, data_dir), radius_km)
    return conform(
        found.withColumnRenamed("id", "codi_ine"),
        "codi_ine bigint, magnitud bigint, year int, estimate double, n_stations bigint, nearest_km double",
    )


_NEAR_SQL = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - m.latitud) / 2), 2)
        + cos(radians(m.latitud)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - m.longitud) / 2), 2))))"""
MUNICIPALITY_POLLUTION_MAP_SQL = f"""
WITH near AS (
    SELECT m.codi_ine, c.codi_eoi, greatest({_NEAR_SQL}, 1) AS km
    FROM aq_municipalities m, ({STATION_CATALOG_SQL}) c WHERE {_NEAR_SQL} <= 50
)
SELECT n.codi_ine, a.magnitud, a.year,
       greatest(min(a.mean_valor), least(max(a.mean_valor), sum(a.mean_valor / (km * km)) / sum(1 / (km * km)))) AS estimate,
       count(*) AS n_stations, min(km) AS nearest_km
FROM near n JOIN ({ANNUAL_STATION_MEANS_SQL}) a ON n.codi_eoi = a.codi_eoi GROUP BY 1, 2, 3"""


def weighted_gini(rows: DataFrame, keys: list[str], value: str, weight: str) -> DataFrame:
    """Gini index of ``value`` over the rows of each group, each counting ``weight`` times.

    The mean difference of all pairs follows from one sorted pass: between two neighbouring
    values lies their difference times the weights below and above it.  Returns ``keys``, ``people``
    (the summed weight), ``mean`` and ``gini``, null where the mean isn't above 0.
    """
    group = Window.partitionBy(*keys)
    ordered = group.orderBy(value, weight)
    gap = F.lead(value).over(ordered) - F.col(value)
    below = F.sum(weight).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    parts = rows.withColumns({"_gap": gap, "_below": below, "_all": F.sum(weight).over(group).cast("double")})
    sums = parts.groupBy(*keys).agg(
        F.sum(weight).alias("people"),
        (F.sum(F.col(value) * F.col(weight)) / F.sum(weight)).alias("mean"),
        F.sum(F.coalesce("_gap", F.lit(0.0)) * F.col("_below") * (F.col("_all") - F.col("_below"))).alias("_spread"),
    )
    people = F.col("people").cast("double")
    return sums.select(*keys, "people", "mean", F.when(F.col("mean") > 0, F.col("_spread") / (people * people * F.col("mean"))).alias("gini"))


def exposure_inequality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unequally people are exposed to each pollutant, year by year, and where most."""
    people = municipalities_of(spark, data_dir).where("poblacio > 0").groupBy("codi_ine").agg(F.min("poblacio").alias("poblacio"))
    rows = municipality_pollution_map(spark, data_dir).join(broadcast_if_small(people), "codi_ine")
    keys = ["magnitud", "year"]
    # Equal levels differ in their last digits by the order in which they were summed; rounded, they tie.
    level = F.struct(F.round("estimate", 9), -F.col("codi_ine"))
    worst = rows.groupBy(*keys).agg(F.max_by("codi_ine", level).alias("most_exposed"))
    found = weighted_gini(rows, keys, "estimate", "poblacio").join(worst, keys)
    year_before = Window.partitionBy("magnitud").orderBy("year").rangeBetween(-1, -1)
    return conform(
        found.withColumnRenamed("mean", "mean_exposure").withColumn("prev_gini", F.max("gini").over(year_before)),
        "magnitud bigint, year int, people bigint, mean_exposure double, gini double, prev_gini double, most_exposed bigint",
    )


EXPOSURE_INEQUALITY_TREND_SQL = f"""
WITH x AS (
    SELECT e.*, m.poblacio AS p FROM ({MUNICIPALITY_POLLUTION_MAP_SQL}) e JOIN aq_municipalities m ON e.codi_ine = m.codi_ine WHERE m.poblacio > 0
),
s AS (
    SELECT magnitud, year, CAST(sum(p) AS BIGINT) AS people, sum(estimate * p) / sum(p) AS mean_exposure,
           min_by(codi_ine, (-round(estimate, 9), codi_ine)) AS most_exposed FROM x GROUP BY 1, 2
),
g AS (
    SELECT a.magnitud, a.year, sum(CAST(a.p AS DOUBLE) * b.p * abs(a.estimate - b.estimate)) AS spread
    FROM x a JOIN x b ON a.magnitud = b.magnitud AND a.year = b.year GROUP BY 1, 2
),
r AS (
    SELECT s.*, CASE WHEN mean_exposure > 0 THEN spread / (2 * pow(CAST(people AS DOUBLE), 2) * mean_exposure) END AS gini
    FROM s JOIN g ON s.magnitud = g.magnitud AND s.year = g.year
)
SELECT r.magnitud, r.year, r.people, r.mean_exposure, r.gini, b.gini AS prev_gini, r.most_exposed
FROM r LEFT JOIN r b ON b.magnitud = r.magnitud AND b.year = r.year - 1"""
