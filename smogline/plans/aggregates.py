"""Summary statistics of the bronze readings: daily, monthly and annual means,
cycles by hour and weekday, percentiles, threshold counts and rankings.

Every aggregation here combines partial results map-side, so a station or a
county holding a large share of the rows sends only one partial row per task
and group through the shuffle.  Distinct-hour counts are taken from the
hourly table (one row per series hour) rather than with ``countDistinct``,
which would shuffle every reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.time import month_start, sunday_week
from smogline.operators.quantiles import exact_quantiles
from smogline.plans.common import SERIES, bronze, hourly_values, series_readings, thresholds
from smogline.session import broadcast_if_small, conform
from smogline.sources.tables import pollutants_of


def daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, pollutant and day: mean, extremes, reading count and distinct hours."""
    h = hourly_values(spark, data_dir).withColumn("day", F.to_date("data_hora"))
    out = h.groupBy(*SERIES, "day").agg(
        (F.sum("total") / F.sum("n")).alias("mean_valor"),
        F.min("vmin").alias("min_valor"),
        F.max("vmax").alias("max_valor"),
        F.sum("n").alias("n_readings"),
        F.count("*").alias("n_hours"),
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, day date, mean_valor double, min_valor double, "
        "max_valor double, n_readings bigint, n_hours int",
    )


def annual_station_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, pollutant and year: mean, reading count, distinct hours and hour coverage."""
    h = hourly_values(spark, data_dir).withColumn("year", F.year("data_hora"))
    out = h.groupBy(*SERIES, "year").agg(
        (F.sum("total") / F.sum("n")).alias("mean_valor"),
        F.sum("n").alias("n_readings"),
        F.count("*").alias("n_hours"),
    )
    hours_in_year = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)), F.make_date("year", F.lit(1), F.lit(1))) * 24
    out = out.withColumn("coverage", F.col("n_hours") / hours_in_year)
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, year int, mean_valor double, n_readings bigint, "
        "n_hours bigint, coverage double",
    )


def monthly_county_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, pollutant and month: mean reading, reading count and contributing stations."""
    b = bronze(spark, data_dir).where(F.col("nom_comarca").isNotNull() & F.col("magnitud").isNotNull())
    # Per station first, so the distinct-station count needs no second pass over readings.
    per_station = b.groupBy("nom_comarca", "magnitud", month_start("data_hora").alias("month"), "codi_eoi").agg(
        F.sum("valor").alias("total"), F.count("valor").alias("n")
    )
    out = per_station.groupBy("nom_comarca", "magnitud", "month").agg(
        (F.sum("total") / F.sum("n")).alias("mean_valor"),
        F.sum("n").alias("n_readings"),
        F.count("codi_eoi").alias("n_stations"),
    )
    return conform(
        out,
        "nom_comarca string, magnitud bigint, month date, mean_valor double, n_readings bigint, n_stations bigint",
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading by hour of day for each pollutant and station type."""
    b = bronze(spark, data_dir).where(F.col("magnitud").isNotNull())
    out = b.groupBy("magnitud", "tipus_estacio", F.hour("data_hora").alias("hour")).agg(
        F.avg("valor").alias("mean_valor"), F.count("valor").alias("n_readings")
    )
    return conform(out, "magnitud bigint, tipus_estacio string, hour int, mean_valor double, n_readings bigint")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean reading by ISO weekday (1 Monday .. 7 Sunday) for each pollutant and area class."""
    b = bronze(spark, data_dir).where(F.col("magnitud").isNotNull())
    weekday = ((F.dayofweek("data_hora") + 5) % 7) + 1
    out = b.groupBy("magnitud", "area_urbana", weekday.alias("weekday")).agg(
        F.avg("valor").alias("mean_valor"), F.count("valor").alias("n_readings")
    )
    return conform(out, "magnitud bigint, area_urbana string, weekday int, mean_valor double, n_readings bigint")


def station_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median, 95th and 98th percentiles (linear interpolation) and maximum per series and year."""
    b = series_readings(spark, data_dir).select(*SERIES, F.year("data_hora").alias("year"), "valor")
    keys = [*SERIES, "year"]
    sizes = b.groupBy(*keys).agg(F.max("valor").alias("max_valor"), F.count("valor").alias("n_readings"))
    out = sizes.join(exact_quantiles(b, keys, "valor", [0.5, 0.95, 0.98]), keys).select(
        *keys, *[F.col("quantiles")[i].alias(n) for i, n in enumerate(["p50", "p95", "p98"])], "max_valor", "n_readings"
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, year int, p50 double, p95 double, p98 double, "
        "max_valor double, n_readings bigint",
    )


def approx_station_percentiles(spark: SparkSession, data_dir: str, sketch_size: int = 2000) -> DataFrame:
    """Approximate percentiles per series and year, within 1% of rank of the exact ones.

    Each group is one mergeable quantile sketch, read at every thousandth of rank.  A percentile
    lies on the line between the two readings around it, whose ranks follow from the group's
    size; a sketch of ``sketch_size`` misses a rank by about 0.2%.
    """
    b = series_readings(spark, data_dir).withColumn("year", F.year("data_hora"))
    groups = b.groupBy(*SERIES, "year").agg(
        F.kll_sketch_agg_double("valor", F.lit(sketch_size)).alias("sketch"), F.count("valor").alias("n_readings")
    )
    ranks = F.array(*[F.lit(i / 1000) for i in range(1001)])
    read = groups.select(*SERIES, "year", "n_readings", F.kll_sketch_get_quantile_double("sketch", ranks).alias("q"))

    def percentile(p: float) -> F.Column:
        place = F.lit(p) * (F.col("n_readings") - 1)
        below = F.floor(place)
        value = lambda i: F.get("q", F.round((i + 0.5) / F.col("n_readings") * 1000).cast("int"))
        low, high = value(below), value(F.least(below + 1, F.col("n_readings") - 1))
        return low + (high - low) * (place - below)

    out = read.select(*SERIES, "year", percentile(0.5).alias("p50"), percentile(0.95).alias("p95"),
                      percentile(0.98).alias("p98"), "n_readings")
    return conform(
        out, "codi_eoi bigint, magnitud bigint, year int, p50 double, p95 double, p98 double, n_readings bigint"
    )


def approx_distinct_station_hours(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct station, pollutant and hour combinations per county and year."""
    b = bronze(spark, data_dir).where(
        F.col("nom_comarca").isNotNull() & F.col("codi_eoi").isNotNull() & F.col("magnitud").isNotNull()
    )
    out = b.groupBy("nom_comarca", F.year("data_hora").alias("year")).agg(
        F.approx_count_distinct(F.xxhash64("codi_eoi", "magnitud", "data_hora"), rsd).alias("approx_distinct"),
        F.count("*").alias("n_readings"),
    )
    return conform(out, "nom_comarca string, year int, approx_distinct bigint, n_readings bigint")


def weekly_mean_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, calendar year and Sunday-based week: mean, extremes and count."""
    h = hourly_values(spark, data_dir)
    out = h.groupBy(*SERIES, F.year("data_hora").alias("year"), sunday_week("data_hora").alias("week")).agg(
        (F.sum("total") / F.sum("n")).alias("mean_valor"),
        F.min("vmin").alias("min_valor"),
        F.max("vmax").alias("max_valor"),
        F.sum("n").alias("n_readings"),
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, year int, week int, mean_valor double, min_valor double, "
        "max_valor double, n_readings bigint",
    )


def exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours above each pollutant's alert threshold per station and year."""
    h = hourly_values(spark, data_dir).join(thresholds(spark, data_dir), "magnitud")
    out = h.groupBy(*SERIES, F.year("data_hora").alias("year"), "threshold").agg(
        F.count("*").alias("n_hours"),
        F.sum((F.col("vmax") > F.col("threshold")).cast("long")).alias("n_exceeding"),
    )
    out = out.withColumn("share_exceeding", F.col("n_exceeding") / F.col("n_hours"))
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, year int, n_hours bigint, n_exceeding bigint, "
        "share_exceeding double, threshold double",
    )


def station_type_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly difference between traffic and background stations' means per county and pollutant."""
    b = bronze(spark, data_dir).where(
        F.col("nom_comarca").isNotNull() & F.col("magnitud").isNotNull()
        & F.col("tipus_estacio").isin("traffic", "background")
    )
    t = F.col("tipus_estacio")
    out = b.groupBy("nom_comarca", "magnitud", month_start("data_hora").alias("month")).agg(
        F.avg(F.when(t == "traffic", F.col("valor"))).alias("traffic_mean"),
        F.avg(F.when(t == "background", F.col("valor"))).alias("background_mean"),
        F.count(F.when(t == "traffic", F.col("valor"))).alias("n_traffic"),
        F.count(F.when(t == "background", F.col("valor"))).alias("n_background"),
    )
    out = out.withColumn("gap", F.col("traffic_mean") - F.col("background_mean"))
    return conform(
        out,
        "nom_comarca string, magnitud bigint, month date, traffic_mean double, background_mean double, "
        "gap double, n_traffic bigint, n_background bigint",
    )


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means per pollutant with station, municipality, county and network subtotals.

    One grouping-sets aggregation: each reading is expanded into its four
    levels inside the map stage and combined before the shuffle.
    """
    b = bronze(spark, data_dir).where(F.col("magnitud").isNotNull()).withColumn("month", month_start("data_hora"))
    g = b.groupingSets(
        [
            ["nom_comarca", "municipi", "codi_eoi", "magnitud", "month"],
            ["nom_comarca", "municipi", "magnitud", "month"],
            ["nom_comarca", "magnitud", "month"],
            ["magnitud", "month"],
        ],
        "nom_comarca", "municipi", "codi_eoi", "magnitud", "month",
    )
    out = g.agg(
        F.avg("valor").alias("mean_valor"),
        F.count("valor").alias("n_readings"),
        F.grouping("nom_comarca").alias("_gc"),
        F.grouping("municipi").alias("_gm"),
        F.grouping("codi_eoi").alias("_gs"),
    )
    level = (
        F.when(F.col("_gc") == 1, F.lit("all"))
        .when(F.col("_gm") == 1, F.lit("county"))
        .when(F.col("_gs") == 1, F.lit("municipality"))
        .otherwise(F.lit("station"))
    )
    out = out.withColumn("level", level)
    return conform(
        out,
        "level string, nom_comarca string, municipi string, codi_eoi bigint, magnitud bigint, month date, "
        "mean_valor double, n_readings bigint",
    )


def station_pollutant_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-by-pollutant matrix of reading counts, one column ``m<code>`` per listed pollutant.

    The pollutant list is a fixed dimension table; its codes name the output
    columns, so they are read once on the driver.  The pivot itself is one
    map-side combined aggregation.
    """
    codes = sorted(r.magnitud for r in pollutants_of(spark, data_dir).select("magnitud").distinct().collect()
                   if r.magnitud is not None)
    b = bronze(spark, data_dir).where(F.col("codi_eoi").isNotNull())
    m = F.col("magnitud")
    aggs = [F.count(F.when(m == c, F.lit(1))).alias(f"m{c}") for c in codes]
    aggs.append(F.count(F.when(m.isNull() | ~m.isin(codes), F.lit(1))).alias("n_other"))
    aggs.append(F.count("*").alias("n_total"))
    out = b.groupBy("codi_eoi").agg(*aggs)
    spec = ", ".join(["codi_eoi bigint"] + [f"m{c} bigint" for c in codes] + ["n_other bigint", "n_total bigint"])
    return conform(out, spec)


def monthly_series_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and calendar month: mean of all readings."""
    h = hourly_values(spark, data_dir)
    return h.groupBy(*SERIES, month_start("data_hora").alias("month")).agg(
        (F.sum("total") / F.sum("n")).alias("mean_valor")
    )


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of monthly means against month index, per year, for every series."""
    m = monthly_series_means(spark, data_dir)
    idx = (F.year("month") * 12 + F.month("month")).cast("double")
    out = m.groupBy(*SERIES).agg(
        (F.regr_slope("mean_valor", idx) * 12).alias("slope_per_year"),
        F.count("*").alias("n_months"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, slope_per_year double, n_months int, first_month date, last_month date",
    )


def yoy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each series' annual mean against the calendar year before."""
    a = annual_station_means(spark, data_dir).select(*SERIES, "year", "mean_valor")
    prev = a.select(*SERIES, (F.col("year") + 1).alias("year"), F.col("mean_valor").alias("prev_mean"))
    out = a.join(prev, [*SERIES, "year"], "left")
    change = F.col("mean_valor") - F.col("prev_mean")
    out = out.withColumn("change", change).withColumn(
        "pct_change", F.when(F.col("prev_mean") != 0, change / F.col("prev_mean"))
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, year int, mean_valor double, prev_mean double, change double, "
        "pct_change double",
    )


def top_polluted_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k stations with the highest annual mean per pollutant and year.

    The per-group limit is planned as a window group limit, which keeps at
    most k rows per group in each task before the shuffle.
    """
    a = annual_station_means(spark, data_dir)
    w = Window.partitionBy("magnitud", "year").orderBy(F.desc("mean_valor"), F.asc("codi_eoi"))
    out = a.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return conform(
        out,
        "magnitud bigint, year int, rank int, codi_eoi bigint, mean_valor double, coverage double",
    )


def unit_normalized_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze reading in µg/m3 via the pollutant list's factor, with a unit check."""
    from smogline.functions.values import normalise_unit

    p = broadcast_if_small(
        pollutants_of(spark, data_dir).select("magnitud", F.col("unitats").alias("_unit"), "factor_ugm3"), 100_000
    )
    b = bronze(spark, data_dir).join(p, "magnitud")
    seen = normalise_unit("unitats")
    out = b.select(
        "codi_eoi", "magnitud", "data_hora", "valor",
        (F.col("valor") * F.col("factor_ugm3")).alias("valor_ugm3"),
        seen.alias("unit_seen"),
        (seen.isNotNull() & ~seen.eqNullSafe(F.col("_unit"))).alias("unit_mismatch"),
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, valor_ugm3 double, "
        "unit_seen string, unit_mismatch boolean",
    )


# DuckDB statements over views named like the tables; each states
# what its query returns, for comparison in tests.
def _with_bronze(body: str) -> str:
    from smogline.plans.bronze import BRONZE_CTE_SQL

    return f"WITH {BRONZE_CTE_SQL},\nsr AS (SELECT * FROM bronze WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL)\n{body}"


DAILY_MEANS_SQL = _with_bronze("""
SELECT codi_eoi, magnitud, CAST(data_hora AS DATE) AS day, avg(valor) AS mean_valor, min(valor) AS min_valor,
       max(valor) AS max_valor, count(*) AS n_readings, CAST(count(DISTINCT data_hora) AS INTEGER) AS n_hours
FROM sr GROUP BY 1, 2, 3""")

ANNUAL_STATION_MEANS_SQL = _with_bronze("""
SELECT codi_eoi, magnitud, CAST(year(data_hora) AS INTEGER) AS year, avg(valor) AS mean_valor,
       count(*) AS n_readings, count(DISTINCT data_hora) AS n_hours,
       count(DISTINCT data_hora) / (CASE WHEN (year(data_hora) % 4 = 0 AND year(data_hora) % 100 <> 0)
            OR year(data_hora) % 400 = 0 THEN 8784.0 ELSE 8760.0 END) AS coverage
FROM sr GROUP BY 1, 2, 3, year(data_hora)""")

MONTHLY_COUNTY_MEANS_SQL = _with_bronze("""
SELECT nom_comarca, magnitud, CAST(date_trunc('month', data_hora) AS DATE) AS month, avg(valor) AS mean_valor,
       count(*) AS n_readings, count(DISTINCT codi_eoi) AS n_stations
FROM bronze WHERE nom_comarca IS NOT NULL AND magnitud IS NOT NULL GROUP BY 1, 2, 3""")

DIURNAL_PROFILE_SQL = _with_bronze("""
SELECT magnitud, tipus_estacio, CAST(hour(data_hora) AS INTEGER) AS hour, avg(valor) AS mean_valor,
       count(*) AS n_readings
FROM bronze WHERE magnitud IS NOT NULL GROUP BY 1, 2, 3""")

WEEKDAY_PROFILE_SQL = _with_bronze("""
SELECT magnitud, area_urbana, CAST(isodow(data_hora) AS INTEGER) AS weekday, avg(valor) AS mean_valor,
       count(*) AS n_readings
FROM bronze WHERE magnitud IS NOT NULL GROUP BY 1, 2, 3""")

STATION_PERCENTILES_SQL = _with_bronze("""
SELECT codi_eoi, magnitud, CAST(year(data_hora) AS INTEGER) AS year, quantile_cont(valor, 0.5) AS p50,
       quantile_cont(valor, 0.95) AS p95, quantile_cont(valor, 0.98) AS p98, max(valor) AS max_valor,
       count(*) AS n_readings
FROM sr GROUP BY 1, 2, 3""")

WEEKLY_MEAN_BY_YEAR_SQL = _with_bronze("""
SELECT codi_eoi, magnitud, CAST(year(data_hora) AS INTEGER) AS year,
       CAST(strftime(data_hora, '%U') AS INTEGER) AS week, avg(valor) AS mean_valor, min(valor) AS min_valor,
       max(valor) AS max_valor, count(*) AS n_readings
FROM sr GROUP BY 1, 2, 3, 4""")

EXCEEDANCE_COUNTS_SQL = _with_bronze("""
SELECT s.codi_eoi, s.magnitud, CAST(year(s.data_hora) AS INTEGER) AS year, count(DISTINCT s.data_hora) AS n_hours,
       count(DISTINCT CASE WHEN s.valor > p.llindar_horari THEN s.data_hora END) AS n_exceeding,
       count(DISTINCT CASE WHEN s.valor > p.llindar_horari THEN s.data_hora END) / count(DISTINCT s.data_hora)
           AS share_exceeding,
       p.llindar_horari AS threshold
FROM sr s JOIN aq_pollutants p ON s.magnitud = p.magnitud AND p.llindar_horari IS NOT NULL
GROUP BY 1, 2, 3, p.llindar_horari""")

STATION_TYPE_GAP_SQL = _with_bronze("""
SELECT nom_comarca, magnitud, CAST(date_trunc('month', data_hora) AS DATE) AS month,
       avg(CASE WHEN tipus_estacio = 'traffic' THEN valor END) AS traffic_mean,
       avg(CASE WHEN tipus_estacio = 'background' THEN valor END) AS background_mean,
       avg(CASE WHEN tipus_estacio = 'traffic' THEN valor END)
         - avg(CASE WHEN tipus_estacio = 'background' THEN valor END) AS gap,
       count(CASE WHEN tipus_estacio = 'traffic' THEN 1 END) AS n_traffic,
       count(CASE WHEN tipus_estacio = 'background' THEN 1 END) AS n_background
FROM bronze WHERE nom_comarca IS NOT NULL AND magnitud IS NOT NULL AND tipus_estacio IN ('traffic', 'background')
GROUP BY 1, 2, 3""")

HIERARCHY_ROLLUP_SQL = _with_bronze("""
SELECT CASE WHEN grouping(nom_comarca) = 1 THEN 'all' WHEN grouping(municipi) = 1 THEN 'county'
            WHEN grouping(codi_eoi) = 1 THEN 'municipality' ELSE 'station' END AS level,
       nom_comarca, municipi, codi_eoi, magnitud, CAST(date_trunc('month', data_hora) AS DATE) AS month,
       avg(valor) AS mean_valor, count(*) AS n_readings
FROM bronze WHERE magnitud IS NOT NULL
GROUP BY GROUPING SETS ((nom_comarca, municipi, codi_eoi, magnitud, month), (nom_comarca, municipi, magnitud, month),
                        (nom_comarca, magnitud, month), (magnitud, month))""")

TREND_SLOPE_SQL = _with_bronze("""
SELECT codi_eoi, magnitud,
       CASE WHEN count(*) >= 2 THEN 12 * regr_slope(m, year(month) * 12 + month(month)) END AS slope_per_year,
       CAST(count(*) AS INTEGER) AS n_months, min(month) AS first_month, max(month) AS last_month
FROM (SELECT codi_eoi, magnitud, CAST(date_trunc('month', data_hora) AS DATE) AS month, avg(valor) AS m
      FROM sr GROUP BY 1, 2, 3)
GROUP BY 1, 2""")

YOY_CHANGE_SQL = _with_bronze("""
SELECT a.codi_eoi, a.magnitud, a.year, a.mean_valor, b.mean_valor AS prev_mean, a.mean_valor - b.mean_valor AS change,
       CASE WHEN b.mean_valor <> 0 THEN (a.mean_valor - b.mean_valor) / b.mean_valor END AS pct_change
FROM (SELECT codi_eoi, magnitud, CAST(year(data_hora) AS INTEGER) AS year, avg(valor) AS mean_valor FROM sr GROUP BY 1, 2, 3) a
LEFT JOIN (SELECT codi_eoi, magnitud, CAST(year(data_hora) AS INTEGER) AS year, avg(valor) AS mean_valor FROM sr GROUP BY 1, 2, 3) b
  ON a.codi_eoi = b.codi_eoi AND a.magnitud = b.magnitud AND a.year = b.year + 1""")

TOP_POLLUTED_STATIONS_SQL = _with_bronze("""
SELECT magnitud, year, CAST(rank AS INTEGER) AS rank, codi_eoi, mean_valor, coverage FROM (
  SELECT *, row_number() OVER (PARTITION BY magnitud, year ORDER BY mean_valor DESC, codi_eoi) AS rank FROM (
    SELECT codi_eoi, magnitud, CAST(year(data_hora) AS INTEGER) AS year, avg(valor) AS mean_valor,
           count(DISTINCT data_hora) / (CASE WHEN (year(data_hora) % 4 = 0 AND year(data_hora) % 100 <> 0)
            OR year(data_hora) % 400 = 0 THEN 8784.0 ELSE 8760.0 END) AS coverage
    FROM sr GROUP BY 1, 2, 3, year(data_hora)))
WHERE rank <= 10""")

UNIT_NORMALIZED_READINGS_SQL = _with_bronze("""
SELECT b.codi_eoi, b.magnitud, b.data_hora, b.valor, b.valor * p.factor_ugm3 AS valor_ugm3,
       replace(trim(b.unitats), 'μ', 'µ') AS unit_seen,
       coalesce(replace(trim(b.unitats), 'μ', 'µ') IS DISTINCT FROM p.unitats AND b.unitats IS NOT NULL, false)
           AS unit_mismatch
FROM bronze b JOIN aq_pollutants p ON b.magnitud = p.magnitud""")

# The pollutant list's codes, which name the pivot's count columns.
POLLUTANT_CODES = [1, 6, 7, 8, 9, 10, 12, 14, 20, 22, 35, 38]
STATION_POLLUTANT_PIVOT_SQL = _with_bronze(f"""
SELECT codi_eoi, {", ".join(f"count(*) FILTER (WHERE magnitud = {c}) AS m{c}" for c in POLLUTANT_CODES)},
       count(*) FILTER (WHERE magnitud IS NULL OR magnitud NOT IN (SELECT magnitud FROM aq_pollutants)) AS n_other,
       count(*) AS n_total
FROM bronze WHERE codi_eoi IS NOT NULL GROUP BY 1""")
