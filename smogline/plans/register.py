"""Station register checks and station-type history.

The register (one row per station) and the type history (one interval per
run of days with one type) are small next to the readings.  Both are broadcast
after a check of their size, so the readings stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.time import parse_day
from smogline.plans.common import bronze, hourly_values
from smogline.session import broadcast_if_small, conform, written
from smogline.sources.tables import export_of, stations_of

STATION_LIMIT = 1_000_000


def type_history_of(export: DataFrame) -> DataFrame:
    """One row per station and run of days with the same type."""
    e = export.where(F.col("codi_eoi").isNotNull() & F.col("tipus_estacio").isNotNull()).withColumn(
        "day", parse_day("data")
    ).where(F.col("day").isNotNull())
    days = e.groupBy("codi_eoi", "day").agg(F.min("tipus_estacio").alias("tipus_estacio"))
    w = Window.partitionBy("codi_eoi").orderBy("day")
    prev = F.lag("tipus_estacio").over(w)
    days = days.withColumn("_new", (prev.isNull() | (prev != F.col("tipus_estacio"))).cast("int"))
    days = days.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = days.groupBy("codi_eoi", "_run").agg(
        F.min("day").alias("valid_from"), F.max("day").alias("valid_to"),
        F.first("tipus_estacio").alias("tipus_estacio"), F.count("*").alias("n_days"),
    )
    last = Window.partitionBy("codi_eoi")
    return runs.withColumn("is_current", F.col("_run") == F.max("_run").over(last)).drop("_run")


def station_type_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of each station's type, from the export's dated rows."""
    out = type_history_of(export_of(spark, data_dir, with_position=False))
    return conform(
        out, "codi_eoi bigint, valid_from date, valid_to date, tipus_estacio string, n_days bigint, is_current boolean"
    )


def readings_with_station_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the station type valid on its date and the register's current type.

    An interval stays in force until the next one starts.  A station changes its type
    rarely, so each reading is compared with few intervals.
    """
    b = bronze(spark, data_dir).where(F.col("codi_eoi").isNotNull())
    w = Window.partitionBy("codi_eoi").orderBy("valid_from")
    intervals = type_history_of(export_of(spark, data_dir, with_position=False)).select(
        F.col("codi_eoi").alias("_station"), "valid_from", F.lead("valid_from").over(w).alias("_next"),
        F.col("tipus_estacio").alias("type_asof"),
    )
    intervals = broadcast_if_small(written(intervals, "type-intervals"), STATION_LIMIT)
    day = F.to_date("data_hora")
    valid = (day >= F.col("valid_from")) & (F.col("_next").isNull() | (day < F.col("_next")))
    register = broadcast_if_small(
        stations_of(spark, data_dir).select("codi_eoi", F.col("tipus_estacio").alias("type_register")), STATION_LIMIT
    )
    out = b.join(intervals, (F.col("codi_eoi") == F.col("_station")) & valid, "left").join(register, "codi_eoi", "left")
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, type_asof string, type_register string",
    )


RECONCILED = ["tipus_estacio", "area_urbana", "codi_ine", "nom_comarca"]


def register_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations in the export versus the register: presence, attribute mismatches, readings outside service."""
    e = export_of(spark, data_dir, with_position=False).where(F.col("codi_eoi").isNotNull()).withColumn(
        "day", parse_day("data")
    )
    newest = F.struct(-F.datediff(F.col("day"), F.lit("1970-01-01").cast("date")))
    named = F.col("nom_estacio").isNotNull() & F.col("day").isNotNull()
    latest = [
        F.min_by(
            F.when(named, F.col(c).cast("string")),
            F.struct(~named, newest, F.col(c).isNull(), F.col(c).cast("string")),
        ).alias(f"x_{c}")
        for c in RECONCILED
    ]
    ex = e.groupBy("codi_eoi").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.max(named.cast("int")).alias("_has_named"),
        *latest,
    )
    reg = stations_of(spark, data_dir).select(
        "codi_eoi", "data_alta", "data_baixa", *[F.col(c).cast("string").alias(f"r_{c}") for c in RECONCILED]
    )
    reg_b = broadcast_if_small(reg, STATION_LIMIT)
    outside = (
        e.where(F.col("day").isNotNull())
        .join(reg_b.select("codi_eoi", "data_alta", "data_baixa"), "codi_eoi")
        .groupBy("codi_eoi")
        .agg(F.count(F.when((F.col("day") < F.col("data_alta")) | (F.col("day") > F.col("data_baixa")), 1)).alias("n_outside"))
    )
    j = ex.withColumn("in_export", F.lit(True)).join(
        reg.withColumn("in_register", F.lit(True)), "codi_eoi", "full"
    ).join(outside, "codi_eoi", "left")
    both = F.coalesce(F.col("in_export"), F.lit(False)) & F.coalesce(F.col("in_register"), F.lit(False))
    parts = [
        F.when(~F.col(f"x_{c}").eqNullSafe(F.col(f"r_{c}")) | F.col(f"x_{c}").isNull(), F.lit(c)) for c in RECONCILED
    ]
    mismatches = F.array_join(F.array_compact(F.array(*parts)), ",")
    out = j.select(
        "codi_eoi",
        F.coalesce(F.col("in_export"), F.lit(False)).alias("in_export"),
        F.coalesce(F.col("in_register"), F.lit(False)).alias("in_register"),
        F.when(both, mismatches).alias("mismatches"),
        F.when(both, F.coalesce(F.col("n_outside"), F.lit(0))).alias("n_outside"),
        "first_day", "last_day",
    )
    return conform(
        out,
        "codi_eoi bigint, in_export boolean, in_register boolean, mismatches string, n_outside bigint, "
        "first_day date, last_day date",
    )


def expected_hours_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of expected hourly readings present per registered station, pollutant and year."""
    e = export_of(spark, data_dir, with_position=False).withColumn("day", parse_day("data"))
    span = e.agg(F.min("day").alias("s"), F.max("day").alias("t")).collect()[0]
    if span["s"] is None:
        return spark.createDataFrame(
            [], "codi_eoi bigint, magnitud bigint, year int, expected_hours bigint, present_hours bigint, coverage double"
        )
    reg = stations_of(spark, data_dir).select(
        "codi_eoi",
        F.greatest(F.col("data_alta"), F.lit(span["s"])).alias("_from"),
        F.least(F.coalesce(F.col("data_baixa"), F.lit(span["t"])), F.lit(span["t"])).alias("_to"),
        F.explode(F.array_distinct("magnituds")).alias("magnitud"),
    ).where((F.col("_from") <= F.col("_to")) & F.col("magnitud").isNotNull())
    years = reg.select("*", F.explode(F.sequence(F.year("_from"), F.year("_to"))).alias("year"))
    y0 = F.greatest(F.col("_from"), F.make_date("year", F.lit(1), F.lit(1)))
    y1 = F.least(F.col("_to"), F.make_date("year", F.lit(12), F.lit(31)))
    expected = years.select("codi_eoi", "magnitud", "year", "_from", "_to",
                            ((F.datediff(y1, y0) + 1) * 24).alias("expected_hours"))
    windows = broadcast_if_small(expected.select("codi_eoi", "magnitud", "_from", "_to").distinct(), STATION_LIMIT)
    h = hourly_values(spark, data_dir).select("codi_eoi", "magnitud", "data_hora").withColumn(
        "_day", F.to_date("data_hora")
    )
    present = (
        h.join(windows, ["codi_eoi", "magnitud"])
        .where((F.col("_day") >= F.col("_from")) & (F.col("_day") <= F.col("_to")))
        .groupBy("codi_eoi", "magnitud", F.year("_day").alias("year"))
        .agg(F.count("*").alias("present_hours"))
    )
    out = expected.join(present, ["codi_eoi", "magnitud", "year"], "left").withColumn(
        "present_hours", F.coalesce(F.col("present_hours"), F.lit(0))
    ).withColumn("coverage", F.col("present_hours") / F.col("expected_hours"))
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, year int, expected_hours bigint, present_hours bigint, coverage double",
    )


# DuckDB statement over a view named like the export table.
STATION_TYPE_HISTORY_SQL = """
WITH d AS (SELECT codi_eoi, day, min(tipus_estacio) AS t
           FROM (SELECT codi_eoi, tipus_estacio, CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS day
                 FROM aq_daily_export WHERE codi_eoi IS NOT NULL AND tipus_estacio IS NOT NULL)
           WHERE day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(brk) OVER (PARTITION BY codi_eoi ORDER BY day ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, CASE WHEN lag(t) OVER (PARTITION BY codi_eoi ORDER BY day) IS DISTINCT FROM t THEN 1 ELSE 0 END
                      AS brk FROM d)),
g AS (SELECT codi_eoi, run, min(day) AS valid_from, max(day) AS valid_to, min(t) AS tipus_estacio,
             count(*) AS n_days FROM r GROUP BY 1, 2)
SELECT codi_eoi, valid_from, valid_to, tipus_estacio, n_days,
       run = max(run) OVER (PARTITION BY codi_eoi) AS is_current
FROM g"""

_LATEST = ", ".join(
    f"arg_min_null(CAST({c} AS VARCHAR), (-(day - DATE '1970-01-01'), {c} IS NULL, CAST({c} AS VARCHAR))) AS x_{c}"
    for c in RECONCILED
)
_MISMATCH = ", ".join(
    f"CASE WHEN x.x_{c} IS NULL OR x.x_{c} IS DISTINCT FROM CAST(r.{c} AS VARCHAR) THEN '{c}' END" for c in RECONCILED
)
REGISTER_RECONCILIATION_SQL = f"""
WITH e AS (SELECT *, CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS day FROM aq_daily_export
           WHERE codi_eoi IS NOT NULL),
ex AS (SELECT codi_eoi, min(day) AS first_day, max(day) AS last_day FROM e GROUP BY 1),
x AS (SELECT codi_eoi, {_LATEST} FROM e WHERE nom_estacio IS NOT NULL AND day IS NOT NULL GROUP BY 1),
o AS (SELECT e.codi_eoi, count(*) FILTER (WHERE e.day < r.data_alta OR e.day > r.data_baixa) AS n
      FROM e JOIN aq_stations r ON e.codi_eoi = r.codi_eoi WHERE e.day IS NOT NULL GROUP BY 1)
SELECT coalesce(ex.codi_eoi, r.codi_eoi) AS codi_eoi, ex.codi_eoi IS NOT NULL AS in_export,
       r.codi_eoi IS NOT NULL AS in_register,
       CASE WHEN ex.codi_eoi IS NOT NULL AND r.codi_eoi IS NOT NULL THEN concat_ws(',', {_MISMATCH}) END AS mismatches,
       CASE WHEN ex.codi_eoi IS NOT NULL AND r.codi_eoi IS NOT NULL THEN coalesce(o.n, 0) END AS n_outside,
       ex.first_day, ex.last_day
FROM ex FULL JOIN aq_stations r ON ex.codi_eoi = r.codi_eoi
LEFT JOIN x ON x.codi_eoi = ex.codi_eoi LEFT JOIN o ON o.codi_eoi = ex.codi_eoi"""


def _with_bronze(body: str) -> str:
    from smogline.plans.bronze import BRONZE_CTE_SQL

    return f"WITH {BRONZE_CTE_SQL},\n{body}"


EXPECTED_HOURS_COVERAGE_SQL = _with_bronze("""
span AS (SELECT min(CAST(try_strptime(data, '%d/%m/%Y') AS DATE)) AS s,
                max(CAST(try_strptime(data, '%d/%m/%Y') AS DATE)) AS t FROM aq_daily_export),
reg AS (SELECT * FROM (
          SELECT codi_eoi, unnest(list_distinct(magnituds)) AS magnitud, greatest(data_alta, span.s) AS f,
                 least(coalesce(data_baixa, span.t), span.t) AS t
          FROM aq_stations, span) WHERE f <= t AND magnitud IS NOT NULL),
yrs AS (SELECT reg.*, unnest(generate_series(year(f), year(t))) AS year FROM reg),
ex AS (SELECT codi_eoi, magnitud, year,
              24 * (datediff('day', greatest(f, make_date(CAST(year AS BIGINT), 1, 1)),
                             least(t, make_date(CAST(year AS BIGINT), 12, 31))) + 1) AS expected_hours FROM yrs),
pres AS (SELECT b.codi_eoi, b.magnitud, year(b.data_hora) AS year, count(DISTINCT b.data_hora) AS n
         FROM bronze b JOIN reg ON b.codi_eoi = reg.codi_eoi AND b.magnitud = reg.magnitud
         WHERE CAST(b.data_hora AS DATE) BETWEEN reg.f AND reg.t GROUP BY 1, 2, 3)
SELECT ex.codi_eoi, ex.magnitud, CAST(ex.year AS INTEGER) AS year, ex.expected_hours,
       coalesce(pres.n, 0) AS present_hours, coalesce(pres.n, 0) / ex.expected_hours AS coverage
FROM ex LEFT JOIN pres ON ex.codi_eoi = pres.codi_eoi AND ex.magnitud = pres.magnitud AND ex.year = pres.year""")

READINGS_WITH_STATION_ASOF_SQL = _with_bronze("""
hist AS (SELECT codi_eoi, day AS valid_from, t AS tipus_estacio
         FROM (SELECT *, lag(t) OVER (PARTITION BY codi_eoi ORDER BY day) AS pt
               FROM (SELECT codi_eoi, day, min(tipus_estacio) AS t
                     FROM (SELECT codi_eoi, tipus_estacio, CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS day
                           FROM aq_daily_export WHERE codi_eoi IS NOT NULL AND tipus_estacio IS NOT NULL)
                     WHERE day IS NOT NULL GROUP BY 1, 2))
         WHERE pt IS NULL OR pt <> t),
rb AS (SELECT *, CAST(data_hora AS DATE) AS d FROM bronze WHERE codi_eoi IS NOT NULL)
SELECT rb.codi_eoi, rb.magnitud, rb.data_hora, rb.valor, h.tipus_estacio AS type_asof, s.tipus_estacio AS type_register
FROM rb ASOF LEFT JOIN hist h ON rb.codi_eoi = h.codi_eoi AND rb.d >= h.valid_from
LEFT JOIN aq_stations s ON rb.codi_eoi = s.codi_eoi""")
