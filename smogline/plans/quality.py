"""Data-quality checks: gaps, stuck sensors, suspect readings, threshold
episodes, rolling anomalies, gap filling, daily coverage, duplicated keys,
conflicting metadata and load validation of the raw export.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogline.functions.time import epoch_hours, hours_to_timestamp, month_start, parse_day
from smogline.functions.values import is_missing
from smogline.operators.runs import gaps, interpolate, islands, with_hour_index
from smogline.plans.common import SERIES, hourly_values, series_readings, thresholds
from smogline.schema import EXPORT_COLUMNS, HOUR_COLUMNS
from smogline.session import broadcast_if_small, conform, scratch_path, written
from smogline.sources.tables import export_of, pollutants_of


def gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive missing hours inside every coded series."""
    hours = hourly_values(spark, data_dir).select(*SERIES, "data_hora")
    return conform(
        gaps(hours, SERIES),
        "codi_eoi bigint, magnitud bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, n_hours bigint",
    )


def stuck_value_runs(spark: SparkSession, data_dir: str, min_hours: int = 6) -> DataFrame:
    """Runs of at least ``min_hours`` consecutive hours repeating one exact value."""
    h = with_hour_index(hourly_values(spark, data_dir).select(*SERIES, "data_hora", "vmin", "vmax"))
    single = F.col("vmin") == F.col("vmax")
    w = Window.partitionBy(*SERIES).orderBy("_h")
    prev_h, prev_v, prev_single = F.lag("_h").over(w), F.lag("vmin").over(w), F.lag(single).over(w)
    breaks = (
        prev_h.isNull() | (F.col("_h") - prev_h != 1) | ~single | ~F.coalesce(prev_single, F.lit(False))
        | (F.col("vmin") != prev_v)
    )
    runs = islands(h, SERIES, breaks).where(single)
    out = (
        runs.groupBy(*SERIES, "_run")
        .agg(F.min("_h").alias("a"), F.max("_h").alias("b"), F.count("*").alias("n_hours"),
             F.first("vmin").alias("valor"))
        .where(F.col("n_hours") >= min_hours)
        .select(*SERIES, hours_to_timestamp(F.col("a")).alias("run_start"),
                hours_to_timestamp(F.col("b")).alias("run_end"), "n_hours", "valor")
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, run_start timestamp_ntz, run_end timestamp_ntz, n_hours bigint, valor double",
    )


def suspect_readings(spark: SparkSession, data_dir: str, spike_factor: float = 10.0) -> DataFrame:
    """Negative readings, and readings above ``spike_factor`` times their series' monthly median."""
    r = series_readings(spark, data_dir).select(*SERIES, "data_hora", "valor").withColumn(
        "month", month_start("data_hora")
    )
    ref = r.groupBy(*SERIES, "month").agg(F.percentile("valor", 0.5).alias("ref_level"))
    j = r.join(ref, [*SERIES, "month"])
    reason = F.when(F.col("valor") < 0, F.lit("negative")).when(
        (F.col("ref_level") > 0) & (F.col("valor") > F.lit(spike_factor) * F.col("ref_level")), F.lit("spike")
    )
    out = j.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, reason string, ref_level double",
    )


def pollution_episodes(spark: SparkSession, data_dir: str, max_break_hours: int = 3) -> DataFrame:
    """Runs of hours above the alert threshold, merged across breaks of at most ``max_break_hours``."""
    h = hourly_values(spark, data_dir).join(thresholds(spark, data_dir), "magnitud")
    ex = with_hour_index(h.where(F.col("vmax") > F.col("threshold")).select(*SERIES, "data_hora", "vmax"))
    w = Window.partitionBy(*SERIES).orderBy("_h")
    prev = F.lag("_h").over(w)
    runs = islands(ex, SERIES, prev.isNull() | (F.col("_h") - prev > max_break_hours))
    out = runs.groupBy(*SERIES, "_run").agg(
        F.min("_h").alias("a"), F.max("_h").alias("b"), F.count("*").alias("n_exceeding"),
        F.max("vmax").alias("peak_valor"),
    ).select(*SERIES, hours_to_timestamp(F.col("a")).alias("episode_start"),
             hours_to_timestamp(F.col("b")).alias("episode_end"), "n_exceeding", "peak_valor")
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, episode_start timestamp_ntz, episode_end timestamp_ntz, "
        "n_exceeding bigint, peak_valor double",
    )


def rolling_8h_daily_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily maximum of the running 8-hour mean (valid with 6 of 8 hours) per coded series."""
    h = with_hour_index(hourly_values(spark, data_dir).select(*SERIES, "data_hora", "value"))
    w = Window.partitionBy(*SERIES).orderBy("_h").rangeBetween(-7, 0)
    h = h.withColumn("_n8", F.count("value").over(w)).withColumn("_m8", F.avg("value").over(w))
    valid = F.col("_n8") >= 6
    out = h.groupBy(*SERIES, F.to_date("data_hora").alias("day")).agg(
        F.max(F.when(valid, F.col("_m8"))).alias("max_8h_mean"),
        F.count(F.when(valid, 1)).alias("n_valid"),
    )
    return conform(out, "codi_eoi bigint, magnitud bigint, day date, max_8h_mean double, n_valid int")


ZSCORE_SCHEMA = (
    "codi_eoi bigint, magnitud bigint, h bigint, valor double, window_mean double, window_std double, z double"
)


def _trailing_zscores(window_hours: int, min_values: int, threshold: float):
    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("h")
        h = pdf["h"].to_numpy(dtype=np.int64)
        v = pdf["value"].to_numpy(dtype=np.float64)
        shift = v.mean() if len(v) else 0.0
        d = v - shift
        cs = np.concatenate([[0.0], np.cumsum(d)])
        cs2 = np.concatenate([[0.0], np.cumsum(d * d)])
        idx = np.arange(len(h))
        lo = np.searchsorted(h, h - window_hours, side="left")
        n = idx - lo
        s1 = cs[idx] - cs[lo]
        s2 = cs2[idx] - cs2[lo]
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_d = s1 / n
            # Differences of long sums carry rounding noise, so they only narrow the search.
            var = (s2 - s1 * mean_d - 1e-12 * cs2[-1]) / (n - 1)
            far = np.abs(d - mean_d) > 0.999 * threshold * np.sqrt(np.maximum(var, 0.0))
        rows = []
        for i in np.flatnonzero((n >= min_values) & far):
            window = v[lo[i] : i]
            if window.min() < window.max():
                mean, std = window.mean(), window.std(ddof=1)
                if abs(v[i] - mean) > threshold * std:
                    rows.append((i, mean, std))
        at, means, stds = np.array(rows).reshape(-1, 3).T
        at = at.astype(np.int64)
        return pd.DataFrame({
            "codi_eoi": pdf["codi_eoi"].to_numpy()[at], "magnitud": pdf["magnitud"].to_numpy()[at],
            "h": h[at], "valor": v[at], "window_mean": means, "window_std": stds, "z": (v[at] - means) / stds,
        })

    return score


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str, window_days: int = 30, min_values: int = 168,
                             threshold: float = 4.0) -> DataFrame:
    """Hourly values more than ``threshold`` sample deviations from their trailing ``window_days`` window.

    The trailing window [t - 30 days, t) of every hour is evaluated per
    series in one Arrow-batched task per series: prefix sums find the hours that may be far
    off, and only their windows are worked out in full.  A SQL range frame would recompute 720
    values for each row.  A window of equal values has no deviation and flags nothing.
    """
    h = hourly_values(spark, data_dir).select(*SERIES, epoch_hours("data_hora").alias("h"), "value")
    scored = h.groupBy(*SERIES).applyInPandas(_trailing_zscores(window_days * 24, min_values, threshold), ZSCORE_SCHEMA)
    out = scored.withColumn("data_hora", hours_to_timestamp(F.col("h")))
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, window_mean double, "
        "window_std double, z double",
    )


def gap_fill_interpolation(spark: SparkSession, data_dir: str, max_gap: int = 3) -> DataFrame:
    """Hourly series with gaps of at most ``max_gap`` hours filled on a straight line."""
    v = hourly_values(spark, data_dir).select(*SERIES, "data_hora", "value")
    return conform(
        interpolate(v, SERIES, max_gap),
        "codi_eoi bigint, magnitud bigint, data_hora timestamp_ntz, valor double, filled boolean",
    )


def _export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    e = export_of(spark, data_dir, with_position=False)
    return e.where(F.col("codi_eoi").isNotNull() & F.col("magnitud").isNotNull()).withColumn(
        "day", parse_day("data")
    ).where(F.col("day").isNotNull())


EXPORT_KEY = ["codi_eoi", "magnitud", "day"]
_CONTENT = [c for c in EXPORT_COLUMNS if c not in EXPORT_KEY]


def _rows_with_keys(days: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``days`` whose station, pollutant and day are in ``keys``; nulls match nulls."""
    wanted = broadcast_if_small(keys.select(*[F.col(c).alias(f"_{c}") for c in EXPORT_KEY]))
    return days.join(wanted, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EXPORT_KEY], "left_semi")


def _repeated_contents(days: DataFrame) -> DataFrame:
    """Distinct contents (nulls equal, NaN equal) of the keys that occur more than once, with their ``rows``.

    Keys are counted first, which moves three columns; only rows of repeated keys are compared whole.
    """
    keys = written(days.groupBy(*EXPORT_KEY).count().where(F.col("count") > 1), "repeated-keys")
    return _rows_with_keys(days, keys).groupBy(*EXPORT_KEY, *_CONTENT).agg(F.count("*").alias("rows"))


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours with a reading per station, pollutant and exported day, and whether its rows disagree.

    The hours of a row are the bits of one number.  Rows that hold different hours show in these
    bits; readings are compared only where a day has several rows with the same hours.
    """
    e = _export_days(spark, data_dir)
    hours = sum(F.when(is_missing(h), 0).otherwise(1 << i) for i, h in enumerate(HOUR_COLUMNS))
    days = written(
        e.groupBy(*EXPORT_KEY).agg(
            F.count("*").alias("n_rows"), F.bit_or(hours).alias("any_row"), F.bit_and(hours).alias("every_row")
        ),
        "covered-days",
    )
    alike = F.col("any_row") == F.col("every_row")
    differs = [F.min(F.when(~is_missing(h), F.col(h))) != F.max(F.when(~is_missing(h), F.col(h))) for h in HOUR_COLUMNS]
    differing = (
        _rows_with_keys(e, days.where((F.col("n_rows") > 1) & alike))
        .groupBy(*EXPORT_KEY)
        .agg(F.array_contains(F.array(*differs), True).alias("differing"))
        .where("differing")
    )
    n_hours = F.bit_count("any_row")
    out = days.join(differing, EXPORT_KEY, "left").select(
        *EXPORT_KEY, "n_rows", n_hours.alias("n_hours"), (n_hours / 24.0).alias("coverage"),
        (~alike | F.col("differing").isNotNull()).alias("conflicting"),
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, day date, n_rows bigint, n_hours int, coverage double, conflicting boolean",
    )


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export keys (station, pollutant, day) delivered more than once: copies versus differing rows."""
    variants = _repeated_contents(_export_days(spark, data_dir))
    aggs = [F.sum("rows").alias("n_rows"), F.count("*").alias("n_distinct")]
    for h in HOUR_COLUMNS:
        aggs += [F.count(h).alias(f"{h}_c"), F.min(h).alias(f"{h}_lo"), F.max(h).alias(f"{h}_hi")]
    g = variants.groupBy(*EXPORT_KEY).agg(*aggs)
    # An hour differs when some rows hold it and others do not, or when its
    # values disagree (NaN equals NaN in Spark comparisons).
    n_diff = sum(
        (((F.col(f"{h}_c") > 0) & (F.col(f"{h}_c") < F.col("n_distinct")))
         | F.coalesce(F.col(f"{h}_lo") != F.col(f"{h}_hi"), F.lit(False))).cast("int")
        for h in HOUR_COLUMNS
    )
    out = g.select("codi_eoi", "magnitud", "day", "n_rows", "n_distinct", n_diff.alias("n_hours_differing"))
    return conform(
        out, "codi_eoi bigint, magnitud bigint, day date, n_rows bigint, n_distinct bigint, n_hours_differing int"
    )


METADATA_ATTRIBUTES = ["nom_estacio", "tipus_estacio", "area_urbana", "codi_ine", "municipi", "codi_comarca",
                       "nom_comarca", "altitud", "latitud", "longitud"]


def metadata_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose named rows disagree on a descriptive attribute, with each competing value."""
    e = export_of(spark, data_dir, with_position=False).where(
        F.col("codi_eoi").isNotNull() & F.col("nom_estacio").isNotNull()
    ).withColumn("day", parse_day("data"))
    long = e.select(
        "codi_eoi", "day",
        F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                            for a in METADATA_ATTRIBUTES])).alias("kv"),
    ).select("codi_eoi", "day", "kv.attribute", "kv.value").where(F.col("value").isNotNull())
    per_value = long.groupBy("codi_eoi", "attribute", "value").agg(
        F.count("*").alias("n_rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    w = Window.partitionBy("codi_eoi", "attribute")
    out = per_value.withColumn("_k", F.count("*").over(w)).where(F.col("_k") >= 2)
    return conform(
        out, "codi_eoi bigint, attribute string, value string, n_rows bigint, first_day date, last_day date"
    )


VALIDATION_CHECKS = ["bad_date", "null_station", "null_pollutant", "unknown_pollutant", "exact_repeat",
                     "key_conflict", "unnamed", "zero_position", "nan_reading", "no_reading"]
REJECTING_CHECKS = ["bad_date", "null_station", "null_pollutant", "unknown_pollutant"]


def validation_flags(export: DataFrame, pollutants: DataFrame) -> DataFrame:
    """Export rows with one boolean column per row-level check, plus ``day``."""
    codes = broadcast_if_small(pollutants.select(F.col("magnitud").alias("_code")).distinct(), 100_000)
    e = export.withColumn("day", parse_day("data", trim=True))
    e = e.join(codes, e.magnitud == codes._code, "left")
    any_nan = F.lit(False)
    all_missing = F.lit(True)
    for h in HOUR_COLUMNS:
        any_nan = any_nan | F.coalesce(F.isnan(h), F.lit(False))
        all_missing = all_missing & is_missing(h)
    return e.withColumns({
        "bad_date": F.col("day").isNull(),
        "null_station": F.col("codi_eoi").isNull(),
        "null_pollutant": F.col("magnitud").isNull(),
        "unknown_pollutant": F.col("magnitud").isNotNull() & F.col("_code").isNull(),
        "unnamed": F.col("nom_estacio").isNull(),
        "zero_position": F.coalesce((F.col("latitud") == 0) | (F.col("longitud") == 0), F.lit(False)),
        "nan_reading": any_nan,
        "no_reading": all_missing,
    }).drop("_code")


def validate_export(spark: SparkSession, export: DataFrame, pollutants: DataFrame,
                    quarantine_path: str | None = None) -> DataFrame:
    """Counts per check; rows failing a rejecting check go to ``quarantine_path`` with their check names."""
    flagged = validation_flags(export, pollutants)
    row_checks = [c for c in VALIDATION_CHECKS if c not in ("exact_repeat", "key_conflict")]
    counts = flagged.agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in row_checks]).collect()[0].asDict()
    # Exact repeats: copies beyond the first of identical rows (nulls and NaN equal).
    # Key conflicts: rows whose valid key has two or more distinct row contents.
    per_key = _repeated_contents(export.withColumn("day", parse_day("data", trim=True))).groupBy(*EXPORT_KEY).agg(
        F.count("*").alias("variants"), F.sum("rows").alias("rows")
    )
    valid = F.col("codi_eoi").isNotNull() & F.col("magnitud").isNotNull() & F.col("day").isNotNull()
    counts |= per_key.agg(
        F.sum(F.col("rows") - F.col("variants")).alias("exact_repeat"),
        F.sum(F.when(valid & (F.col("variants") >= 2), F.col("rows"))).alias("key_conflict"),
    ).collect()[0].asDict()
    if quarantine_path is not None:
        names = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in REJECTING_CHECKS]))
        rejected = flagged.where(F.size(names) > 0).select(*EXPORT_COLUMNS, names.alias("failed_checks"))
        rejected.write.mode("errorifexists").parquet(quarantine_path)
    rows = [(c, int(counts.get(c) or 0)) for c in VALIDATION_CHECKS]
    return spark.createDataFrame(rows, "check string, n_rows bigint")


def export_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each load problem of the raw export and set rejected rows aside in a quarantine table."""
    quarantine = scratch_path(spark, "export-quarantine")
    return validate_export(spark, export_of(spark, data_dir, with_position=False), pollutants_of(spark, data_dir),
                           quarantine)


# DuckDB statements over views named like the tables.
def _with_series(body: str) -> str:
    from smogline.plans.bronze import BRONZE_CTE_SQL

    return (f"WITH {BRONZE_CTE_SQL},\nsr AS (SELECT * FROM bronze WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL),\n"
            f"hv AS (SELECT codi_eoi, magnitud, data_hora, CAST(epoch(data_hora) AS BIGINT) // 3600 AS h,\n"
            f"       avg(valor) AS v, min(valor) AS vmin, max(valor) AS vmax, count(DISTINCT valor) AS nd\n"
            f"       FROM sr GROUP BY 1, 2, 3)\n{body}")


GAP_RUNS_SQL = _with_series("""
SELECT codi_eoi, magnitud, prev + INTERVAL 1 HOUR AS gap_start, data_hora - INTERVAL 1 HOUR AS gap_end,
       h - ph - 1 AS n_hours
FROM (SELECT *, lag(data_hora) OVER w AS prev, lag(h) OVER w AS ph FROM hv
      WINDOW w AS (PARTITION BY codi_eoi, magnitud ORDER BY h))
WHERE h - ph > 1""")

STUCK_VALUE_RUNS_SQL = _with_series("""
SELECT codi_eoi, magnitud, min(data_hora) AS run_start, max(data_hora) AS run_end, count(*) AS n_hours,
       min(vmin) AS valor
FROM (SELECT *, sum(brk) OVER (PARTITION BY codi_eoi, magnitud ORDER BY h ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, CASE WHEN lag(h) OVER w IS NULL OR h - lag(h) OVER w <> 1 OR nd > 1 OR lag(nd) OVER w > 1
                            OR vmin <> lag(vmin) OVER w THEN 1 ELSE 0 END AS brk
            FROM hv WINDOW w AS (PARTITION BY codi_eoi, magnitud ORDER BY h)))
WHERE nd = 1
GROUP BY codi_eoi, magnitud, run HAVING count(*) >= 6""")

POLLUTION_EPISODES_SQL = _with_series("""
SELECT codi_eoi, magnitud, min(data_hora) AS episode_start, max(data_hora) AS episode_end,
       count(*) AS n_exceeding, max(vmax) AS peak_valor
FROM (SELECT *, sum(brk) OVER (PARTITION BY codi_eoi, magnitud ORDER BY h ROWS UNBOUNDED PRECEDING) AS run
      FROM (SELECT *, CASE WHEN lag(h) OVER w IS NULL OR h - lag(h) OVER w > 3 THEN 1 ELSE 0 END AS brk
            FROM (SELECT hv.* FROM hv JOIN aq_pollutants p ON hv.magnitud = p.magnitud
                  WHERE p.llindar_horari IS NOT NULL AND hv.vmax > p.llindar_horari)
            WINDOW w AS (PARTITION BY codi_eoi, magnitud ORDER BY h)))
GROUP BY codi_eoi, magnitud, run""")

ROLLING_8H_DAILY_MAX_SQL = _with_series("""
SELECT codi_eoi, magnitud, CAST(data_hora AS DATE) AS day, max(CASE WHEN n8 >= 6 THEN m8 END) AS max_8h_mean,
       CAST(count(CASE WHEN n8 >= 6 THEN 1 END) AS INTEGER) AS n_valid
FROM (SELECT *, count(v) OVER w AS n8, avg(v) OVER w AS m8 FROM hv
      WINDOW w AS (PARTITION BY codi_eoi, magnitud ORDER BY h RANGE BETWEEN 7 PRECEDING AND CURRENT ROW))
GROUP BY 1, 2, 3""")

SUSPECT_READINGS_SQL = _with_series("""
SELECT s.codi_eoi, s.magnitud, s.data_hora, s.valor,
       CASE WHEN s.valor < 0 THEN 'negative' ELSE 'spike' END AS reason, m.ref AS ref_level
FROM sr s JOIN (SELECT codi_eoi, magnitud, date_trunc('month', data_hora) AS month, quantile_cont(valor, 0.5) AS ref
                FROM sr GROUP BY 1, 2, 3) m
  ON s.codi_eoi = m.codi_eoi AND s.magnitud = m.magnitud AND date_trunc('month', s.data_hora) = m.month
WHERE s.valor < 0 OR (m.ref > 0 AND s.valor > 10 * m.ref)""")

GAP_FILL_INTERPOLATION_SQL = _with_series("""
SELECT codi_eoi, magnitud, data_hora + to_hours(CAST(s AS BIGINT)) AS data_hora,
       CASE WHEN s = 0 THEN v ELSE v + (nv - v) * s / (nh - h) END AS valor, s > 0 AS filled
FROM (SELECT *, unnest(CASE WHEN nh - h - 1 BETWEEN 1 AND 3 THEN generate_series(0, nh - h - 1) ELSE [0] END) AS s
      FROM (SELECT *, lead(h) OVER w AS nh, lead(v) OVER w AS nv FROM hv
            WINDOW w AS (PARTITION BY codi_eoi, magnitud ORDER BY h)))""")

_PRESENT = [f"(h{h:02d} IS NOT NULL AND NOT isnan(h{h:02d}))" for h in range(1, 25)]
DAILY_COVERAGE_SQL = f"""
WITH e AS (SELECT *, CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS day FROM aq_daily_export
           WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL)
SELECT codi_eoi, magnitud, day, count(*) AS n_rows,
       CAST({" + ".join(f"max(CASE WHEN {p} THEN 1 ELSE 0 END)" for p in _PRESENT)} AS INTEGER) AS n_hours,
       ({" + ".join(f"max(CASE WHEN {p} THEN 1 ELSE 0 END)" for p in _PRESENT)}) / 24.0 AS coverage,
       ({" OR ".join(
           f"(count(DISTINCT CASE WHEN {p} THEN h{i:02d} END) > 1 OR (count(CASE WHEN {p} THEN 1 END) > 0 "
           f"AND count(CASE WHEN {p} THEN 1 END) < count(*)))"
           for i, p in enumerate(_PRESENT, 1))}) AS conflicting
FROM e WHERE day IS NOT NULL GROUP BY 1, 2, 3"""

METADATA_CONFLICTS_SQL = """
WITH e AS (SELECT *, CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS day FROM aq_daily_export
           WHERE codi_eoi IS NOT NULL AND nom_estacio IS NOT NULL),
l AS (""" + "\n      UNION ALL ".join(
    f"SELECT codi_eoi, day, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM e WHERE {a} IS NOT NULL"
    for a in METADATA_ATTRIBUTES
) + """),
v AS (SELECT codi_eoi, attribute, value, count(*) AS n_rows, min(day) AS first_day, max(day) AS last_day
      FROM l GROUP BY 1, 2, 3)
SELECT v.* FROM v JOIN (SELECT codi_eoi, attribute FROM v GROUP BY 1, 2 HAVING count(*) >= 2) k
  USING (codi_eoi, attribute)"""

_ALL_COLUMNS_SQL = ", ".join(EXPORT_COLUMNS)
CONFLICTING_DUPLICATES_SQL = f"""
WITH e AS (SELECT *, CAST(try_strptime(data, '%d/%m/%Y') AS DATE) AS day FROM aq_daily_export
           WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL AND data IS NOT NULL)
SELECT codi_eoi, magnitud, day, count(*) AS n_rows, count(DISTINCT row({_ALL_COLUMNS_SQL})) AS n_distinct,
       CAST({" + ".join(f"(count(DISTINCT coalesce(CAST(h{h:02d} AS VARCHAR), 'null')) > 1)::INTEGER" for h in range(1, 25))}
            AS INTEGER) AS n_hours_differing
FROM e WHERE day IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1"""

ROLLING_ZSCORE_ANOMALIES_SQL = _with_series("""
SELECT codi_eoi, magnitud, data_hora, v AS valor, m AS window_mean, s AS window_std, (v - m) / s AS z
FROM (SELECT *, count(v) OVER w AS n, avg(v) OVER w AS m, stddev_samp(v) OVER w AS s FROM hv
      WINDOW w AS (PARTITION BY codi_eoi, magnitud ORDER BY h RANGE BETWEEN 720 PRECEDING AND 1 PRECEDING))
WHERE n >= 168 AND s > 0 AND abs((v - m) / s) > 4""")

_CHECK_MISSING = " AND ".join(f"(h{h:02d} IS NULL OR isnan(h{h:02d}))" for h in range(1, 25))
_CHECK_NAN = " OR ".join(f"coalesce(isnan(h{h:02d}), false)" for h in range(1, 25))
EXPORT_VALIDATION_SQL = f"""
WITH e AS (SELECT *, CAST(try_strptime(trim(data), '%d/%m/%Y') AS DATE) AS day FROM aq_daily_export),
codes AS (SELECT DISTINCT magnitud FROM aq_pollutants),
keyed AS (SELECT codi_eoi, magnitud, day, count(*) AS n, count(DISTINCT row({_ALL_COLUMNS_SQL})) AS variants
          FROM e WHERE day IS NOT NULL AND codi_eoi IS NOT NULL AND magnitud IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM (VALUES
  ('bad_date', (SELECT count(*) FROM e WHERE day IS NULL)),
  ('null_station', (SELECT count(*) FROM e WHERE codi_eoi IS NULL)),
  ('null_pollutant', (SELECT count(*) FROM e WHERE magnitud IS NULL)),
  ('unknown_pollutant', (SELECT count(*) FROM e WHERE magnitud IS NOT NULL AND magnitud NOT IN (SELECT magnitud FROM codes))),
  ('exact_repeat', (SELECT count(*) - count(DISTINCT row({_ALL_COLUMNS_SQL})) FROM e)),
  ('key_conflict', (SELECT coalesce(sum(n), 0) FROM keyed WHERE variants >= 2)),
  ('unnamed', (SELECT count(*) FROM e WHERE nom_estacio IS NULL)),
  ('zero_position', (SELECT count(*) FROM e WHERE latitud = 0 OR longitud = 0)),
  ('nan_reading', (SELECT count(*) FROM e WHERE {_CHECK_NAN})),
  ('no_reading', (SELECT count(*) FROM e WHERE {_CHECK_MISSING}))
) AS t("check", n_rows)"""
