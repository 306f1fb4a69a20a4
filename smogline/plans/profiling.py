"""Profiles of the raw export and of its timed hourly form: schema, present
values and missing-value patterns.

The timed table has 24 rows per export row that differ only in the reading,
so its null patterns and monthly null shares are computed on the wide rows:
each wide row stands for its present and its missing hours.  That is exact
and 24 times less data than unpivoting first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.functions.time import parse_day_strict
from smogline.functions.values import is_missing
from smogline.schema import HOUR_COLUMNS
from smogline.session import broadcast_if_small, conform
from smogline.sources.tables import EXPORT, export_of, table_path

# Columns of the timed hourly table, in order, before data_hora and valor.
TIMED_ATTRIBUTES = [
    "codi_eoi", "nom_estacio", "magnitud", "contaminant", "unitats", "tipus_estacio", "area_urbana", "codi_ine",
    "municipi", "codi_comarca", "nom_comarca", "altitud", "latitud", "longitud",
]
_DOUBLES = {"altitud", "latitud", "longitud"}


def _null(c: str) -> F.Column:
    return is_missing(c) if c in _DOUBLES else F.col(c).isNull()


def _base_pattern() -> F.Column:
    """Comma-joined names of the null attribute columns of a wide row (data_hora is never null)."""
    return F.concat_ws(",", *[F.when(_null(c), F.lit(c)) for c in TIMED_ATTRIBUTES])


def _with_valor(pattern: F.Column) -> F.Column:
    return F.when(pattern == "", F.lit("valor")).otherwise(F.concat(pattern, F.lit(",valor")))


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    e = export_of(spark, data_dir)
    n_missing = sum(is_missing(h).cast("long") for h in HOUR_COLUMNS)
    return e.withColumn("day", parse_day_strict("data")).withColumn("n_missing", n_missing)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and, per column, position, type and number of present values (NaN counts as absent)."""
    df = spark.read.parquet(table_path(data_dir, EXPORT))
    fields = df.schema.fields

    def present(f: T.StructField) -> F.Column:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            return F.count(F.when(c.isNotNull() & ~F.isnan(c), 1))
        return F.count(c)

    agg = df.agg(F.count("*").alias("_n"), *[present(f).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(fields)
    ])
    out = agg.select(F.explode(rows).alias("r"), F.col("_n").alias("n_rows")).select("r.*", "n_rows")
    return conform(out, "position int, column_name string, data_type string, non_null bigint, n_rows bigint")


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-column patterns of the timed hourly table, over all rows and over named rows."""
    w = _wide(spark, data_dir).select(
        _base_pattern().alias("p"), F.col("nom_estacio").isNotNull().alias("named"), "n_missing"
    )
    g = w.groupBy("p", "named").agg(F.sum("n_missing").alias("m"), F.sum(24 - F.col("n_missing")).alias("k"))
    long = g.select(
        "named",
        F.explode(F.array(
            F.struct(F.col("p").alias("null_columns"), F.col("k").alias("n")),
            F.struct(_with_valor(F.col("p")).alias("null_columns"), F.col("m").alias("n")),
        )).alias("r"),
    ).select("named", "r.*").where(F.col("n") > 0)
    scoped = long.select(F.lit("all").alias("scope"), "null_columns", "n").unionByName(
        long.where("named").select(F.lit("named").alias("scope"), "null_columns", "n")
    )
    out = scoped.groupBy("scope", "null_columns").agg(F.sum("n").alias("n_rows"))
    out = out.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("scope")))
    return conform(out, "scope string, null_columns string, n_rows bigint, share double")


def missingness_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of null values per column and calendar month of the timed hourly table."""
    w = _wide(spark, data_dir).withColumn("month", F.trunc("day", "month"))
    aggs = [F.count("*").alias("_rows"), F.sum("n_missing").alias("_valor")]
    aggs += [F.count(F.when(_null(c), 1)).alias(f"_{c}") for c in TIMED_ATTRIBUTES]
    g = w.groupBy("month").agg(*aggs)
    cols = TIMED_ATTRIBUTES + ["valor"]
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (F.col(f"_{c}") * (1 if c == "valor" else 24)).alias("nulls"))
        for c in cols
    ])
    out = g.select("month", (F.col("_rows") * 24).alias("n_rows"), F.explode(pairs).alias("r")).select(
        "month", "r.column_name", (F.col("r.nulls") / F.col("n_rows")).alias("null_share"), "n_rows"
    )
    return conform(out, "month date, column_name string, null_share double, n_rows bigint")


def head_rows_missingness(spark: SparkSession, data_dir: str, n: int = 300_000) -> DataFrame:
    """Null-column patterns of the first ``n`` timed rows, ordered by hour label then export row position.

    With R export rows, the first n timed rows are every row of the first
    n div R hour labels plus the first n mod R rows of the next label.  A
    row's position is its file's offset (files by path) plus its row index,
    from a small per-file count table; no global sort is needed.
    """
    w = _wide(spark, data_dir)
    per_file = w.groupBy("src_file").agg(F.count("*").alias("_rows"))
    offsets = per_file.withColumn(
        "_offset", F.sum("_rows").over(Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1))
    ).select("src_file", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    total = per_file.agg(F.sum("_rows")).collect()[0][0] or 0
    if total == 0:
        return spark.createDataFrame([], "null_columns string, n_rows bigint")
    full, rem = divmod(n, total)
    w = w.join(broadcast_if_small(offsets, 1_000_000), "src_file").withColumn(
        "_pos", F.col("_offset") + F.col("src_row")
    )
    selected = [
        (F.lit(s <= full) | ((F.lit(s) == full + 1) & (F.col("_pos") < rem)))
        for s in range(1, 25)
    ]
    miss = sum((sel & is_missing(h)).cast("long") for sel, h in zip(selected, HOUR_COLUMNS))
    keep = sum(sel.cast("long") for sel in selected)
    g = w.select(_base_pattern().alias("p"), miss.alias("m"), (keep - miss).alias("k")).groupBy("p").agg(
        F.sum("m").alias("m"), F.sum("k").alias("k")
    )
    long = g.select(F.explode(F.array(
        F.struct(F.col("p").alias("null_columns"), F.col("k").alias("n")),
        F.struct(_with_valor(F.col("p")).alias("null_columns"), F.col("m").alias("n")),
    )).alias("r")).select("r.*").where(F.col("n") > 0)
    out = long.groupBy("null_columns").agg(F.sum("n").alias("n_rows"))
    return conform(out, "null_columns string, n_rows bigint")


# DuckDB statements over a view named like the export table.
_HOURS_SQL = ", ".join(HOUR_COLUMNS)
_TIMED_CTE_SQL = f"""
src AS (SELECT * EXCLUDE (georeferencia), row_number() OVER () - 1 AS src_row FROM aq_daily_export),
t AS (SELECT *, CAST(substr(hour_col, 2, 2) AS INTEGER) AS hour_slot FROM src
      UNPIVOT INCLUDE NULLS (valor FOR hour_col IN ({_HOURS_SQL}))),
p AS (SELECT *, concat_ws(',', {", ".join(
    f"CASE WHEN {c} IS NULL{' OR isnan(' + c + ')' if c in _DOUBLES else ''} THEN '{c}' END" for c in TIMED_ATTRIBUTES
)}, CASE WHEN valor IS NULL OR isnan(valor) THEN 'valor' END) AS null_columns FROM t)"""

MISSINGNESS_PATTERNS_SQL = f"""WITH {_TIMED_CTE_SQL}
SELECT 'all' AS scope, null_columns, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM p GROUP BY 2
UNION ALL
SELECT 'named' AS scope, null_columns, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM p WHERE nom_estacio IS NOT NULL GROUP BY 2"""

HEAD_ROWS_MISSINGNESS_SQL = f"""WITH {_TIMED_CTE_SQL}
SELECT null_columns, count(*) AS n_rows
FROM (SELECT null_columns FROM p ORDER BY hour_slot, src_row LIMIT 300000) GROUP BY 1"""

MISSINGNESS_RATES_BY_MONTH_SQL = f"""WITH {_TIMED_CTE_SQL},
m AS (SELECT *, CAST(date_trunc('month', strptime(data, '%d/%m/%Y')) AS DATE) AS month FROM p)
""" + "\nUNION ALL\n".join(
    f"SELECT month, '{c}' AS column_name, avg(CASE WHEN {c} IS NULL"
    f"{' OR isnan(' + c + ')' if c in _DOUBLES or c == 'valor' else ''} THEN 1.0 ELSE 0.0 END) AS null_share, "
    f"count(*) AS n_rows FROM m GROUP BY 1"
    for c in TIMED_ATTRIBUTES + ["valor"]
)


def _schema_profile_sql() -> str:
    from smogline.schema import EXPORT_SCHEMA

    parts = []
    for i, f in enumerate(EXPORT_SCHEMA.fields):
        present = f"count(*) FILTER (WHERE NOT isnan({f.name}))" if isinstance(f.dataType, T.DoubleType) \
            else f"count({f.name})"
        parts.append(f"SELECT {i} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                     f"{present} AS non_null, count(*) AS n_rows FROM aq_daily_export")
    return "\nUNION ALL\n".join(parts)


SCHEMA_PROFILE_SQL = _schema_profile_sql()
