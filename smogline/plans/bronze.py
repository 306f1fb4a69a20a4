"""From the wide daily export to the bronze table of hourly readings.

Steps: read the export with its declared schema, parse the day-first date
(a bad date fails the job), turn zero positions into null, repair rows that
lack station metadata from their donor, unpivot the 24 hour columns, drop
missing readings (NaN included) and stamp each reading with a timestamp
without time zone.

All work before the unpivot happens on wide rows, 24 times fewer than the
readings: the date parse, the donor search and the donor join.  The donor
table holds one row per station and pollutant; it is written first and
broadcast after a size check, and would be joined by a shuffle if it were
ever too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogline.functions.values import is_missing
from smogline.operators.repair import REPAIR_KEYS, apply_donors, find_donors, zero_positions_to_null
from smogline.operators.reshape import unpivot_hours, with_day, with_reading_time
from smogline.schema import (
    BRONZE_COLUMNS,
    EXPORT_ID_COLUMNS,
    EXPORT_SCHEMA as EXPORT_SCHEMA_FOR_PREFIX,
    FILL_COLUMNS,
    HOUR_COLUMNS,
    ORDER_COLUMNS,
    POSITION_COLUMNS,
)
from smogline.session import COMPACT, broadcast_if_small, conform, parts_for, scratch_path, stored_buckets, stored_path, written
from smogline.sources.published import PublishedTable
from smogline.sources.tables import EXPORT, export_of, read_export, table_path

LONG_SPEC = (
    "codi_eoi bigint, nom_estacio string, data string, magnitud bigint, contaminant string, unitats string, "
    "tipus_estacio string, area_urbana string, codi_ine bigint, municipi string, codi_comarca bigint, "
    "nom_comarca string, altitud double, latitud double, longitud double, hora string, valor double"
)
TIMED_SPEC = (
    "codi_eoi bigint, nom_estacio string, magnitud bigint, contaminant string, unitats string, "
    "tipus_estacio string, area_urbana string, codi_ine bigint, municipi string, codi_comarca bigint, "
    "nom_comarca string, altitud double, latitud double, longitud double, data_hora timestamp_ntz, valor double"
)

#: Bronze is written in files of at most so many readings, which later steps deal out whole.
ROWS_PER_FILE = 2_000_000


def n_readings(wide: DataFrame) -> F.Column:
    """Number of present (non-null, non-NaN) hour cells of a wide row."""
    return sum((~is_missing(h)).cast("long") for h in HOUR_COLUMNS)


def hourly_long_of(export: DataFrame) -> DataFrame:
    """The export unpivoted: 24 rows per export row, missing readings kept as null."""
    wide = export.drop("georeferencia")
    return unpivot_hours(wide)


def hourly_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot of the 24 hour columns: one row per hour label and reading, nulls kept."""
    return conform(hourly_long_of(export_of(spark, data_dir, with_position=False)), LONG_SPEC)


def timed_readings_of(export: DataFrame) -> DataFrame:
    """Unpivoted export with ``data_hora``; ``data`` and ``hora`` are kept for callers to drop."""
    wide = with_day(export.drop("georeferencia"), strict=True)
    return with_reading_time(unpivot_hours(wide))


def timed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unpivoted row with its timestamp; nulls kept, zeros in positions kept."""
    return conform(timed_readings_of(export_of(spark, data_dir, with_position=False)), TIMED_SPEC)


def repaired_wide_of(export: DataFrame) -> DataFrame:
    """Wide export rows after date parsing, position cleaning and donor repair.

    Adds ``day``, ``was_unnamed`` (no station name before repair) and
    ``n_readings`` (present hour cells).  Keeps ``src_file`` and ``src_row``.
    """
    wide = with_day(export.drop("georeferencia"), strict=True)
    wide = zero_positions_to_null(wide)
    # Known to be few before the join is planned, they don't cause the export's rows to be moved.
    donors = broadcast_if_small(written(find_donors(wide), "donors"))
    repaired = apply_donors(wide.withColumn("was_unnamed", F.col("nom_estacio").isNull()), donors)
    return repaired.withColumn("n_readings", n_readings(repaired))


def bronze_of(export: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Bronze readings with their order columns (``hour_slot``, ``src_file``, ``src_row``)
    and any ``extra`` columns of the input carried along."""
    return readings_of(repaired_wide_of(export), extra)


def readings_of(repaired: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The present readings of repaired wide rows, one row each."""
    long = unpivot_hours(repaired.drop("n_readings", "was_unnamed"), drop_missing=True)
    return with_reading_time(long).select(*BRONZE_COLUMNS, *ORDER_COLUMNS, *(extra or []))


def repaired_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's repaired wide rows, written once per export state and read back.

    A station's rows of one pollutant lie in one file, by day.  Readings are unpivoted from it
    as they are read: stored, moved or sorted one by one, they would take many times the space.
    """
    path = table_path(data_dir, EXPORT)
    build = lambda: repaired_wide_of(read_export(spark, path)).drop("data", "was_unnamed", "n_readings")
    return stored_buckets(spark, "repaired", [path], build, REPAIR_KEYS, parts_for(spark, path), order="day")


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table with order columns, unpivoted from the stored repaired rows."""
    return readings_of(repaired_rows(spark, data_dir))


def bronze_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table: one repaired, timestamped row per present hourly reading.

    It is published with its 16 columns alone; ``bronze_rows`` is the working copy that also
    knows the order of the export's rows.
    """
    return spark.read.parquet(bronze_folder(spark, data_dir))


def bronze_folder(spark: SparkSession, data_dir: str) -> str:
    """Folder of the bronze table of the present export, written if need be."""
    rows = lambda: bronze_rows(spark, data_dir).select(*BRONZE_COLUMNS)
    return stored_path(spark, "bronze", [table_path(data_dir, EXPORT)], rows, version="4", rows_per_file=ROWS_PER_FILE)


def write_bronze(spark: SparkSession, export_path: str, output_path: str, *, mode: str = "errorifexists") -> None:
    """Batch job: read the export at ``export_path`` and write bronze Parquet with its 16 columns."""
    save_bronze(bronze_of(read_export(spark, export_path)), output_path, mode)


def save_bronze(readings: DataFrame, output_path: str, mode: str) -> None:
    readings.select(*BRONZE_COLUMNS).write.options(**COMPACT, maxRecordsPerFile=ROWS_PER_FILE).mode(mode).parquet(output_path)


BY_MONTH = ["year", "month", "codi_eoi"]


def with_month(rows: DataFrame, time: str) -> DataFrame:
    return rows.withColumns({"year": F.year(time), "month": F.month(time)})


def publish_by_month(bronze: DataFrame, table: PublishedTable) -> DataFrame:
    """Replace ``table`` by bronze rows partitioned by year and month, and return it read back.

    Rows are dealt out by ranges of month and station, so files are of like size, hold few
    stations each and are sorted by them: reads of one period or station skip the rest.
    """
    return publish_dealt(with_month(bronze, "data_hora").repartitionByRange(*BY_MONTH), table)


def publish_dealt(rows: DataFrame, table: PublishedTable) -> DataFrame:
    """Like ``publish_by_month``, for rows with ``year`` and ``month`` that are dealt out already."""
    table.publish(rows.sortWithinPartitions(*BY_MONTH), partition_by=BY_MONTH[:2])
    return table.read()


def bronze_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze written by year and month, read back from the written table.

    All readings of a daily row are of one month, so the daily rows are dealt out, not the readings.
    """
    parts = parts_for(spark, table_path(data_dir, EXPORT))
    days = with_month(repaired_rows(spark, data_dir), "day").repartitionByRange(parts, *BY_MONTH)
    rows = readings_of(days, extra=BY_MONTH[:2]).select(*BRONZE_COLUMNS, *BY_MONTH[:2])
    return publish_dealt(rows, PublishedTable(spark, scratch_path(spark, "bronze-by-month")))


def metadata_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor row used for each station and pollutant that has unnamed readings."""
    export = export_of(spark, data_dir)
    wide = zero_positions_to_null(with_day(export.drop("georeferencia"), strict=True))
    wide = wide.withColumn("n_readings", n_readings(wide))
    donors = find_donors(wide)
    recipients = (
        wide.where(F.col("nom_estacio").isNull() & F.col("codi_eoi").isNotNull() & F.col("magnitud").isNotNull())
        .groupBy(*REPAIR_KEYS)
        .agg(F.sum("n_readings").alias("n_recipients"))
        .where(F.col("n_recipients") > 0)
    )
    out = donors.join(recipients, on=REPAIR_KEYS, how="inner")
    out = out.select(*REPAIR_KEYS, *[F.col(f"donor_{c}").alias(c) for c in FILL_COLUMNS], "n_recipients")
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, nom_estacio string, contaminant string, unitats string, "
        "tipus_estacio string, area_urbana string, municipi string, altitud double, latitud double, "
        "longitud double, n_recipients bigint",
    )


def incomplete_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with readings lacking station metadata, and how many such readings each has."""
    wide = export_of(spark, data_dir, with_position=False)
    wide = with_day(wide, strict=True).withColumn("n_readings", n_readings(wide))
    unnamed = F.col("nom_estacio").isNull()
    out = (
        wide.where(F.col("codi_eoi").isNotNull())
        .groupBy("codi_eoi")
        .agg(
            F.sum(F.when(unnamed, F.col("n_readings")).otherwise(0)).alias("n_unnamed"),
            F.sum(F.when(~unnamed, F.col("n_readings")).otherwise(0)).alias("n_named"),
        )
        .where(F.col("n_unnamed") > 0)
    )
    return conform(out, "codi_eoi bigint, n_unnamed bigint, n_named bigint")


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and pollutant: unnamed readings the repair filled and left unnamed."""
    wide = repaired_wide_of(export_of(spark, data_dir))
    n = F.col("n_readings")
    was = F.col("was_unnamed")

    def count_if(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, n).otherwise(0))

    out = (
        wide.where(F.col("codi_eoi").isNotNull() & F.col("magnitud").isNotNull())
        .groupBy(*REPAIR_KEYS)
        .agg(
            count_if(was).alias("n_recipients"),
            count_if(was & F.col("nom_estacio").isNotNull()).alias("n_filled"),
            count_if(was & F.col("nom_estacio").isNull()).alias("n_unfilled"),
            count_if(F.col("nom_comarca").isNull()).alias("n_no_county"),
            count_if(F.col("latitud").isNull() | F.col("longitud").isNull()).alias("n_no_position"),
        )
        .where(F.col("n_recipients") > 0)
    )
    return conform(
        out,
        "codi_eoi bigint, magnitud bigint, n_recipients bigint, n_filled bigint, n_unfilled bigint, "
        "n_no_county bigint, n_no_position bigint",
    )


__all__ = [
    "EXPORT_ID_COLUMNS",
    "POSITION_COLUMNS",
    "bronze_build",
    "bronze_rows",
    "hourly_long",
    "imputation_audit",
    "incomplete_stations",
    "metadata_donors",
    "timed_readings",
    "write_bronze",
]


# DuckDB statement of the bronze table, with its order columns, over a view
# named aq_daily_export; the other DuckDB statements build on it.  Row order
# inside the single export file is taken from the scan's insertion order.
_HOURS_SQL = ", ".join(HOUR_COLUMNS)
_FILL_SQL = ",\n        ".join(
    f"CASE WHEN r.nom_estacio IS NULL THEN coalesce(r.{c}, d.{c}) ELSE r.{c} END AS {c}" for c in FILL_COLUMNS
)
def bronze_cte_sql(src_select: str, order: str = "src_row", carry: str = "") -> str:
    """The bronze CTEs over a relation ``src`` given by ``src_select``; donors are
    ranked by hour column, then ``order``; ``carry`` lists extra source columns."""
    return f"""
src AS (
    {src_select}
),
wide AS (
    SELECT * REPLACE (nullif(altitud, 0) AS altitud, nullif(latitud, 0) AS latitud,
                      nullif(longitud, 0) AS longitud),
           CAST(strptime(data, '%d/%m/%Y') AS DATE) AS day
    FROM src
),
readings AS (
    SELECT * EXCLUDE (hour_col), CAST(substr(hour_col, 2, 2) AS INTEGER) AS hour_slot
    FROM (UNPIVOT wide ON {_HOURS_SQL} INTO NAME hour_col VALUE valor)
    WHERE valor IS NOT NULL AND NOT isnan(valor)
),
donor_rank AS (
    SELECT *, row_number() OVER (PARTITION BY codi_eoi, magnitud ORDER BY hour_slot, {order}) AS rn
    FROM readings
    WHERE nom_estacio IS NOT NULL AND codi_eoi IS NOT NULL AND magnitud IS NOT NULL
),
donors AS (SELECT * FROM donor_rank WHERE rn = 1),
bronze AS (
    SELECT r.codi_eoi,
        {_FILL_SQL},
        r.codi_ine, r.codi_comarca, r.nom_comarca, r.magnitud,
        CAST(r.day AS TIMESTAMP) + to_hours(r.hour_slot % 24) AS data_hora,
        r.valor, r.hour_slot, r.src_row, r.nom_estacio IS NULL AS was_unnamed{carry}
    FROM readings r LEFT JOIN donors d ON r.codi_eoi = d.codi_eoi AND r.magnitud = d.magnitud
)"""


BRONZE_CTE_SQL = bronze_cte_sql("SELECT *, row_number() OVER () - 1 AS src_row FROM aq_daily_export")

BRONZE_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT {", ".join(BRONZE_COLUMNS)} FROM bronze"""

BRONZE_BY_MONTH_SQL = f"SELECT *, CAST(year(data_hora) AS INTEGER) AS year, CAST(month(data_hora) AS INTEGER) AS month FROM ({BRONZE_SQL})"


def export_prefix(spark: SparkSession, data_dir: str, n_blocks: int = 99, block_bytes: int = 50 * 1024 * 1024) -> DataFrame:
    """Bronze built from only the first ``n_blocks`` blocks of ``block_bytes`` of the export.

    The export's files count in the order of their paths; the cut falls on the boundaries of
    Spark's input splits.
    """
    from smogline.sources.csv_export import first_blocks

    raw = first_blocks(
        spark.read.schema(EXPORT_SCHEMA_FOR_PREFIX).parquet(table_path(data_dir, EXPORT)), n_blocks, block_bytes
    )
    export = raw.select(
        *[c for c in raw.columns],
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.row_index").alias("src_row"),
    )
    return bronze_of(export).select(*BRONZE_COLUMNS)

_LONG_SELECT = (
    "codi_eoi, nom_estacio, data, magnitud, contaminant, unitats, tipus_estacio, area_urbana, codi_ine, municipi, "
    "codi_comarca, nom_comarca, altitud, latitud, longitud"
)
HOURLY_LONG_SQL = f"""
WITH src AS (SELECT * EXCLUDE (georeferencia) FROM aq_daily_export)
SELECT {_LONG_SELECT}, substr(hour_col, 2, 2) || 'h' AS hora,
       CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor
FROM src UNPIVOT INCLUDE NULLS (valor FOR hour_col IN ({_HOURS_SQL}))"""

TIMED_READINGS_SQL = f"""
WITH src AS (SELECT * EXCLUDE (georeferencia) FROM aq_daily_export)
SELECT {_LONG_SELECT.replace("data, ", "")},
       CAST(strptime(data, '%d/%m/%Y') AS TIMESTAMP) + to_hours(CAST(substr(hour_col, 2, 2) AS INTEGER) % 24)
           AS data_hora,
       CASE WHEN isnan(valor) THEN NULL ELSE valor END AS valor
FROM src UNPIVOT INCLUDE NULLS (valor FOR hour_col IN ({_HOURS_SQL}))"""

INCOMPLETE_STATIONS_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT codi_eoi, count(*) FILTER (WHERE nom_estacio IS NULL) AS n_unnamed,
       count(*) FILTER (WHERE nom_estacio IS NOT NULL) AS n_named
FROM readings WHERE codi_eoi IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (WHERE nom_estacio IS NULL) > 0"""

METADATA_DONORS_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT d.codi_eoi, d.magnitud, {", ".join("d." + c for c in FILL_COLUMNS)}, r.n AS n_recipients
FROM donors d JOIN (SELECT codi_eoi, magnitud, count(*) AS n FROM readings
                    WHERE nom_estacio IS NULL AND codi_eoi IS NOT NULL AND magnitud IS NOT NULL GROUP BY 1, 2) r
  ON d.codi_eoi = r.codi_eoi AND d.magnitud = r.magnitud"""

IMPUTATION_AUDIT_SQL = f"""WITH {BRONZE_CTE_SQL}
SELECT codi_eoi, magnitud, count(*) FILTER (WHERE was_unnamed) AS n_recipients,
       count(*) FILTER (WHERE was_unnamed AND nom_estacio IS NOT NULL) AS n_filled,
       count(*) FILTER (WHERE was_unnamed AND nom_estacio IS NULL) AS n_unfilled,
       count(*) FILTER (WHERE nom_comarca IS NULL) AS n_no_county,
       count(*) FILTER (WHERE latitud IS NULL OR longitud IS NULL) AS n_no_position
FROM bronze WHERE codi_eoi IS NOT NULL AND magnitud IS NOT NULL
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE was_unnamed) > 0"""
