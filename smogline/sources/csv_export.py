"""The export as the open-data portal ships it: headered CSV with the source's
Catalan column names.

Columns are bound by header name, so any column order is accepted; a missing
or unknown header column fails the read.  Numeric columns accept empty
fields and the tokens ``NA`` and ``NaN`` as missing; any other non-numeric
token fails the job.  Text is kept exactly as written.

A record is one line, so that one large file is read by many tasks; a quoted line break
leaves lines with too few fields, which fail the job too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogline.schema import EXPORT_COLUMNS, EXPORT_SCHEMA, SOURCE_HEADER, SOURCE_TO_STORED

MISSING_TOKENS = ["", "NA", "NaN"]
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _csv_reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("columnPruning", False)  # else fields aren't counted when few columns are asked for
        .option("encoding", "UTF-8")
    )


def read_export_csv(spark: SparkSession, path: str, *, with_position: bool = False) -> DataFrame:
    """Typed raw table (40 stored columns) from portal CSV files at ``path``.

    With ``with_position``, ``src_file`` and ``src_row`` follow, which sort rows by file and line.
    """
    header = _csv_reader(spark).csv(path).columns
    missing = [c for c in SOURCE_HEADER if c not in header]
    unknown = [c for c in header if c not in SOURCE_HEADER]
    if missing or unknown:
        raise ValueError(f"CSV header does not match the export: missing {missing}, unknown {unknown}")
    as_text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    raw = _csv_reader(spark).schema(as_text).option("enforceSchema", False).csv(path)
    cols = []
    for src, stored in SOURCE_TO_STORED.items():
        target = EXPORT_SCHEMA[stored].dataType
        c = F.col(f"`{src}`")
        if isinstance(target, T.StringType):
            cols.append(c.alias(stored))
            continue
        token = F.trim(c)
        value = token.try_cast(target)
        bad = token.isNotNull() & ~token.isin(MISSING_TOKENS) & (value.isNull() | ~token.rlike(NUMBER))
        typed = F.when(bad, F.raise_error(F.concat(F.lit(f"non-numeric value in {src}: "), c)).cast(target)).when(
            token.isNull() | token.isin(MISSING_TOKENS), F.lit(None).cast(target)
        ).otherwise(value)
        cols.append(typed.alias(stored))
    if not with_position:
        return raw.select(*cols).select(*EXPORT_COLUMNS)
    # Tasks read splits in any order, but the lines of each split one after the other.
    split = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    position = [
        F.concat(F.col("_metadata.file_path"), F.lit("\t"), split).alias("src_file"),
        F.monotonically_increasing_id().alias("src_row"),
    ]
    return raw.select(*cols, *position).select(*EXPORT_COLUMNS, "src_file", "src_row")


def ingest_export_csv(spark: SparkSession, csv_path: str, output_path: str, *, mode: str = "errorifexists") -> DataFrame:
    """Batch job: read portal CSV, write the typed raw table as Parquet, return it read back."""
    read_export_csv(spark, csv_path).write.mode(mode).parquet(output_path)
    return spark.read.schema(EXPORT_SCHEMA).parquet(output_path)


def first_blocks(df: DataFrame, n_blocks: int = 99, block_bytes: int = 50 * 1024 * 1024) -> DataFrame:
    """Rows of the input splits that start within the first ``n_blocks`` blocks of the whole input.

    Files count one after the other in the order of their paths, and the cut falls on Spark's
    split boundaries (``_metadata.file_block_start``).  Later files are never scheduled; of the
    file with the cut, the filter empties the later splits.
    """
    path, left = F.col("_metadata.file_path"), n_blocks * block_bytes
    files = df.select(path.alias("path"), F.col("_metadata.file_size").alias("size")).distinct().orderBy("path")
    for file in files.toLocalIterator():  # ends with the file in which the cut falls
        if left <= file["size"]:
            # Spark skips files only by a condition on nothing but the path, so it stands alone.
            within = df.where(path <= file["path"])
            return within.where((path < file["path"]) | (F.col("_metadata.file_block_start") < left))
        left -= file["size"]
    return df


# DuckDB statement of the ingested table: the stored export with NaN read as null.
EXPORT_CSV_INGEST_SQL = "SELECT * REPLACE (" + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    for c in EXPORT_COLUMNS if isinstance(EXPORT_SCHEMA[c].dataType, T.DoubleType)
) + ") FROM aq_daily_export"
