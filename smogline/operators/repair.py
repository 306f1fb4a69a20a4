"""Repair of missing station metadata from a donor reading.

A row without a station name is a *recipient*.  Its donor is the first named
reading of the same station code and pollutant code, first by hour column,
then by position in the export's files.  The donor's values fill the
recipient's null cells; a recipient's own values win, and named rows never
change.

The donor search runs on the wide daily rows: the first reading of a wide row
is its first non-empty hour column, so the minimum over readings of
(hour column, file, row) equals the minimum over wide rows of (first hour
column, file, row).  That is 24 times fewer rows than the readings, and the
aggregation combines map-side, so a station holding a third of all rows still
sends one partial result per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogline.functions.values import zero_to_null
from smogline.operators.reshape import first_reading_slot
from smogline.schema import FILL_COLUMNS, POSITION_COLUMNS

REPAIR_KEYS = ["codi_eoi", "magnitud"]


def zero_positions_to_null(df: DataFrame) -> DataFrame:
    """Zero altitude, latitude or longitude means unknown: each becomes null on its own."""
    return df.withColumns({c: zero_to_null(c) for c in POSITION_COLUMNS})


def find_donors(wide: DataFrame, *, keys=REPAIR_KEYS, fill=FILL_COLUMNS) -> DataFrame:
    """One donor per key: the first named reading's fill columns, nulls included.

    ``wide`` holds export rows with ``src_file`` and ``src_row`` and positions
    already cleaned.  Output: ``keys``, ``donor_slot``, ``donor_file``,
    ``donor_row`` and one ``donor_<col>`` per fill column.
    """
    named = wide.where(F.col("nom_estacio").isNotNull()).where(
        F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    )
    named = named.withColumn("_slot", first_reading_slot(named)).where(F.col("_slot").isNotNull())
    best = F.min(
        F.struct(
            F.col("_slot").alias("slot"),
            F.col("src_file").alias("file"),
            F.col("src_row").alias("row"),
            *[F.col(c) for c in fill],
        )
    ).alias("d")
    donors = named.groupBy(*keys).agg(best)
    return donors.select(
        *keys,
        F.col("d.slot").alias("donor_slot"),
        F.col("d.file").alias("donor_file"),
        F.col("d.row").alias("donor_row"),
        *[F.col(f"d.{c}").alias(f"donor_{c}") for c in fill],
    )


def apply_donors(wide: DataFrame, donors: DataFrame, *, keys=REPAIR_KEYS, fill=FILL_COLUMNS) -> DataFrame:
    """Fill recipients' null cells from their donor; all fill columns at once.

    The recipient test reads the row's own name, so filling the name cannot
    switch it off for the other columns.  Null keys match no donor.
    """
    donor_cols = donors.select(*keys, *[f"donor_{c}" for c in fill])
    joined = wide.join(donor_cols, on=keys, how="left")
    recipient = F.col("nom_estacio").isNull()
    filled = {c: F.when(recipient, F.coalesce(F.col(c), F.col(f"donor_{c}"))).otherwise(F.col(c)) for c in fill}
    return joined.withColumns(filled).drop(*[f"donor_{c}" for c in fill])
