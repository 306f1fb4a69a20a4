"""Value cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GREEK_MU = "μ"
MICRO_SIGN = "µ"


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes SQL null, so counts, means and null tests treat it as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def zero_to_null(col: Column | str) -> Column:
    """Zero means unknown for altitude and coordinates in the export."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nullif(c, F.lit(0.0))


def is_missing(col: Column | str) -> Column:
    """True for null or NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c)


def normalise_unit(col: Column | str) -> Column:
    """Trim a unit and write the Greek mu as the micro sign, keeping null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.trim(c), F.lit(GREEK_MU), F.lit(MICRO_SIGN))
