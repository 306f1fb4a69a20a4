"""Date and time expressions for day-first export dates and hourly readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FIRST = "d/M/yyyy"


def parse_day(col: Column | str, *, trim: bool = False) -> Column:
    """Day/month/year text, padded or not, as a date; null when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.trim(c)
    return F.to_date(F.try_to_timestamp(c, F.lit(DAY_FIRST)))


def parse_day_strict(col: Column | str) -> Column:
    """Like ``parse_day`` but fails the job on text that is not a real date.

    The failure does not depend on ANSI mode: an explicit ``raise_error`` fires
    for any non-null text that does not parse.
    """
    c = F.col(col) if isinstance(col, str) else col
    parsed = parse_day(c)
    return F.when(parsed.isNull() & c.isNotNull(), F.raise_error(
        F.concat(F.lit("date does not parse as day/month/year: "), c)
    ).cast("date")).otherwise(parsed)


def reading_timestamp(day: Column, hour_slot: Column) -> Column:
    """Timestamp without time zone for hour column ``hour_slot`` (1..24) of ``day``.

    Hour 24 is midnight of the same day, as the export's consumers have always
    read it, so it sorts before hour 1 of that day.
    """
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), hour_slot % F.lit(24), F.lit(0), F.lit(0)
    )


def sunday_week(ts: Column | str) -> Column:
    """Sunday-based week of year: days before the year's first Sunday are week 0.

    Equals strftime's ``%U``.  ``dayofweek`` is 1 on Sunday.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    return ((F.dayofyear(t) + F.lit(7) - F.dayofweek(t)) / F.lit(7)).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month, as a date."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(t), "month")


def epoch_hours(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 00:00 of a timestamp without time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    return days * F.lit(24) + F.hour(t).cast("long")


def hours_to_timestamp(hours: Column) -> Column:
    """Inverse of ``epoch_hours``: a timestamp without time zone."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(hours / F.lit(24)).cast("int"))
    return reading_timestamp(day, F.pmod(hours, F.lit(24)).cast("int"))
