"""Reading-time parsing and the six-hour shift of an hour of day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.text import trim_ws

# Accepted shape of a reading time once surrounding white space is removed:
# date, a space or 'T', then time, all fields zero-padded.
READING_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Shift names by hour of day: 6-11 morning, 12-17 afternoon, 18-23 night, anything else dawn.
DAWN, MORNING, AFTERNOON, NIGHT = "Madrugada", "Manhã", "Tarde", "Noite"


def parse_reading_time(text: Column) -> Column:
    """Zone-less timestamp from reading-time text, or null when the text is not a valid time.

    The shape check keeps lenient casts (single-digit fields, missing seconds, other
    layouts) out; the cast then rejects impossible values such as February 30 or hour 25.
    """
    trimmed = trim_ws(text)
    return F.when(trimmed.rlike(READING_TIME_SHAPE), trimmed.try_cast("timestamp_ntz"))


def shift_of(hour: Column) -> Column:
    """Shift name of an hour of day; hours outside 6-23 and null fall in the dawn shift."""
    return (
        F.when(hour.between(6, 11), F.lit(MORNING))
        .when(hour.between(12, 17), F.lit(AFTERNOON))
        .when(hour.between(18, 23), F.lit(NIGHT))
        .otherwise(F.lit(DAWN))
    )


def shift_order(shift: Column) -> Column:
    """Dashboard order of shifts: dawn, morning, afternoon, then anything else."""
    return (
        F.when(shift == DAWN, F.lit(0))
        .when(shift == MORNING, F.lit(1))
        .when(shift == AFTERNOON, F.lit(2))
        .otherwise(F.lit(3))
    )


def truncate_to_hour(ts: Column) -> Column:
    """The start of the hour of a zone-less time, computed on the wall clock.

    date_trunc would pass through the session time zone, where a daylight-saving change
    can move or drop local hours.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hours_since_epoch(ts: Column) -> Column:
    """Number of the wall-clock hour of a zone-less time, counted from 1970-01-01 00:00:
    consecutive hours get consecutive numbers whatever the session time zone."""
    return (F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long") * 24 + F.hour(ts)).cast("long")
