"""Parsing of the hourly gate counts as the counter files deliver them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_START = "2019-05-06"
WINDOW_DAYS = 21
WINDOW_HOURS = WINDOW_DAYS * 24


def visit_day(text: Column) -> Column:
    """Date of ``yyyy-MM-dd`` or ``yyyy/MM/dd`` text; null when neither form parses."""
    shaped = text.rlike(r"^[0-9]{4}(-[0-9]{1,2}-|/[0-9]{1,2}/)[0-9]{1,2}$")
    return F.when(shaped, F.translate(text, "/", "-").try_cast("date"))


def visit_hour(text: Column) -> Column:
    """Hour of day 0-23 from ``07`` or ``7``; null otherwise."""
    trimmed = F.trim(text)
    hour = F.when(trimmed.rlike(r"^[0-9]{1,9}$"), trimmed.try_cast("int"))
    return F.when(hour.between(0, 23), hour)


def weekday_name(day: Column) -> Column:
    """English weekday of a date, e.g. ``Monday``."""
    return F.date_format(day, "EEEE")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, computed from its date and
    time of day so the session time zone (and its daylight-saving jumps) plays no part."""
    days = F.unix_date(ts.cast("date")).cast("bigint")
    clock = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
    seconds = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + clock + seconds
