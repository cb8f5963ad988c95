"""Date and time parsing and the year/month partition keys.

All parsing assumes the session time zone is UTC (see ``gridwx.session.require_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridwx.functions.text import strip_cell, strip_ws

# Path-safe ingestion stamp, such as 2025-02-01T10-00-00Z.
STAMP_FORMAT = "yyyy-MM-dd'T'HH-mm-ss'Z'"
# ISO-8601 instant with an offset or Z, optional fraction of a second.
ISO_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
ISO_DATE_FORMAT = "yyyy-MM-dd"
# Date cells of the station files: 2025/01/31 or 2025-01-31.
STATION_DATE_FORMATS = ("yyyy/MM/dd", "yyyy-MM-dd")


def parse_stamp(col: Column) -> Column:
    """Ingestion stamp text to a UTC instant; other forms (such as with colons) give NULL."""
    return F.try_to_timestamp(col, F.lit(STAMP_FORMAT))


def format_stamp(col: Column) -> Column:
    """UTC instant to the path-safe ingestion stamp text."""
    return F.date_format(col, STAMP_FORMAT)


def parse_iso_instant(col: Column) -> Column:
    """ISO-8601 instant text (ending in Z or an offset) to a timestamp, else NULL."""
    return F.try_to_timestamp(strip_ws(col), F.lit(ISO_INSTANT_FORMAT))


def parse_iso_date(col: Column) -> Column:
    """ISO date text (yyyy-MM-dd) to a date, else NULL."""
    return F.try_to_date(strip_ws(col), ISO_DATE_FORMAT)


def parse_station_date(col: Column) -> Column:
    """Station date cell in either accepted layout (yyyy/MM/dd or yyyy-MM-dd) to a date, else NULL."""
    text = strip_cell(col)
    slash, dash = STATION_DATE_FORMATS
    return F.when(text.contains("/"), F.try_to_date(text, slash)).otherwise(F.try_to_date(text, dash))


def compose_hour_instant(date_cell: Column, hour_cell: Column) -> Column:
    """Date cell plus the first run of four digits of the hour cell, read as HHmm, in UTC.

    '2025/01/31' with '2300 UTC' -> 2025-01-31 23:00; '2400 UTC' or '23:00' -> NULL.
    Built arithmetically from the day number, so it does not depend on the
    session time zone.
    """
    return instant_at(parse_station_date(date_cell), hour_digits(hour_cell))


def hour_digits(hour_cell: Column) -> Column:
    """The first run of four digits of an hour cell, or an empty text."""
    return F.regexp_extract(hour_cell, r"(\d{4})", 1)


def instant_at(day: Column, hhmm: Column) -> Column:
    """UTC instant of a date and an HHmm text; NULL without either or beyond 23:59."""
    hh = F.substring(hhmm, 1, 2).cast("int")
    mm = F.substring(hhmm, 3, 2).cast("int")
    seconds = F.unix_date(day).cast("long") * 86400 + hh * 3600 + mm * 60
    valid = (hhmm != "") & day.isNotNull() & (hh < 24) & (mm < 60)
    return F.when(valid, F.timestamp_seconds(seconds))


def year_key(col: Column) -> Column:
    """Four-digit year of a date or UTC instant, as text."""
    return F.date_format(col, "yyyy")


def month_key(col: Column) -> Column:
    """Two-digit month of a date or UTC instant, as text ('01'..'12')."""
    return F.date_format(col, "MM")


def year_month_label(ano: Column, mes: Column) -> Column:
    """'2025-01' from year '2025' and month '01' (a one-digit month is padded)."""
    return F.concat_ws("-", ano, F.lpad(mes, 2, "0"))
