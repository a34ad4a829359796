"""Parsing of the free-text collection time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in order; anything else (or an impossible date) is NULL.
_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
)


def parse_collected_at(c: Column | str) -> Column:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS', ISO with T and Z, a bare date
    or a day-first 'DD/MM/YYYY'; NULL when the text cannot be read.

    Each layout is guarded by an exact pattern, and ``try_to_timestamp`` turns
    impossible dates into NULL instead of failing under ANSI mode.  Times are
    read as UTC, whatever time zone the session has.
    """
    x = F.col(c) if isinstance(c, str) else c
    out = None
    for pattern, layout in _LAYOUTS:
        parsed = F.try_to_timestamp(F.concat(x, F.lit(" +0000")), F.lit(f"{layout} xx"))
        out = F.when(x.rlike(pattern), parsed) if out is None else out.when(x.rlike(pattern), parsed)
    return out


def utc_date(ts: Column | str) -> Column:
    """The day of a timestamp in UTC, whatever time zone the session has."""
    days = F.floor(F.unix_seconds(ts) / 86_400).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp in UTC, as a date."""
    return F.trunc(utc_date(ts), "month")
