"""Date parsing for the feeds' text layouts.

Every parser is strict: the text must have the layout's exact shape and name
a real calendar day, otherwise the result is NULL (never an exception, so a
bad row can be quarantined instead of failing the job).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _iso(year: Column, month: Column, day: Column) -> Column:
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_compact_date(c) -> Column:
    """``yyyyMMdd`` text to a date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{8}$"),
                  _iso(F.substring(c, 1, 4), F.substring(c, 5, 2), F.substring(c, 7, 2)))


def parse_mdy_date(c) -> Column:
    """``MM-dd-yy`` text to a date in the years 2000 to 2099."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
                  _iso(F.concat(F.lit("20"), F.substring(c, 7, 2)),
                       F.substring(c, 1, 2), F.substring(c, 4, 2)))


def parse_data_date(c, circle, layouts: dict) -> Column:
    """Data-feed date, read with the layout of the row's circle."""
    c, circle = _col(c), _col(circle)
    parsers = {"yyyyMMdd": parse_compact_date, "yyyy-MM-dd": parse_iso_date}
    expr = None
    for name, layout in layouts.items():
        parsed = parsers[layout](c)
        expr = F.when(circle == name, parsed) if expr is None else expr.when(circle == name, parsed)
    return expr


def event_day_text(c) -> Column:
    """The text of a timestamp before its first space."""
    return F.substring_index(_col(c), " ", 1)


def in_month(d, month: int, year: int | None = None) -> Column:
    """Date in ``month`` of any year, or of ``year`` when given.

    With a year the test is a half-open date range, which Catalyst can push
    into a Parquet scan of a date column.
    """
    d = _col(d)
    if year is None:
        return F.month(d) == month
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return (d >= F.lit(start)) & (d < F.lit(end))


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def relative_week(d, anchor: dt.date) -> Column:
    """Number of whole 7-day buckets from ``anchor``, floored (day -1 is week -1)."""
    return F.floor(F.datediff(_col(d), F.lit(anchor)) / F.lit(7.0)).cast("int")
