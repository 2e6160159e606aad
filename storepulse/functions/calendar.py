"""Calendar buckets and display labels, computed in the session time zone (UTC)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH = re.compile(r"^(\d{4})-(0[1-9]|1[0-2])$")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: Column | str) -> Column:
    """Monday on or before the timestamp's date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def month_label(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp or date."""
    return F.date_format(_col(ts), "yyyy-MM")


def day_month(d: Column | str) -> Column:
    """Day and English short month, ``05 Jan``; empty for NULL."""
    return F.coalesce(F.date_format(_col(d), "dd MMM"), F.lit(""))


def br_date(d: Column | str) -> Column:
    """A date as ``dd/MM/yyyy``."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def period_text(start: Column | str, end: Column | str) -> Column:
    """``dd/MM/yyyy a dd/MM/yyyy``."""
    return F.concat(br_date(start), F.lit(" a "), br_date(end))


def parse_month(month: str) -> tuple[str, str]:
    """First instants of a ``YYYY-MM`` month and of the next one; anything else is an error."""
    m = _MONTH.match(month or "")
    if not m:
        raise ValueError(f"month must be YYYY-MM, got {month!r}")
    year, mon = int(m.group(1)), int(m.group(2))
    nxt = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}-01 00:00:00", f"{nxt[0]:04d}-{nxt[1]:02d}-01 00:00:00"


def ts_lit(value: str) -> Column:
    """A timestamp literal, read in the session time zone."""
    return F.lit(value).cast("timestamp")
