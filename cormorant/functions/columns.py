"""Reusable column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def keyed_uniform(seed: int, *cols) -> Column:
    """A reproducible draw in [0, 1) from the values of ``cols``.

    Unlike ``rand``, the value depends only on the row's content and the
    seed, never on partitioning or row order, so a re-run on another
    cluster layout, or a retried task, makes the same draw.  Rows equal in
    ``cols`` share a draw.
    """
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def strict_date(c, pattern_regex: str, fmt: str) -> Column:
    """Parse text as a date only when it matches ``pattern_regex`` exactly.

    Anything else (other layouts, empty text, impossible dates) is null.
    """
    c = _col(c)
    return F.when(c.rlike(pattern_regex), F.try_to_date(c, fmt))


def iso_date(c) -> Column:
    """YYYY-MM-DD text as a date; any other form is null."""
    return strict_date(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd")


def us_date(c) -> Column:
    """MM/DD/YYYY text as a date; any other form is null."""
    return strict_date(c, r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "MM/dd/yyyy")


def trim_upper(c) -> Column:
    """Codes compared without case or surrounding blanks."""
    return F.upper(F.trim(_col(c)))


def squash_spaces(c) -> Column:
    """Trim white space at both ends and turn inner runs of it into one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def flight_event_ts(year: int = 2024, mon="mon", dom="dom", depart="depart") -> Column:
    """Scheduled departure time of a flight record.

    ``depart`` is hours plus minutes / 60; the time is the date of
    (year, mon, dom) at hour floor(depart) and minute
    round((depart - floor(depart)) * 60).
    """
    d = _col(depart)
    hours = F.floor(d)
    minutes = F.round((d - hours) * 60).cast("int")
    day = F.make_timestamp_ntz(F.lit(year), _col(mon), _col(dom), F.lit(0), F.lit(0), F.lit(0))
    return day + F.make_dt_interval(F.lit(0), hours.cast("int"), minutes, F.lit(0))
