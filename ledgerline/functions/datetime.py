"""Date and time parsing with exact layouts; bad text becomes NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted event-time layouts, all taken as UTC: ISO with 'T' and
# 'Z', ISO with a space, and day-first with slashes and no seconds.


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _shape(s: Column) -> Column:
    """The text with every digit replaced by 0: a cheap exact layout test."""
    return F.translate(s, "123456789", "000000000")


def parse_mixed_timestamp(x) -> Column:
    """Parse one of the three layouts as a UTC instant; anything else,
    impossible dates included, gives NULL.

    The layout is checked exactly on the text's shape (digits mapped to 0),
    and every form is read with an explicit 'Z', so the result does not depend
    on the session time zone.
    """
    s = _c(x)
    shape = _shape(s)
    return (
        F.when(shape == "0000-00-00T00:00:00Z", s.try_cast("timestamp"))
        .when(shape == "0000-00-00 00:00:00", F.concat(s, F.lit("Z")).try_cast("timestamp"))
        .when(shape == "00/00/0000 00:00", F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit("dd/MM/yyyy HH:mmX")))
    )


def parse_iso_date(x) -> Column:
    """A valid ``yyyy-MM-dd`` date, else NULL (2023-02-30 is NULL)."""
    s = _c(x)
    return F.when(_shape(s) == "0000-00-00", s.try_cast("date"))


def utc_date(x) -> Column:
    """Calendar day of a timestamp (session zone is UTC)."""
    return F.to_date(_c(x))


def utc_month_start(x) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_c(x)), "month")


def month_index(x) -> Column:
    """year * 12 + month, so that adjacent months differ by one."""
    c = _c(x)
    return F.year(c) * 12 + F.month(c)
