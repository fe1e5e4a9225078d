"""Time parsing and calendar arithmetic.

Raw exports carry times as text.  Only a full calendar time written
``YYYY-MM-DD HH:MM:SS`` (and, where a table allows it, a bare ``YYYY-MM-DD``)
is a time; anything else (empty text, ``N/A``, ``0000-00-00 00:00:00``,
impossible dates) becomes NULL.  Spark's own cast accepts more shapes
(``2018``, ``2018-01``, ``T`` separators), so the text is checked against the
exact shape first and only then cast, which also rejects impossible dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes for a time value.
FULL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
TIME_OR_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Timestamp without zone from ``YYYY-MM-DD HH:MM:SS`` text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(FULL_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_time_or_date(c: Column | str) -> Column:
    """Timestamp without zone from ``YYYY-MM-DD HH:MM:SS`` or ``YYYY-MM-DD`` (midnight) text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(TIME_OR_DATE_PATTERN), c.try_cast("timestamp_ntz"))


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Calendar-day boundaries crossed from ``start`` to ``end`` (23:50 to 00:10 next day is 1), as a long."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start))).cast("long")


def hours_crossed(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``: days between dates x 24 + end hour - start hour."""
    s, e = _col(start), _col(end)
    return (calendar_days(s, e) * 24 + F.hour(e) - F.hour(s)).cast("long")


def sunday_zero_weekday(c: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(c)) - 1).cast("int")
