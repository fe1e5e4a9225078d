"""Text cleaning for names, cities and states.

Exports pad text with spaces, tabs, no-break spaces and other Unicode space
characters.  Spark's ``trim`` strips only the ASCII space, so trimming here
uses a regular expression over every Unicode separator and control space.
No Unicode normalisation is applied: a composed and a decomposed accent stay
different text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of white space: ASCII controls, Unicode separators (no-break space included)
# and the zero-width no-break space.
EDGE_SPACE_PATTERN = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"
VISIBLE_PATTERN = r"[^ \t\r\n\x{A0}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.regexp_replace(_col(c), EDGE_SPACE_PATTERN, "")


def norm_city(c: Column | str) -> Column:
    """Trimmed, lower-cased city."""
    return F.lower(trim_ws(c))


def norm_state(c: Column | str) -> Column:
    """Trimmed, upper-cased state code."""
    return F.upper(trim_ws(c))


def has_text(c: Column | str) -> Column:
    """1 when the text holds anything but space, tab, carriage return, line feed and no-break space, else 0."""
    return F.when(_col(c).rlike(VISIBLE_PATTERN), 1).otherwise(0).cast("int")


def blank_to_null(c: Column | str) -> Column:
    """NULL for text that is empty after trimming, else the trimmed text."""
    t = trim_ws(c)
    return F.when(F.length(t) > 0, t)
