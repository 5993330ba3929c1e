"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space: spaces, tabs, no-break spaces, etc.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; a blank value becomes ''.

    Spark's ``trim`` removes only the ASCII space, so tabs and no-break spaces
    would survive it.
    """
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c: Column | str) -> Column:
    """True for '' or white space only; NULL for NULL."""
    return trim_unicode(c) == F.lit("")


def normalize_name(c: Column | str) -> Column:
    """Trim, collapse inner runs of white space to one space, lower-case."""
    return F.lower(F.regexp_replace(trim_unicode(c), _INNER_SPACE, " "))
