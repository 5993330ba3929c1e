"""URL parts by plain text splitting.

These follow simple, predictable rules rather than a URL parser: a parameter
name also matches as the end of a longer name, fragments and ports stay, and
schemes other than the listed ones are kept as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme prefixes removed before taking a host, and before taking a path.
HOST_PREFIXES = ("android-app://", "http://", "https://")
PATH_PREFIXES = ("http://", "https://")


def _strip(c: Column, prefixes) -> Column:
    for prefix in prefixes:
        c = F.replace(c, F.lit(prefix), F.lit(""))
    return c


def url_host(url: Column) -> Column:
    """Text before the first '/', then before the first '?', after removing schemes."""
    rest = _strip(url, HOST_PREFIXES)
    return F.split_part(F.split_part(rest, F.lit("/"), F.lit(1)), F.lit("?"), F.lit(1))


def url_path(url: Column) -> Column:
    """Text after the first '/' up to '?'; '' when only a query follows; the text itself otherwise."""
    rest = _strip(url, PATH_PREFIXES)
    slash = F.instr(rest, "/")
    after_slash = F.substring(rest, slash + 1, F.lit(2 ** 31 - 1))
    return (F.when(slash > 0, F.split_part(after_slash, F.lit("?"), F.lit(1)))
            .when(F.instr(rest, "?") > 0, F.lit(""))
            .otherwise(rest))


def url_parameter(url: Column, name: str) -> Column:
    """Text after the first ``name=`` up to the next ``name=`` or '&'; NULL if absent or empty."""
    after = F.split_part(url, F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.split_part(after, F.lit("&"), F.lit(1)), F.lit(""))
