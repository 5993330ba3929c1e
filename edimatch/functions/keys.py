"""Hashed surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL field before hashing. It is the sentinel of the
# widely used surrogate-key convention, kept so keys stay compatible with it.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(cols: Sequence[Column | str], nulls_as_empty: bool = False) -> Column:
    """Lower-case hex MD5 of the fields cast to text and joined by '-'.

    A NULL field becomes the sentinel text (or '' with ``nulls_as_empty``), so
    NULL and '' give different keys. As with any delimiter scheme,
    ('a-b', 'c') and ('a', 'b-c') collide.
    """
    filler = F.lit("" if nulls_as_empty else NULL_SENTINEL)
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), filler) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
