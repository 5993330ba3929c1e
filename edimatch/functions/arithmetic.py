"""NULL-safe arithmetic on columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_add(cols: Sequence[Column | str]) -> Column:
    """Sum of the columns with NULL taken as 0; all-NULL gives 0, a result beyond the type's range NULL."""
    return reduce(F.try_add, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def safe_subtract(cols: Sequence[Column | str]) -> Column:
    """First column minus the rest, with NULL taken as 0; a result beyond the type's range gives NULL."""
    return reduce(F.try_subtract, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def exact_total(quantity: Column | str) -> Column:
    """Exact sum of a whole-number column; NULL where it doesn't fit a long."""
    return F.sum(_c(quantity).cast("decimal(19,0)")).try_cast("long")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; NULL for a zero or NULL denominator."""
    d = _c(denominator)
    return F.when(d != 0, _c(numerator).cast("double") / d.cast("double"))


def width_bucket(value: Column | str, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bin 1..n of ``value``; 0 below ``min_value``, n + 1 at or above ``max_value``."""
    return F.width_bucket(_c(value).cast("double"), F.lit(float(min_value)), F.lit(float(max_value)),
                          F.lit(num_buckets))
