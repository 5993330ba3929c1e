"""Column-adding jobs on any DataFrame, built on :mod:`edimatch.functions`.

Each returns the input with one new column, computed by native expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edimatch.functions import arithmetic, geo, keys, web


def add_surrogate_key(df: DataFrame, cols: Sequence[str], out: str, nulls_as_empty: bool = False) -> DataFrame:
    """Hex MD5 key of the fields joined by '-', NULLs replaced by a sentinel (or '')."""
    return df.withColumn(out, keys.surrogate_key(list(cols), nulls_as_empty))


def add_safe_sum(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Row total with NULL taken as 0."""
    return df.withColumn(out, arithmetic.safe_add(list(cols)))


def add_safe_difference(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """First column minus the others, NULL taken as 0."""
    return df.withColumn(out, arithmetic.safe_subtract(list(cols)))


def add_safe_ratio(df: DataFrame, numerator: str, denominator: str, out: str) -> DataFrame:
    """Ratio that is NULL for a zero or NULL denominator."""
    return df.withColumn(out, arithmetic.safe_divide(numerator, denominator))


def add_width_bucket(df: DataFrame, col: str, min_value: float, max_value: float, num_buckets: int,
                     out: str) -> DataFrame:
    """Equal-width bin 1..n; 0 below the range, n + 1 at or above its top."""
    return df.withColumn(out, arithmetic.width_bucket(col, min_value, max_value, num_buckets))


def add_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str,
                 unit: str = "mi") -> DataFrame:
    """Haversine distance between two coordinate pairs in degrees, in miles or km."""
    return df.withColumn(out, geo.haversine_distance(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2), unit))


def add_url_host(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, web.url_host(F.col(col)))


def add_url_path(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, web.url_path(F.col(col)))


def add_url_parameter(df: DataFrame, col: str, name: str, out: str) -> DataFrame:
    return df.withColumn(out, web.url_parameter(F.col(col), name))
