"""GS1 GTIN-14 validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GTIN_14_TEXT = r"\A[0-9]{14}\z"


def gtin_check_digit(gtin: Column) -> Column:
    """Expected check digit of a 14-digit GTIN: weights 3, 1, 3, ... over the first 13 digits."""
    weighted = None
    for i in range(13):
        term = F.substring(gtin, i + 1, 1).cast("int") * F.lit(3 if i % 2 == 0 else 1)
        weighted = term if weighted is None else weighted + term
    return F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))


def gtin_problem(gtin: Column) -> Column:
    """'format' unless exactly 14 ASCII digits; else 'check_digit' if it fails; else NULL."""
    well_formed = gtin.rlike(GTIN_14_TEXT)
    last = F.substring(gtin, 14, 1).cast("int")
    return (F.when(~well_formed, F.lit("format"))
            .when(last != gtin_check_digit(gtin), F.lit("check_digit")))
