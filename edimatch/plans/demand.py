"""Weekly demand forecast per product.

The forecast of a product is a blend of its weekly mean over the last year, which is
steady, and over the last quarter, which follows trends. How far to trust the quarter is
learned from the eight weeks before the forecast starts: the weight is the one that would
have given the smallest squared error there. Where trends don't last it comes out near 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.session import checkpoint_root

HORIZON = 8
LONG_WEEKS, SHORT_WEEKS = 52, 13


def _ordered(start: dt.date, weeks: int) -> Column:
    """Units ordered in ``weeks`` weeks from ``start``."""
    within = (F.col("po_date") >= F.lit(start)) & (F.col("po_date") < F.lit(start + dt.timedelta(weeks=weeks)))
    return F.coalesce(F.sum(F.when(within, F.col("ordered_qty").cast("decimal(19,0)"))), F.lit(0))


def _means(start: dt.date, name: str) -> list[Column]:
    """Weekly means over the year and the quarter before ``start``."""
    return [(_ordered(start - dt.timedelta(weeks=weeks), weeks).cast("double") / weeks).alias(f"{name}_{span}")
            for span, weeks in (("year", LONG_WEEKS), ("quarter", SHORT_WEEKS))]


def _blend_weight(before: str, total: str) -> Column:
    """Least-squares weight of the quarter's deviation from the year, from 0 to 1."""
    lead = F.col(f"{before}_quarter") - F.col(f"{before}_year")
    came = F.col(total) / HORIZON - F.col(f"{before}_year")
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(F.try_divide(F.sum(lead * came), F.sum(lead * lead)), F.lit(0.0))))


def weekly_forecast(orders: DataFrame, test_start: dt.date) -> DataFrame:
    """Forecasts for 16 weeks from the Monday ``test_start``, per product ordered before it.

    The first eight weeks are known and test the method: their forecast uses earlier orders only.
    The other eight are the forecast proper. ``orders`` are staged lines; those without a product
    or a date, or without units, don't count. One aggregation leaves a row per product.
    """
    learn_start, next_start = test_start - dt.timedelta(weeks=HORIZON), test_start + dt.timedelta(weeks=HORIZON)
    weeks = [test_start + dt.timedelta(weeks=i) for i in range(2 * HORIZON)]
    checkpoint_root(orders.sparkSession)
    products = orders.filter("upc_gtin IS NOT NULL AND po_date IS NOT NULL AND ordered_qty > 0").groupBy("upc_gtin").agg(
        F.min("po_date").alias("first_ordered"), *_means(learn_start, "learn"), *_means(test_start, "test"), *_means(next_start, "next"),
        _ordered(learn_start, HORIZON).cast("double").alias("learn_total"), _ordered(test_start, HORIZON).cast("double").alias("test_total"),
        F.array(*[_ordered(week, 1).try_cast("long") for week in weeks[:HORIZON]]).alias("actual")) \
        .filter(F.col("first_ordered") < F.lit(test_start)).checkpoint()
    weight = products.agg(_blend_weight("learn", "learn_total").alias("test"),
                          _blend_weight("test", "test_total").alias("next")).first()
    blended = {name: F.col(f"{name}_year") * (1 - weight[name]) + F.col(f"{name}_quarter") * weight[name] for name in ("test", "next")}
    per_week = F.array(*[F.struct(
        F.lit(week).alias("week_start"), F.lit(i < HORIZON).alias("is_test"),
        (F.col("actual")[i] if i < HORIZON else F.lit(None).cast("long")).alias("actual_qty"),
        blended["test" if i < HORIZON else "next"].alias("forecast_qty")) for i, week in enumerate(weeks)])
    return products.select("upc_gtin", F.inline(per_week))
