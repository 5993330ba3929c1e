"""The demand forecast against a plain yearly mean, on the sample tables and on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from edimatch.plans.demand import weekly_forecast
from pyspark.sql import functions as F

START = dt.date(2025, 11, 3)


def _squared_errors(forecast, orders):
    year = (F.col("po_date") >= F.lit(START - dt.timedelta(weeks=52))) & (F.col("po_date") < F.lit(START))
    plain = orders.filter(year & (F.col("ordered_qty") > 0)).groupBy("upc_gtin").agg((F.sum("ordered_qty") / 52).alias("plain"))
    tested = forecast.filter("is_test").join(plain, "upc_gtin", "left").fillna(0.0, ["plain"])
    return tested.agg(F.sum(F.pow(F.col("forecast_qty") - F.col("actual_qty"), 2)), F.sum(F.pow(F.col("plain") - F.col("actual_qty"), 2))).first()


def test_forecast_follows_lasting_trends(spark):
    weeks = [START + dt.timedelta(weeks=i) for i in range(-70, 8)]
    rows = [("growing", day, 10 + max(0, i - 40) * 5) for i, day in enumerate(weeks)] + [("steady", day, 20) for day in weeks]
    rows += [("new", START, 5), (None, weeks[0], 5), ("steady", None, 5), ("steady", weeks[0], -3), ("old", weeks[0], 4)]
    orders = spark.createDataFrame(rows, "upc_gtin string, po_date date, ordered_qty long")
    forecast = weekly_forecast(orders, START)
    ours, plain = _squared_errors(forecast, orders)
    assert ours < plain / 2
    by_product = {r.upc_gtin: r for r in forecast.filter(F.col("week_start") == F.lit(START)).collect()}
    assert set(by_product) == {"growing", "steady", "old"}
    assert abs(by_product["steady"].forecast_qty - 20) < 1e-9 and by_product["steady"].actual_qty == 20
    assert by_product["old"].forecast_qty == 0 == by_product["old"].actual_qty
    assert weekly_forecast(orders.limit(0), START).isEmpty()
