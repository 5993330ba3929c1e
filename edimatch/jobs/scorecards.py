"""Scorecards and analytics over matched lines, the catalog and partner master data."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.functions import geo, parsing
from edimatch.functions.arithmetic import exact_total
from edimatch.functions.text import trim_unicode
from edimatch.jobs import documents
from edimatch.plans import demand, kpis, staging
from edimatch.plans.matching import MONEY_2
from edimatch.plans.model import Reconciliation
from edimatch.session import checkpoint_root
from edimatch.sources import tables

# Lead-time quantiles reported per receiving location, and the sketch accuracy
# (relative rank error 1/accuracy).
LEAD_TIME_QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; below the cut-off
# the exact distinct count is computed instead.
DISTINCT_RSD = 0.01
EXACT_DISTINCT_BELOW = 200
# First and last week (its Monday) of the backlog report; orders from before still count while open.
BACKLOG_WEEKS = ("2024-01-01", "2026-02-23")
# First of the eight known weeks on which the demand forecast is tested, a Monday; the next eight are forecast.
FORECAST_TEST_START = dt.date(2025, 11, 3)
# Bands of product value per power of ten, each 2.3% wide.
VALUE_BANDS = 100


def ship_to_otif_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OTIF lines and orders per receiving location and order month.

    Two partial aggregations (per order within a group, then per group) replace
    a distinct count, so a location with a large share of lines is combined
    map-side before each shuffle.
    """
    otif = Reconciliation.from_tables(spark, tables_dir).otif_lines
    month = F.trunc("po_date", "month").alias("order_month")
    per_order = otif.groupBy("ship_to_duns", month, "po_number").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("is_otif")).alias("_otif_lines"),
        F.bool_and("is_otif").alias("_order_otif"),
    )
    grouped = per_order.groupBy("ship_to_duns", "order_month").agg(
        F.sum("_lines").alias("lines"),
        F.sum("_otif_lines").alias("otif_lines"),
        F.count("po_number").alias("orders"),
        F.count_if(F.col("po_number").isNotNull() & F.col("_order_otif")).alias("otif_orders"),
    )
    return grouped.select("ship_to_duns", "order_month", F.col("lines").cast("long").alias("lines"),
                          F.col("otif_lines").cast("long").alias("otif_lines"), "orders", "otif_orders",
                          kpis.share(F.col("otif_orders"), F.col("orders")).alias("otif_rate"))


def _with_supplier(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach the catalog's supplier for each row's GTIN (NULL when not in the catalog).

    The catalog has one row per GTIN, so the join never fans out; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    products = catalog.select(F.col("gtin").alias("_gtin"), "supplier_duns")
    return df.join(products, df["upc_gtin"] == products["_gtin"], "left").drop("_gtin")


def supplier_scorecard_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly supplier scorecard of fulfilment and billing accuracy.

    Both sources are tagged and unioned, then aggregated once per (supplier,
    month), so NULL groups from either side merge without a join.
    """
    model = Reconciliation.from_tables(spark, tables_dir)
    catalog = tables.read_catalog(spark, tables_dir)
    month = F.trunc("po_date", "month").alias("order_month")
    zero_money = F.lit(None).cast(MONEY_2)
    lines = _with_supplier(model.otif_lines, catalog).select(
        "supplier_duns", month, F.lit(1).alias("_line"), F.col("is_otif").cast("int").alias("_otif"),
        "ordered_qty", "shipped_qty", F.lit(0).alias("_inv"), F.lit(0).alias("_mismatch"),
        zero_money.alias("_amt"))
    billing = _with_supplier(model.three_way, catalog).select(
        "supplier_duns", month, F.lit(0).alias("_line"), F.lit(0).alias("_otif"),
        F.lit(None).cast("long").alias("ordered_qty"), F.lit(None).cast("long").alias("shipped_qty"),
        F.lit(1).alias("_inv"), (~F.col("is_invoice_matched")).cast("int").alias("_mismatch"),
        F.col("price_discrepancy_amt").alias("_amt"))
    agg = lines.unionByName(billing).groupBy("supplier_duns", "order_month").agg(
        F.sum("_line").cast("long").alias("lines"),
        F.count_if(F.col("_otif") == 1).alias("otif_lines"),
        *[F.when(F.count(c) > 0, exact_total(c)).otherwise(F.lit(0)).alias(c) for c in ("ordered_qty", "shipped_qty")],
        F.sum("_inv").cast("long").alias("invoice_lines"),
        F.count_if(F.col("_mismatch") == 1).alias("mismatched_invoice_lines"),
        F.coalesce(F.sum("_amt"), F.lit(0)).cast(MONEY_2).alias("price_discrepancy_amt"),
    )
    return agg.select("supplier_duns", "order_month", "lines", "otif_lines", "ordered_qty",
                      "shipped_qty", kpis.pct_2(F.col("shipped_qty"), F.col("ordered_qty"))
                      .alias("fill_rate_pct"),
                      "invoice_lines", "mismatched_invoice_lines", "price_discrepancy_amt")


def current_coordinates(partners: DataFrame) -> DataFrame:
    """Per DUNS, the coordinates of its current version with both coordinates present.

    Ties go to the greatest valid_from, then the smallest partner_id
    (``bitwise_not`` orders ids descending without overflow).
    """
    current = partners.filter(F.col("valid_to").isNull() & F.col("latitude").isNotNull()
                              & F.col("longitude").isNotNull())
    pick = F.max_by(F.struct("latitude", "longitude"),
                    F.struct("valid_from", F.bitwise_not(F.col("partner_id"))))
    return current.groupBy("duns").agg(pick.alias("_at")) \
        .select("duns", F.col("_at.latitude").alias("lat"), F.col("_at.longitude").alias("lon"))


def supplier_to_dc_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplier-to-distribution-centre lanes with order volume and great-circle distance."""
    orders = Reconciliation.from_tables(spark, tables_dir).orders
    with_supplier = _with_supplier(orders.select("upc_gtin", "ship_to_duns"),
                                   tables.read_catalog(spark, tables_dir))
    lanes = with_supplier.filter(F.col("supplier_duns").isNotNull() & F.col("ship_to_duns").isNotNull()) \
        .groupBy("supplier_duns", "ship_to_duns").agg(F.count(F.lit(1)).alias("order_lines"))
    coords = current_coordinates(tables.read_partners(spark, tables_dir))
    s = coords.select(F.col("duns").alias("_s"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    d = coords.select(F.col("duns").alias("_d"), F.col("lat").alias("d_lat"), F.col("lon").alias("d_lon"))
    joined = lanes.join(s, lanes["supplier_duns"] == s["_s"], "left") \
        .join(d, lanes["ship_to_duns"] == d["_d"], "left")
    distance = geo.haversine_distance(F.col("s_lat"), F.col("s_lon"), F.col("d_lat"), F.col("d_lon"),
                                      unit="km")
    return joined.select("supplier_duns", "ship_to_duns", "order_lines", distance.alias("distance_km"))


def lead_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate order-to-delivery lead-time percentiles per receiving location.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is a
    partial aggregation; the rank error is at most 1/10,000 of the group size.
    """
    otif = Reconciliation.from_tables(spark, tables_dir).otif_lines
    lead = F.datediff("actual_delivery_date", "po_date").alias("lead_days")
    rows = otif.filter(F.col("po_date").isNotNull() & F.col("actual_delivery_date").isNotNull()) \
        .select("ship_to_duns", lead)
    q = F.percentile_approx("lead_days", list(LEAD_TIME_QUANTILES), QUANTILE_ACCURACY)
    agg = rows.groupBy("ship_to_duns").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return agg.select("ship_to_duns", "lines",
                      *[F.col("_q")[i].cast("long").alias(name)
                        for i, name in enumerate(("p50_days", "p90_days", "p99_days"))])


def approx_distinct_gtins_by_ship_to(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate count of distinct GTINs ordered per receiving location.

    A HyperLogLog++ sketch (1% relative error) per location; locations whose
    estimate is small get an exact distinct count instead, computed only over
    their own rows.
    """
    orders = tables.read_orders(spark, tables_dir).select("ship_to_duns", "upc_gtin")
    est = orders.groupBy("ship_to_duns").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("upc_gtin", DISTINCT_RSD).alias("_approx"))
    small = est.filter(F.col("_approx") < EXACT_DISTINCT_BELOW).select(F.col("ship_to_duns").alias("_k"))
    exact = orders.join(small, orders["ship_to_duns"].eqNullSafe(small["_k"]), "left_semi") \
        .groupBy("ship_to_duns").agg(F.count_distinct("upc_gtin").alias("_exact")) \
        .select(F.col("ship_to_duns").alias("_e"), "_exact")
    joined = est.join(exact, est["ship_to_duns"].eqNullSafe(exact["_e"]), "left")
    return joined.select("ship_to_duns", "lines",
                         F.coalesce(F.col("_exact"), F.col("_approx")).cast("long")
                         .alias("approx_distinct_gtins"))


def order_lines_with_partner_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join: each staged order line with the ship-to partner version valid on its order date.

    The version depends only on (ship_to_duns, po_date), so the range join runs
    over the distinct pairs (few, however many lines) and the choice is joined
    back to every line on that pair: no per-line candidate fan-out and no row ids.
    """
    orders = Reconciliation.from_tables(spark, tables_dir).orders
    partners = tables.read_partners(spark, tables_dir)
    pairs = orders.select("ship_to_duns", "po_date").filter(
        F.col("ship_to_duns").isNotNull() & F.col("po_date").isNotNull()).distinct()
    versions = partners.select(F.col("duns").alias("_duns"), "valid_from", "valid_to", "partner_id",
                               "partner_name")
    in_range = (pairs["ship_to_duns"] == versions["_duns"]) \
        & (versions["valid_from"] <= pairs["po_date"]) \
        & (versions["valid_to"].isNull() | (pairs["po_date"] < versions["valid_to"]))
    pick = F.max_by(F.struct("partner_id", "partner_name"),
                    F.struct("valid_from", F.bitwise_not(F.col("partner_id"))))
    chosen = pairs.join(versions, in_range, "inner").groupBy("ship_to_duns", "po_date") \
        .agg(pick.alias("_v")) \
        .select(F.col("ship_to_duns").alias("_sd"), F.col("po_date").alias("_pd"),
                F.col("_v.partner_id").alias("partner_id"),
                trim_unicode(F.col("_v.partner_name")).alias("partner_name"))
    joined = orders.join(chosen, (orders["ship_to_duns"] == chosen["_sd"])
                         & (orders["po_date"] == chosen["_pd"]), "left")
    differs = F.lower(trim_unicode(F.col("ship_to_name"))) != F.lower(F.col("partner_name"))
    return joined.select("po_number", "line_number", "ship_to_duns", "po_date", "partner_id",
                         "partner_name", differs.alias("name_differs"))


def late_delivery_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open order lines scored by their learned probability of being delivered late.

    They are judged as of the day on which the newest ship notice was loaded.
    """
    from edimatch.plans import risk

    checkpoint_root(spark)
    model = Reconciliation.from_tables(spark, tables_dir)
    catalog = tables.read_catalog(spark, tables_dir)
    # Fitting passes over the training set many times; a reliable checkpoint
    # computes it once and cuts the lineage back to the raw text.
    train = risk.training_lines(model.shipment_match, catalog).checkpoint()
    fitted = risk.fit(train)
    as_of = model.raw_ship_notices.agg(F.to_date(F.max("_loaded_at"))).first()[0]
    scored = risk.score(fitted, risk.open_lines(model.shipment_match, catalog, as_of))
    return scored.select("po_number", "line_number", "upc_gtin", "supplier_duns", "ship_to_duns", "po_date",
                         "delivery_date_requested", "ordered_qty", "late_risk", "risk_band")


def open_order_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered quantity still unshipped per receiving location and week, and how old it is.

    An order line adds to the backlog in the week it was ordered, and each shipment takes
    from it. Only these changes are summed per location and week, never a row per line and
    week; the running total of a location's changes is its backlog.
    """
    line = ["po_number", "line_number", "upc_gtin"]
    day = lambda c: F.unix_date(c).cast("decimal(38,0)")
    week = lambda c: F.greatest(F.trunc(c, "week"), F.lit(BACKLOG_WEEKS[0]).cast("date"))
    orders = staging.stage_orders(documents.latest_po_lines(spark, tables_dir)).filter("po_date IS NOT NULL AND ordered_qty > 0") \
        .select(*line, "ship_to_duns", "po_date", F.col("ordered_qty").cast("decimal(38,0)").alias("ordered_qty"), week("po_date").alias("week_start"))
    shipped = staging.stage_ship_notices(documents.latest_asn_lines(spark, tables_dir)) \
        .dropna(subset=[*line, "shipped_qty", "actual_ship_date"]) \
        .groupBy(*line, week("actual_ship_date").alias("ship_week")).agg(F.sum(F.col("shipped_qty").cast("decimal(19,0)")).alias("_qty"))
    so_far = F.sum("_qty").over(Window.partitionBy(*line).orderBy("ship_week"))
    shipped = shipped.withColumn("_after", so_far).withColumn("_before", so_far - F.col("_qty"))
    left_after, left_before = (F.greatest(F.col("ordered_qty") - F.col(c), F.lit(0)) for c in ("_after", "_before"))
    ordered = orders.select("ship_to_duns", "week_start", "po_date", F.lit(1).alias("lines"), F.col("ordered_qty").alias("qty"))
    taken = orders.join(shipped, line).select(
        "ship_to_duns", F.greatest("week_start", "ship_week").alias("week_start"), "po_date",
        ((left_after > 0).cast("int") - (left_before > 0).cast("int")).alias("lines"), (left_after - left_before).alias("qty"))
    changes = ordered.unionByName(taken).groupBy("ship_to_duns", "week_start").agg(
        F.sum("lines").alias("lines"), F.sum("qty").alias("qty"), F.sum(F.col("qty") * day("po_date")).alias("qty_days"))
    weeks = Window.partitionBy("ship_to_duns").orderBy("week_start")  # at most one row per week and location
    end = F.date_add(F.lit(BACKLOG_WEEKS[1]).cast("date"), 7)
    totals = changes.select("ship_to_duns", "week_start", F.least(F.lead("week_start").over(weeks), end).alias("until"),
                            *[F.sum(c).over(weeks).alias(c) for c in ("lines", "qty", "qty_days")])
    each_week = F.sequence("week_start", F.date_sub("until", 7), F.expr("INTERVAL 7 DAYS"))
    backlog = totals.filter((F.col("lines") > 0) & (F.col("week_start") < F.col("until"))) \
        .select("ship_to_duns", F.explode(each_week).alias("week_start"), "lines", "qty", "qty_days")
    age = day(F.date_add("week_start", 6)) * F.col("qty") - F.col("qty_days")
    return backlog.select("ship_to_duns", "week_start", F.col("lines").alias("open_lines"), F.col("qty").try_cast("long").alias("open_qty"),
                          (age.cast("double") / F.col("qty").cast("double")).alias("mean_age_days"))


def product_abc_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products ranked by ordered value: class A brings the first 80% of it, B the next 15%, C the rest.

    Products are ranked within narrow bands of value, and what lies above a band is added from
    the bands' totals. There are at most a few thousand bands, so no task orders all products.
    """
    orders = staging.stage_orders(documents.latest_lines(
        tables.read_orders(spark, tables_dir), schemas.ORDERS, documents.VERSION_KEYS[schemas.ORDERS]))
    products = orders.filter("upc_gtin IS NOT NULL").groupBy("upc_gtin").agg(
        F.sum(staging.exact_line_amount(F.col("ordered_qty"), F.col("unit_price"))).cast("decimal(38,9)").alias("ordered_value")) \
        .filter("ordered_value > 0").withColumn("band", F.floor(F.log10(F.col("ordered_value").cast("double")) * VALUE_BANDS))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    bands = products.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.sum("ordered_value").alias("value")).select(
        "band", F.sum("n").over(above).alias("n_above"), F.sum("value").over(above).alias("value_above"),
        F.sum("value").over(Window.partitionBy()).alias("total")).fillna(0, ["n_above", "value_above"])
    within = Window.partitionBy("band").orderBy(F.desc("ordered_value"), "upc_gtin")
    ranked = products.withColumn("n", F.row_number().over(within)) \
        .withColumn("value", F.sum("ordered_value").over(within.rowsBetween(Window.unboundedPreceding, 0))).join(bands, "band")
    through = (F.col("value_above") + F.col("value")).cast("decimal(38,9)")
    higher = (through - F.col("ordered_value")).cast("decimal(38,9)")
    return ranked.select(
        "upc_gtin", "ordered_value", (F.col("n_above") + F.col("n")).alias("value_rank"),
        (through.cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(_share_below(higher, F.col("total"), 80), "A").when(_share_below(higher, F.col("total"), 95), "B")
        .otherwise("C").alias("abc_class"))


def demand_forecast_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each product expected in each of the next eight weeks, and the same forecast for the eight before."""
    lines = documents.latest_lines(tables.read_orders(spark, tables_dir), schemas.ORDERS, documents.VERSION_KEYS[schemas.ORDERS])
    return demand.weekly_forecast(staging.stage_orders(lines), FORECAST_TEST_START)


def _share_below(part: Column, total: Column, percent: int) -> Column:
    """Whether part / total is below a percentage: exact, but for amounts of 10^26 and more."""
    exact = lambda amount: amount.try_cast("decimal(35,9)")
    twentieths = lambda n: F.lit(n).cast("decimal(2,0)")
    return F.coalesce(exact(part) * twentieths(20) < exact(total) * twentieths(percent // 5),
                      part.cast("double") / total.cast("double") < percent / 100)


def kpi_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The perfect-order rate of each order month as first reported and as known now.

    A month is reported when the month after it has ended. Only orders with lines loaded later
    than that are matched a second time, from what was there by then; the others haven't changed.
    Everything here has a row per order or more, so it is joined by shuffle, never held whole by Spark's driver.
    """
    raw = tables.read_raw_documents(spark, tables_dir)
    loads = reduce(DataFrame.unionByName, [df.select(
        "po_number", (parsing.parse_date("po_date") if t == schemas.ORDERS else F.lit(None).cast("date")).alias("po_date"), "_loaded_at")
        for t, df in raw.items()])
    closes = F.timestamp_seconds(F.unix_date(F.add_months("order_month", 2)).cast("long") * 86400)
    orders = loads.filter("po_number IS NOT NULL").groupBy("po_number").agg(
        F.trunc(F.min("po_date"), "month").alias("order_month"), F.max("_loaded_at").alias("last_loaded_at")) \
        .filter("order_month IS NOT NULL").withColumn("closes_at", closes).withColumn("restated", F.col("last_loaded_at") >= F.col("closes_at"))
    late = orders.filter("restated").select("po_number", "closes_at")
    by_then = {t: df.join(late.hint("merge"), "po_number").filter("_loaded_at < closes_at").select(df.columns) for t, df in raw.items()}
    current, reported = (
        Reconciliation(lines[schemas.ORDERS], lines[schemas.SHIP_NOTICES], lines[schemas.INVOICES]).perfect_orders
        .select("po_number", F.coalesce(F.col("is_perfect_order").cast("string"), F.lit("unknown")).alias(name))
        for lines, name in ((raw, "current"), (by_then, "by_then")))
    both = orders.join(current.hint("merge"), "po_number", "left").join(reported.hint("merge"), "po_number", "left") \
        .withColumn("reported", F.when(F.col("restated"), F.col("by_then")).otherwise(F.col("current")))
    months = both.groupBy("order_month").agg(
        *[f for name in ("reported", "current") for f in (
            F.count(name).alias(f"{name}_orders"), F.count_if(F.col(name) == "true").alias(f"{name}_perfect"))],
        F.count_if(~F.col("reported").eqNullSafe(F.col("current"))).alias("changed_orders"))
    rate = lambda name: kpis.share(F.col(f"{name}_perfect"), F.col(f"{name}_orders")).alias(f"{name}_rate")
    return months.select("order_month", "reported_orders", "reported_perfect", rate("reported"),
                         "current_orders", "current_perfect", rate("current"), "changed_orders")


def supplier_price_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice unit prices against catalog list prices, per supplier and invoice month.

    Over-billing that stays under the per-line tolerance of the order match still
    shows up here as a price ratio above 1 or a growing amount billed above list.
    Lines are staged invoice lines whose GTIN is in the catalog; a line is
    compared when both prices are present.
    """
    invoices = Reconciliation.from_tables(spark, tables_dir).invoices
    catalog = tables.read_catalog(spark, tables_dir).select(
        F.col("gtin").alias("_gtin"), "supplier_duns", "list_price")
    lines = invoices.join(catalog, invoices["upc_gtin"] == catalog["_gtin"], "inner")
    price, listed = F.col("invoiced_unit_price"), F.col("list_price")
    compared = price.isNotNull() & listed.isNotNull()
    above = compared & (price > listed)
    over_amount = F.when(above, (price - listed) * F.col("invoiced_qty").cast("decimal(19,0)"))
    agg = lines.groupBy("supplier_duns", F.trunc("invoice_date", "month").alias("invoice_month")).agg(
        F.count(F.lit(1)).alias("invoice_lines"),
        F.count_if(compared).alias("priced_lines"),
        F.count_if(above).alias("lines_above_list"),
        F.avg(F.when(compared & (listed > 0), price.cast("double") / listed.cast("double")))
        .alias("avg_price_ratio"),
        F.coalesce(F.round(F.sum(over_amount), 2), F.lit(0)).cast(MONEY_2).alias("over_list_amount"),
    )
    return agg.select("supplier_duns", "invoice_month", "invoice_lines", "priced_lines", "lines_above_list",
                      "avg_price_ratio", "over_list_amount")


def order_cycle_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchase order: when it was placed, first shipped, first delivered and first invoiced.

    Each document type is first reduced to one row per order number (partial
    aggregations), and the three results are joined on that number, reusing the
    aggregations' partitioning. Orders come from staged order lines with a
    number; ship notices and invoices count by the order number they carry.
    Day counts are from the order date and NULL when either date is missing.
    """
    model = Reconciliation.from_tables(spark, tables_dir)
    orders = model.orders.filter(F.col("po_number").isNotNull()).groupBy("po_number").agg(
        F.min("po_date").alias("po_date"))
    shipped = model.ship_notices.filter(F.col("po_number").isNotNull()).groupBy("po_number").agg(
        F.min("actual_ship_date").alias("first_ship_date"),
        F.min("actual_delivery_date").alias("first_delivery_date"))
    invoiced = model.invoices.filter(F.col("po_number").isNotNull()).groupBy("po_number").agg(
        F.min("invoice_date").alias("first_invoice_date"))
    joined = orders.join(shipped, "po_number", "left").join(invoiced, "po_number", "left")
    return joined.select("po_number", "po_date", "first_ship_date", "first_delivery_date", "first_invoice_date",
                         _days_after_order("first_ship_date").alias("days_to_ship"),
                         _days_after_order("first_delivery_date").alias("days_to_deliver"),
                         _days_after_order("first_invoice_date").alias("days_to_invoice"))


def _days_after_order(col: str):
    return F.datediff(F.col(col), F.col("po_date")).cast("long")
