"""Jobs on shipments: how carriers deliver them, and which invoices pay for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edimatch import schemas
from edimatch.functions.text import trim_unicode
from edimatch.jobs import documents
from edimatch.operators.joins import plain_left_join
from edimatch.plans import kpis, matching, staging
from edimatch.plans.matching import LINE_KEY
from edimatch.sources import tables

CARRIERS = "shipment_carriers"


def _current(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """The latest version of each document line, staged."""
    raw = tables.read_table(spark, tables_dir, table)
    return staging.STAGERS[table](documents.latest_lines(raw, table, documents.VERSION_KEYS[table]))


def carrier_of_shipment(carriers: DataFrame) -> DataFrame:
    """The carrier last named for each bill of lading; codes are trimmed and upper-cased, blank ones ignored."""
    named = carriers.select("bol_shipment_number", F.upper(trim_unicode("carrier_code")).alias("carrier_code"),
                            "_loaded_at", "_file_id").filter("carrier_code <> ''")
    return named.groupBy("bol_shipment_number").agg(
        F.max_by("carrier_code", F.struct("_loaded_at", "_file_id", "carrier_code")).alias("carrier_code"))


def carrier_scores(shipment_match: DataFrame, carriers: DataFrame) -> DataFrame:
    """One row per carrier and month of shipping: how many lines came on time, and whose fault the late ones were.

    A late line is the carrier's own delay when the goods left the supplier on time. Shipments
    are summed one by one first, so none has to be counted as distinct in a large group.
    """
    shipped = shipment_match.filter("bol_shipment_number IS NOT NULL")
    lines = plain_left_join(shipped, carrier_of_shipment(carriers), ["bol_shipment_number"])
    late = ~F.col("is_delivered_on_time")
    transit = F.datediff("actual_delivery_date", "actual_ship_date")
    per_shipment = lines.groupBy("carrier_code", F.trunc("actual_ship_date", "month").alias("ship_month"), "bol_shipment_number").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("is_delivered_on_time").alias("on_time_lines"), F.count_if(late).alias("late_lines"),
        F.count_if(late & F.col("is_shipped_on_time")).alias("carrier_late_lines"),
        F.sum(transit).alias("_days"), F.count(transit).alias("_dated"))
    total = lambda name: F.sum(name).alias(name)
    scores = per_shipment.groupBy("carrier_code", "ship_month").agg(
        F.count(F.lit(1)).alias("shipments"), *map(total, ("lines", "on_time_lines", "late_lines", "carrier_late_lines", "_days", "_dated")))
    return scores.select(
        "carrier_code", "ship_month", "shipments", "lines", "on_time_lines", "late_lines", "carrier_late_lines",
        kpis.share(F.col("on_time_lines"), F.col("on_time_lines") + F.col("late_lines")).alias("on_time_rate"),
        kpis.share(F.col("_days"), F.col("_dated")).alias("mean_transit_days"))


def carrier_scorecard_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly carrier scorecard over the current order and ship-notice lines."""
    matched = matching.match_shipments(_current(spark, tables_dir, schemas.ORDERS), _current(spark, tables_dir, schemas.SHIP_NOTICES))
    return carrier_scores(matched, tables.read_table(spark, tables_dir, CARRIERS))


def _queue(lines: DataFrame, side: str, number: str, qty: str, date: str) -> DataFrame:
    """Per order line the documents of one side in their order, each with the units up to its last one."""
    documents_of_line = lines.filter("is_valid_qty").dropna(subset=LINE_KEY).groupBy(*LINE_KEY, F.col(number).alias("number")).agg(
        F.sum(F.col(qty).cast("decimal(19,0)")).alias("qty"), F.min(date).alias("date"))
    oldest_first = Window.partitionBy(*LINE_KEY).orderBy(F.col("date").asc_nulls_last(), "number").rowsBetween(Window.unboundedPreceding, 0)
    return documents_of_line.select(*LINE_KEY, F.sum("qty").over(oldest_first).cast("decimal(38,0)").alias("until"),
                                    F.struct("number", "date").alias(side))


def allocated(ship_notices: DataFrame, invoices: DataFrame) -> DataFrame:
    """Pair billed with shipped units of each order line, oldest first; what has no partner is left with a NULL number.

    Both sides are laid along one line of units. Each document ends somewhere on it, and between two
    neighbouring ends all units belong to one shipment and one invoice: the next to end on either
    side. One pass over the ends finds them, so shipments and invoices are never joined pair by pair.
    """
    shipped = _queue(ship_notices, "shipment", "bol_shipment_number", "shipped_qty", "actual_ship_date")
    billed = _queue(invoices, "invoice", "invoice_number", "invoiced_qty", "invoice_date")
    ends = shipped.unionByName(billed, allowMissingColumns=True).groupBy(*LINE_KEY, "until").agg(
        F.max("shipment").alias("shipment"), F.max("invoice").alias("invoice"))
    from_last = Window.partitionBy(*LINE_KEY).orderBy(F.desc("until"))
    next_end = lambda side: F.last(side, ignorenulls=True).over(from_last.rowsBetween(Window.unboundedPreceding, 0)).alias(side)
    parts = ends.select(*LINE_KEY, next_end("shipment"), next_end("invoice"),
                        (F.col("until") - F.coalesce(F.lead("until").over(from_last), F.lit(0))).alias("qty"))
    return parts.select(
        *LINE_KEY, F.col("shipment.number").alias("bol_shipment_number"), F.col("invoice.number").alias("invoice_number"),
        F.col("shipment.date").alias("actual_ship_date"), F.col("invoice.date").alias("invoice_date"),
        F.col("qty").try_cast("long").alias("qty"), F.datediff("invoice.date", "shipment.date").cast("long").alias("days_to_bill"))


def allocate_invoices_to_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which shipment each current invoice pays for, and which units are unbilled or were never shipped."""
    return allocated(_current(spark, tables_dir, schemas.SHIP_NOTICES), _current(spark, tables_dir, schemas.INVOICES))
