"""Per-order roll-ups, the perfect-order mart and headline rates.

Roll-ups aggregate matched rows as they occur (fan-out included). Logical ANDs
ignore NULLs and are NULL only when every input is NULL. Rates count NULL flags
in the denominator only. Aggregations are partial-then-final, so a hot order
number or the NULL group is combined map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edimatch.functions.arithmetic import exact_total
from edimatch.operators.joins import SALT, matchable, plain_left_join
from edimatch.plans.matching import LINE_KEY, MONEY_2


def pct_2(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator x 100 rounded to 2 decimals; NULL on a 0 or NULL denominator."""
    return F.round(F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
                   * F.lit(100.0), 2)


# What the audits look for, as conditions on matched lines, invoice lines and the invoice mart.
OVERSHIPPED = "fill_rate_pct > 1"
NEGATIVE_AMOUNT = "invoiced_line_amount < 0"
UNDERBILLED = "has_price_discrepancy AND price_variance <= 0"


def share(count: Column, total: Column) -> Column:
    return F.when(total != 0, count.cast("double") / total.cast("double"))


def order_fulfilment(otif: DataFrame) -> DataFrame:
    """One fulfilment summary per purchase order (NULL order number is its own group)."""
    return otif.groupBy("po_number").agg(
        F.count(F.lit(1)).alias("total_lines"),
        exact_total("ordered_qty").alias("total_ordered_qty"),
        exact_total("shipped_qty").alias("total_shipped_qty"),
        F.bool_and("is_otif").alias("is_po_otif"),
        F.bool_and("is_shipped_on_time").alias("is_po_shipped_on_time"),
        F.bool_and("is_delivered_on_time").alias("is_po_delivered_on_time"),
        F.min("actual_ship_date").alias("first_ship_date"),
        F.max("actual_delivery_date").alias("last_delivery_date"),
    ).select(
        "po_number", "total_lines", "total_ordered_qty", "total_shipped_qty",
        pct_2(F.col("total_shipped_qty"), F.col("total_ordered_qty")).alias("po_fill_rate_pct"),
        "is_po_otif", "is_po_shipped_on_time", "is_po_delivered_on_time",
        "first_ship_date", "last_delivery_date",
    )


def order_line_ledger(orders: DataFrame, ship_notices: DataFrame, invoices: DataFrame) -> DataFrame:
    """Each order line with all that was shipped, delivered and billed for it, and what is still open.

    Notices and invoices are summed per line before they are joined, so split shipments
    and part invoices add up and no line is repeated. A total that doesn't fit a long is NULL.
    Each table is shuffled by line once, for its sums and the join.
    """
    exact = lambda quantity: F.sum(quantity.cast("decimal(19,0)"))
    shipped = matchable(ship_notices, LINE_KEY).groupBy(*LINE_KEY, SALT).agg(
        exact(F.col("shipped_qty")).alias("shipped"),
        exact(F.when(F.col("actual_delivery_date").isNotNull(), F.col("shipped_qty"))).alias("delivered"))
    invoiced = matchable(invoices, LINE_KEY).groupBy(*LINE_KEY, SALT).agg(
        exact(F.col("invoiced_qty")).alias("invoiced"), F.sum("invoiced_line_amount").alias("amount"))
    lines = plain_left_join(orders, [shipped, invoiced], LINE_KEY) \
        .fillna(0, ["shipped", "delivered", "invoiced", "amount"])
    whole = lambda total, name: total.try_cast("long").alias(name)
    return lines.select(
        *LINE_KEY, "ship_to_duns", "po_date", "ordered_qty", whole(F.col("shipped"), "shipped_qty"),
        whole(F.col("delivered"), "delivered_qty"), whole(F.col("invoiced"), "invoiced_qty"),
        F.col("amount").cast("decimal(38,9)").alias("invoiced_amount"),
        whole(F.col("ordered_qty") - F.col("shipped"), "unshipped_qty"),
        whole(F.col("shipped") - F.col("invoiced"), "unbilled_qty"))


def order_billing(three_way: DataFrame) -> DataFrame:
    """One billing summary per order-side ``po_number``; unmatched invoices form the NULL group."""
    return three_way.groupBy("po_number").agg(
        F.round(F.sum("invoiced_line_amount"), 2).cast(MONEY_2).alias("total_invoiced_amt"),
        F.round(F.sum("price_discrepancy_amt"), 2).cast(MONEY_2).alias("total_price_discrepancy_amt"),
        F.bool_and("is_invoice_matched").alias("is_po_invoice_matched"),
        F.count_if(F.col("has_price_discrepancy")).alias("lines_with_price_discrepancy"),
        F.count_if(F.col("has_qty_discrepancy")).alias("lines_with_qty_discrepancy"),
    )


def perfect_orders(fulfilment: DataFrame, billing: DataFrame) -> DataFrame:
    """The perfect-order mart: fulfilment left-joined to billing on a non-NULL order number.

    Both inputs come out of an aggregation hash-partitioned on ``po_number``, so
    the join reuses that partitioning and adds no shuffle. A broadcast would only
    send every order through Spark's driver.
    """
    joined = fulfilment.join(billing.hint("merge"), "po_number", "left")
    return joined.select(
        "po_number", "total_lines", "total_ordered_qty", "total_shipped_qty", "po_fill_rate_pct",
        "is_po_otif", "is_po_shipped_on_time", "is_po_delivered_on_time", "first_ship_date",
        "last_delivery_date", "total_invoiced_amt", "total_price_discrepancy_amt",
        "is_po_invoice_matched", "lines_with_price_discrepancy", "lines_with_qty_discrepancy",
        (F.col("is_po_otif") & F.col("is_po_invoice_matched")).alias("is_perfect_order"),
    )


def perfect_order_rate(perfect: DataFrame) -> DataFrame:
    return perfect.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("is_perfect_order")).alias("perfect_orders"),
    ).select("total_orders", "perfect_orders",
             share(F.col("perfect_orders"), F.col("total_orders")).alias("perfect_order_rate"))


def otif_rate_by_order(fulfilment: DataFrame) -> DataFrame:
    return fulfilment.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("is_po_otif")).alias("otif_orders"),
    ).select("total_orders", "otif_orders",
             share(F.col("otif_orders"), F.col("total_orders")).alias("otif_rate"))


def otif_rate_by_line(otif: DataFrame) -> DataFrame:
    return otif.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("is_otif")).alias("otif_lines"),
    ).select("total_lines", "otif_lines",
             share(F.col("otif_lines"), F.col("total_lines")).alias("otif_line_rate"))


def otif_rate(otif: DataFrame, grain: str = "order", by: Sequence[str] = ()) -> DataFrame:
    """Share of orders (or lines) that are OTIF, optionally per slice ``by`` of the line mart.

    By order, an order is OTIF when the AND of its lines' flags (NULLs ignored) is
    true within the slice; the NULL order number counts as one order.
    """
    if grain == "line":
        counts = otif.groupBy(*by).agg(F.count(F.lit(1)).alias("total"),
                                       F.count_if(F.col("is_otif")).alias("otif"))
    elif grain == "order":
        per_order = otif.groupBy(*by, "po_number").agg(F.bool_and("is_otif").alias("_ok"))
        counts = per_order.groupBy(*by).agg(F.count(F.lit(1)).alias("total"),
                                            F.count_if(F.col("_ok")).alias("otif"))
    else:
        raise ValueError("grain must be 'order' or 'line'")
    return counts.select(*by, "total", "otif", share(F.col("otif"), F.col("total")).alias("otif_rate"))


def invoice_discrepancy_rate(three_way: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count and share of invoice lines with a price, quantity or any discrepancy, per slice ``by``."""
    price = F.col("has_price_discrepancy")
    qty = F.col("has_qty_discrepancy")
    totals = three_way.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(price).alias("price_discrepancy_lines"),
        F.count_if(qty).alias("qty_discrepancy_lines"),
        F.count_if(price | qty).alias("any_discrepancy_lines"),
    )
    total = F.col("total_lines")
    return totals.select(
        *by, "total_lines", "price_discrepancy_lines", "qty_discrepancy_lines", "any_discrepancy_lines",
        share(F.col("price_discrepancy_lines"), total).alias("price_discrepancy_share"),
        share(F.col("qty_discrepancy_lines"), total).alias("qty_discrepancy_share"),
        share(F.col("any_discrepancy_lines"), total).alias("any_discrepancy_share"),
    )


def audit_overshipments(shipment_match: DataFrame) -> DataFrame:
    """Matched order lines shipped beyond the ordered quantity (fraction above 1.0)."""
    return shipment_match.filter(OVERSHIPPED) \
        .select("po_number", "line_number", "fill_rate_pct")


def audit_negative_amounts(invoices: DataFrame) -> DataFrame:
    """Staged invoice lines with a negative line amount."""
    return invoices.filter(NEGATIVE_AMOUNT) \
        .select("invoice_number", "po_number", "invoiced_line_amount")


def audit_underbilling(three_way: DataFrame) -> DataFrame:
    """Flagged price gaps where the supplier billed at or below the order price."""
    return three_way.filter(UNDERBILLED) \
        .select("invoice_number", "po_number", "price_variance", "has_price_discrepancy")
