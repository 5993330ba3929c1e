"""Document matching: orders against ship notices and invoices, line by line.

Lines are matched on ``(po_number, line_number, upc_gtin)`` with plain equality:
NULL matches nothing and text must match exactly. Split shipments are not
summed and nothing is deduplicated, so repeated and revised lines fan out — the
measures are defined over the matched rows as they come. All comparisons use
SQL three-valued logic; flags stay NULL when an input is NULL. A quantity
variance beyond the range of whole numbers is NULL, its flag still right.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from edimatch.operators.joins import SALT, next_left_join, plain_left_join, spread_left_join

LINE_KEY = ["po_number", "line_number", "upc_gtin"]
PRICE_TOLERANCE = Decimal("0.01")
MONEY_2 = DecimalType(38, 2)
# The order number that an invoice line states, whether or not there is such an order line.
STATED_PO = "_stated_po_number"


def fill_fraction(shipped: Column, ordered: Column) -> Column:
    """shipped / ordered as a double; NULL when ordered is 0 or either is NULL."""
    return F.when(ordered != 0, shipped.cast("double") / ordered.cast("double"))


def match_shipments(orders: DataFrame, ship_notices: DataFrame) -> DataFrame:
    """Every staged order line with each ship-notice line for it.

    ``fill_rate_pct`` is a fraction here; ``is_otif`` requires a fill of exactly
    1.0 and on-time shipping and delivery, so over-shipment is not OTIF.
    """
    left = orders.select(
        *LINE_KEY, "product_desc", "ordered_qty",
        F.col("unit_price").alias("po_unit_price"),
        "ship_date_requested", "delivery_date_requested", "ship_to_duns", "ship_to_name", "po_date",
    )
    right = ship_notices.select(
        *LINE_KEY, "bol_shipment_number", "shipped_qty", "actual_ship_date",
        "actual_delivery_date", "pallet_case_qty",
    )
    joined = spread_left_join(left, right, LINE_KEY)
    fill = fill_fraction(F.col("shipped_qty"), F.col("ordered_qty"))
    on_time_ship = F.col("actual_ship_date") <= F.col("ship_date_requested")
    on_time_delivery = F.col("actual_delivery_date") <= F.col("delivery_date_requested")
    return joined.select(
        *LINE_KEY, "product_desc", "ordered_qty", "po_unit_price", "ship_date_requested",
        "delivery_date_requested", "ship_to_duns", "ship_to_name", "po_date",
        "bol_shipment_number", "shipped_qty", "actual_ship_date", "actual_delivery_date",
        "pallet_case_qty",
        fill.alias("fill_rate_pct"),
        on_time_ship.alias("is_shipped_on_time"),
        on_time_delivery.alias("is_delivered_on_time"),
        ((fill == F.lit(1.0)) & on_time_ship & on_time_delivery).alias("is_otif"),
    )


def price_gap_flag(variance: Column) -> Column:
    """A price gap counts only when strictly larger than the tolerance."""
    return F.abs(variance) > F.lit(PRICE_TOLERANCE)


def match_invoices(invoices: DataFrame, orders: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Two-way match: every staged invoice line with each order line for it.

    ``po_number`` and ``po_date`` come from the order side, so an invoice line
    without a matching order line has a NULL order number and NULL flags. With ``keep_keys`` the
    rows also keep what they were shuffled by, and :func:`three_way_match` doesn't shuffle them again;
    that is for lines without crowded keys.
    """
    left = invoices.select(
        "invoice_number", "invoice_date", *LINE_KEY, "product_desc", "vendor_name",
        "invoiced_qty", "invoiced_unit_price", "invoiced_line_amount",
    )
    right = orders.select(
        *LINE_KEY, "po_date", "ordered_qty", F.col("unit_price").alias("po_unit_price"),
        F.lit(True).alias("_order_matched"),
    )
    joined = plain_left_join(left, right, LINE_KEY, keep_salt=True) if keep_keys else spread_left_join(left, right, LINE_KEY)
    price_variance = F.col("invoiced_unit_price") - F.col("po_unit_price")
    qty_variance = F.try_subtract("invoiced_qty", "ordered_qty")
    price_flag = price_gap_flag(price_variance)
    qty_flag = F.col("invoiced_qty") != F.col("ordered_qty")
    return joined.select(
        "invoice_number", "invoice_date", "line_number", "upc_gtin", "product_desc", "vendor_name",
        F.when(F.col("_order_matched"), F.col("po_number")).alias("po_number"),
        "po_date", "ordered_qty", "invoiced_qty", "po_unit_price", "invoiced_unit_price",
        "invoiced_line_amount",
        price_variance.alias("price_variance"),
        qty_variance.alias("qty_variance"),
        price_flag.alias("has_price_discrepancy"),
        qty_flag.alias("has_qty_discrepancy"),
        (~price_flag & ~qty_flag).alias("is_invoice_matched"),
        *([F.col("po_number").alias(STATED_PO), SALT] if keep_keys else []),
    )


def keeps_keys(invoice_match: DataFrame) -> bool:
    """Whether matched invoice lines still have what they were shuffled by."""
    return SALT in invoice_match.columns


def otif_lines(shipment_match: DataFrame) -> DataFrame:
    """Line-level OTIF scorecard: fill as a percentage, lateness in days."""
    pct = F.round(F.col("fill_rate_pct") * F.lit(100.0), 2)
    return shipment_match.select(
        "po_number", "line_number", "upc_gtin", "product_desc", "ship_to_duns", "ship_to_name",
        "po_date", "ship_date_requested", "actual_ship_date", "delivery_date_requested",
        "actual_delivery_date", "ordered_qty", "shipped_qty",
        pct.alias("fill_rate_pct"),
        "is_shipped_on_time", "is_delivered_on_time", "is_otif",
        F.datediff("actual_ship_date", "ship_date_requested").cast("long").alias("ship_date_variance_days"),
        F.datediff("actual_delivery_date", "delivery_date_requested").cast("long")
        .alias("delivery_date_variance_days"),
    )


def money_impact(variance: Column, qty: Column) -> Column:
    """round(variance x qty, 2), half away from zero, signed.

    ``decimal(19,9) x decimal(18,0)`` fits ``decimal(38,9)`` exactly; only
    quantities of 10^18 or more fall back to Spark's widened product.
    """
    bounded = qty.between(-(10 ** 18) + 1, 10 ** 18 - 1)
    exact = F.round(variance * qty.cast(DecimalType(18, 0)), 2)
    wide = F.round(variance * qty.cast(DecimalType(19, 0)), 2)
    return F.when(bounded, exact).otherwise(wide).cast(MONEY_2)


def three_way_match(invoice_match: DataFrame, ship_notices: DataFrame) -> DataFrame:
    """Invoice-discrepancy mart: invoice vs order price and vs shipped quantity.

    Keeps the two-way price verdict; the quantity verdict is recomputed against
    each matching ship-notice line (on the order-side ``po_number``).
    """
    right = ship_notices.select(*LINE_KEY, "shipped_qty")
    left = invoice_match.drop("qty_variance", "has_qty_discrepancy", "is_invoice_matched")
    if keeps_keys(left):
        stated = dict(zip(LINE_KEY, [STATED_PO, *LINE_KEY[1:]]))
        joined = next_left_join(left, right, stated, where=F.col("po_number").isNotNull())
    else:
        joined = spread_left_join(left, right, LINE_KEY)
    qty_variance = F.try_subtract("invoiced_qty", "shipped_qty")
    qty_flag = F.col("invoiced_qty") != F.col("shipped_qty")
    return joined.select(
        "invoice_number", "invoice_date", "po_number", "po_date", "line_number", "upc_gtin",
        "product_desc", "vendor_name", "ordered_qty", "shipped_qty", "invoiced_qty",
        "po_unit_price", "invoiced_unit_price", "invoiced_line_amount", "price_variance",
        "has_price_discrepancy",
        qty_variance.alias("qty_variance"),
        qty_flag.alias("has_qty_discrepancy"),
        (~F.col("has_price_discrepancy") & ~qty_flag).alias("is_invoice_matched"),
        money_impact(F.col("price_variance"), F.col("invoiced_qty")).alias("price_discrepancy_amt"),
    )
