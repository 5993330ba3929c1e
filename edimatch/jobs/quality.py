"""Data-quality check jobs over the document, manifest and master tables.

Each job applies one generic check from :mod:`edimatch.operators.checks` to a
table and returns its violations; an empty result means the check passes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edimatch.operators import checks
from edimatch.plans.model import Reconciliation
from edimatch.sources import tables

# Units of measure a catalog entry may carry: eaches and cases.
ACCEPTED_UNITS_OF_MEASURE = ("EA", "CS")
# Placeholder texts senders put in a price field instead of a price.
FORBIDDEN_PRICE_TEXTS = ("N/A", "n/a", "TBD", "NULL", "")
# Fixed time the feed-recency check is evaluated at (UTC), and its allowed age.
FEED_CHECK_TIME = _dt.datetime(2026, 1, 15, tzinfo=_dt.timezone.utc)
FEED_MAX_AGE_DAYS = 1
# Share of ship-notice lines per location that must carry a delivery date.
MIN_DELIVERY_DATE_SHARE = 0.99
# Upper bound standing in for an open-ended (current) partner version.
OPEN_END = _dt.date(9999, 12, 31)


def check_null_po_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines without an order number."""
    return checks.check_not_null(tables.read_orders(spark, tables_dir), "po_number")


def check_unique_current_partner_duns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DUNS numbers with more than one current partner version."""
    partners = tables.read_partners(spark, tables_dir)
    return checks.check_unique(partners, "duns", where=F.col("valid_to").isNull())


def check_accepted_uom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog units of measure other than eaches or cases."""
    return checks.check_accepted_values(tables.read_catalog(spark, tables_dir), "unit_of_measure",
                                        ACCEPTED_UNITS_OF_MEASURE)


def check_unique_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(po_number, line_number) pairs occurring more than once among staged order lines."""
    orders = Reconciliation.from_tables(spark, tables_dir).orders
    return checks.check_unique_combination(orders, ["po_number", "line_number"])


def check_fill_rate_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched order lines whose fill fraction lies outside [0, 1]."""
    matched = Reconciliation.from_tables(spark, tables_dir).shipment_match
    return checks.check_accepted_range(matched, "fill_rate_pct", 0.0, 1.0).select(
        "po_number", "line_number", "upc_gtin", "bol_shipment_number", "fill_rate_pct")


def check_forbidden_price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placeholder texts present in the invoice unit-price field."""
    return checks.check_not_accepted_values(tables.read_invoices(spark, tables_dir), "unit_price",
                                            FORBIDDEN_PRICE_TEXTS)


def check_delivery_after_ship(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged ship notices delivered before they shipped."""
    notices = Reconciliation.from_tables(spark, tables_dir).ship_notices
    return checks.check_expression_is_true(notices, "actual_delivery_date >= actual_ship_date").select(
        "bol_shipment_number", "po_number", "line_number", "actual_ship_date", "actual_delivery_date")


def check_blank_ship_to_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order lines whose ship-to name is empty or white space only."""
    return checks.check_not_empty_string(tables.read_orders(spark, tables_dir), "ship_to_name") \
        .select("po_number", "line_number", "ship_to_name")


def check_pallet_count_per_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose ship notices never state a pallet or case count."""
    return checks.check_at_least_one(tables.read_ship_notices(spark, tables_dir), "pallet_case_qty",
                                     by=["po_number"])


def check_catalog_price_not_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers whose whole catalog carries one list price."""
    return checks.check_not_constant(tables.read_catalog(spark, tables_dir), "list_price",
                                     by=["supplier_duns"])


def check_delivery_date_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receiving locations where under 99% of ship-notice lines carry a delivery date."""
    return checks.check_not_null_proportion(tables.read_ship_notices(spark, tables_dir),
                                            "delivery_date", MIN_DELIVERY_DATE_SHARE, 1.0,
                                            by=["ship_to_duns"])


def check_feed_recency(spark: SparkSession, tables_dir: str,
                       as_of: _dt.datetime = FEED_CHECK_TIME) -> DataFrame:
    """Document feeds that landed no file within the day before ``as_of``."""
    return checks.check_recency(tables.read_landed_files(spark, tables_dir), "landed_at", "day",
                                FEED_MAX_AGE_DAYS, as_of=as_of, by=["doc_type"])


def check_orphan_ship_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ship-notice lines naming an order number no purchase order carries."""
    orphans = checks.check_relationships(tables.read_ship_notices(spark, tables_dir), "po_number",
                                         tables.read_orders(spark, tables_dir), "po_number")
    return orphans.select("bol_shipment_number", "po_number", "line_number")


def check_order_invoice_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines against invoice lines, counted per order number."""
    return checks.check_equal_rowcount(tables.read_orders(spark, tables_dir),
                                       tables.read_invoices(spark, tables_dir), by=["po_number"])


def check_fewer_notice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose ship-notice lines outnumber their order lines."""
    return checks.check_fewer_rows_than(tables.read_ship_notices(spark, tables_dir),
                                        tables.read_orders(spark, tables_dir), by=["po_number"])


def check_order_invoice_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers occurring a different number of times on invoices than on orders."""
    return checks.check_cardinality_equality(tables.read_orders(spark, tables_dir), "po_number",
                                             tables.read_invoices(spark, tables_dir), "po_number")


def check_ordered_vs_invoiced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines never invoiced and invoice lines never ordered."""
    key = ["po_number", "line_number", "upc_gtin"]
    return checks.check_equality(tables.read_orders(spark, tables_dir).select(*key),
                                 tables.read_invoices(spark, tables_dir).select(*key))


def check_line_number_sequence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged order lines whose number is not the previous line number plus one."""
    orders = Reconciliation.from_tables(spark, tables_dir).orders
    return checks.check_sequential_values(orders, "line_number", 1, by=["po_number"],
                                          where=F.col("line_number").isNotNull())


def check_partner_version_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partner master-data versions that overlap the next version of the same DUNS."""
    partners = tables.read_partners(spark, tables_dir)
    upper = F.coalesce(F.col("valid_to"), F.lit(OPEN_END))
    failing = checks.check_exclusive_ranges(partners, "valid_from", upper, partition_by=["duns"],
                                            gaps="allowed", zero_length_range_allowed=False,
                                            tie_breaker=["partner_id"])
    return failing.select("partner_id", "duns", "valid_from", "valid_to", "next_valid_from")
