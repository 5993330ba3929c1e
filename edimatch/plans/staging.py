"""Staging: type, rename, trim and flag raw document lines.

Each raw row becomes one staged row; repeats and revisions are kept. A row in
which any non-NULL typed value fails strict parsing is set aside in quarantine
with the names of the failing columns, so staged rows are always fully typed.
Validity flags only annotate; they are NULL when an input is NULL.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from edimatch import schemas
from edimatch.functions.parsing import fails, parse
from edimatch.functions.text import trim_unicode

LINE_AMOUNT = DecimalType(38, 9)


def _typed_in_order(table: str) -> list[tuple[str, str]]:
    kinds = schemas.TYPED_COLUMNS[table]
    return [(c, kinds[c]) for c in schemas.DOCUMENT_COLUMNS[table] if c in kinds]


def parses_cleanly(table: str) -> Column:
    """True when every typed value of a raw row of ``table`` is NULL or parses."""
    return reduce(and_, [~fails(c, kind) for c, kind in _typed_in_order(table)])


def failed_columns(table: str) -> Column:
    """Array of the typed columns whose non-NULL value fails to parse, in table order."""
    return F.array_compact(F.array(*[
        F.when(fails(c, kind), F.lit(c)) for c, kind in _typed_in_order(table)
    ]))


def quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows of ``table`` that do not parse, unchanged, plus ``failed_columns``."""
    return raw.filter(~parses_cleanly(table)).withColumn("failed_columns", failed_columns(table))


STATUS = "_status"
_PARSED = "_p_"


def staged_with_quarantine(raw: DataFrame, table: str) -> DataFrame:
    """Staged and quarantined rows of one raw table from a single parse.

    Each typed value is parsed once, in its own projection (Catalyst keeps a
    non-trivial expression that is used twice in one place rather than
    repeating it). Every raw row then appears once, with ``_status`` 'staged'
    (typed columns filled) or 'quarantine' (the raw row in ``_raw`` and its
    ``failed_columns``). One scan stores both outputs, and each is read back by its
    status. They share files: to write a folder for each, Spark would first sort all
    rows by status, and large inputs would spill to disk.
    """
    typed = _typed_in_order(table)
    raw_cols = list(schemas.raw_schema(table).fieldNames())
    parsed = raw.select(*raw_cols, *[parse(c, kind).alias(_PARSED + c) for c, kind in typed])
    failing = [F.when(F.col(c).isNotNull() & F.col(_PARSED + c).isNull(), F.lit(c)) for c, _ in typed]
    failed = F.array_compact(F.array(*failing))
    marked = parsed.select("*", failed.alias("failed_columns"))
    is_ok = F.size("failed_columns") == 0
    with_raw = marked.select(
        "*", F.when(is_ok, F.lit("staged")).otherwise(F.lit("quarantine")).alias(STATUS),
        F.when(~is_ok, F.struct(*raw_cols)).alias("_raw"))
    staged = TYPED_FROM_PARSED[table](with_raw, _PARSED)
    return staged.select(*[F.when(F.col(STATUS) == "staged", F.col(c)).alias(c) for c in staged.columns
                           if c not in (STATUS, "_raw", "failed_columns")],
                         F.when(F.col(STATUS) == "quarantine", F.col("failed_columns")).alias("failed_columns"),
                         "_raw", STATUS)


def read_staged(df: DataFrame) -> DataFrame:
    """Typed rows of a stored :func:`staged_with_quarantine` result."""
    cols = [c for c in df.columns if c not in (STATUS, "_raw", "failed_columns")]
    return df.filter(F.col(STATUS) == "staged").select(*cols)


def read_quarantine(df: DataFrame) -> DataFrame:
    """Quarantined raw rows (as sent) with their failing columns."""
    return df.filter(F.col(STATUS) == "quarantine").select("_raw.*", "failed_columns")


def _parser_for(table: str):
    kinds = schemas.TYPED_COLUMNS[table]
    return lambda c: parse(c, kinds[c])


def _parsed_column(prefix: str):
    return lambda c: F.col(prefix + c)


def _carried(df: DataFrame) -> list[str]:
    return [c for c in (STATUS, "_raw", "failed_columns") if c in df.columns]


def _orders_from(df: DataFrame, typed) -> DataFrame:
    rows = df.select(
        F.col("po_number"),
        typed("line_number").alias("line_number"),
        typed("po_date").alias("po_date"),
        typed("ship_date").alias("ship_date_requested"),
        typed("delivery_date").alias("delivery_date_requested"),
        F.col("ship_to_duns"),
        trim_unicode("ship_to_name").alias("ship_to_name"),
        F.col("upc_gtin"),
        trim_unicode("product_desc").alias("product_desc"),
        typed("item_qty").alias("ordered_qty"),
        typed("unit_price").alias("unit_price"),
        F.coalesce(typed("allowance_charge_amt"), F.lit(0).cast(schemas.MONEY)).alias("allowance_charge_amt"),
        *_carried(df),
    )
    return rows.select(
        *[c for c in rows.columns if c not in _carried(df)],
        (F.col("ordered_qty") > 0).alias("is_valid_qty"),
        (F.col("unit_price") >= 0).alias("is_valid_price"),
        (F.col("ship_date_requested") >= F.col("po_date")).alias("is_valid_ship_date"),
        (F.col("delivery_date_requested") >= F.col("ship_date_requested")).alias("is_valid_delivery_date"),
        *_carried(df),
    )


def _ship_notices_from(df: DataFrame, typed) -> DataFrame:
    rows = df.select(
        F.col("bol_shipment_number"),
        F.col("po_number"),
        typed("line_number").alias("line_number"),
        typed("ship_date").alias("actual_ship_date"),
        typed("delivery_date").alias("actual_delivery_date"),
        F.col("ship_to_duns"),
        F.col("upc_gtin"),
        typed("item_qty").alias("shipped_qty"),
        typed("unit_price").alias("unit_price"),
        F.coalesce(typed("pallet_case_qty"), F.lit(0).cast("long")).alias("pallet_case_qty"),
        *_carried(df),
    )
    return rows.select(
        *[c for c in rows.columns if c not in _carried(df)],
        (F.col("shipped_qty") > 0).alias("is_valid_qty"),
        (F.col("unit_price") >= 0).alias("is_valid_price"),
        (F.col("actual_delivery_date") >= F.col("actual_ship_date")).alias("is_valid_delivery_sequence"),
        *_carried(df),
    )


def exact_line_amount(qty: Column, price: Column) -> Column:
    """qty x price with no rounding: decimal(19,0) x decimal(18,9) is decimal(38,9)."""
    return (qty.cast(DecimalType(19, 0)) * price).cast(LINE_AMOUNT)


def _invoices_from(df: DataFrame, typed) -> DataFrame:
    rows = df.select(
        F.col("invoice_number"),
        F.col("po_number"),
        typed("line_number").alias("line_number"),
        typed("invoice_date").alias("invoice_date"),
        typed("po_date").alias("po_date_on_invoice"),
        typed("ship_date").alias("ship_date_on_invoice"),
        trim_unicode("vendor_name").alias("vendor_name"),
        F.col("upc_gtin"),
        trim_unicode("product_desc").alias("product_desc"),
        typed("item_qty").alias("invoiced_qty"),
        typed("unit_price").alias("invoiced_unit_price"),
        F.coalesce(typed("allowance_charge_amt"), F.lit(0).cast(schemas.MONEY)).alias("allowance_charge_amt"),
        *_carried(df),
    )
    return rows.select(
        "invoice_number", "po_number", "line_number", "invoice_date", "po_date_on_invoice",
        "ship_date_on_invoice", "vendor_name", "upc_gtin", "product_desc", "invoiced_qty",
        "invoiced_unit_price", "allowance_charge_amt",
        exact_line_amount(F.col("invoiced_qty"), F.col("invoiced_unit_price")).alias("invoiced_line_amount"),
        (F.col("invoiced_qty") > 0).alias("is_valid_qty"),
        (F.col("invoiced_unit_price") >= 0).alias("is_valid_price"),
        (F.col("invoice_date") >= F.col("po_date_on_invoice")).alias("is_valid_invoice_date"),
        *_carried(df),
    )


_BUILDERS = {
    schemas.ORDERS: _orders_from,
    schemas.SHIP_NOTICES: _ship_notices_from,
    schemas.INVOICES: _invoices_from,
}
TYPED_FROM_PARSED = {t: (lambda df, prefix, b=b: b(df, _parsed_column(prefix))) for t, b in _BUILDERS.items()}


def _stage(raw: DataFrame, table: str) -> DataFrame:
    return _BUILDERS[table](raw.filter(parses_cleanly(table)), _parser_for(table))


def stage_orders(raw: DataFrame) -> DataFrame:
    """Staged purchase-order lines (850)."""
    return _stage(raw, schemas.ORDERS)


def stage_ship_notices(raw: DataFrame) -> DataFrame:
    """Staged advance-ship-notice lines (856)."""
    return _stage(raw, schemas.SHIP_NOTICES)


def stage_invoices(raw: DataFrame) -> DataFrame:
    """Staged invoice lines (810) with their exact line amount."""
    return _stage(raw, schemas.INVOICES)


STAGERS = {
    schemas.ORDERS: stage_orders,
    schemas.SHIP_NOTICES: stage_ship_notices,
    schemas.INVOICES: stage_invoices,
}

# View names under which staged rows are exposed to SQL.
STAGED_VIEWS = {
    schemas.ORDERS: "stg_850_purchase_orders",
    schemas.SHIP_NOTICES: "stg_856_asn",
    schemas.INVOICES: "stg_810_invoices",
}
