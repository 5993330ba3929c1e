"""Raw document layouts and the types used after staging.

Raw documents are untyped text exactly as partners send them, plus two loader
columns. Money is ``decimal(18,9)``: nine decimals keep every sent digit, and
eighteen digits of precision leave room for exact products with quantities.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDERS = "raw_850_purchase_orders"
SHIP_NOTICES = "raw_856_asn"
INVOICES = "raw_810_invoices"
LANDED_FILES = "landed_files"
TRADING_PARTNERS = "trading_partners"
PRODUCT_CATALOG = "product_catalog"

# Document type code of each raw table, as used in the landing manifest.
DOC_TYPE_OF_TABLE = {ORDERS: "850", SHIP_NOTICES: "856", INVOICES: "810"}
TABLE_OF_DOC_TYPE = {v: k for k, v in DOC_TYPE_OF_TABLE.items()}

MONEY = DecimalType(18, 9)
LOAD_COLUMNS = ("_file_id", "_loaded_at")

ORDER_COLUMNS = (
    "po_number", "po_date", "ship_date", "delivery_date", "ship_to_duns",
    "ship_to_name", "line_number", "upc_gtin", "product_desc", "item_qty",
    "unit_price", "allowance_charge_amt",
)
SHIP_NOTICE_COLUMNS = (
    "bol_shipment_number", "po_number", "ship_date", "delivery_date",
    "ship_to_duns", "line_number", "upc_gtin", "item_qty", "unit_price",
    "pallet_case_qty",
)
INVOICE_COLUMNS = (
    "invoice_number", "invoice_date", "po_number", "po_date", "ship_date",
    "vendor_name", "line_number", "upc_gtin", "product_desc", "item_qty",
    "unit_price", "allowance_charge_amt",
)
DOCUMENT_COLUMNS = {
    ORDERS: ORDER_COLUMNS,
    SHIP_NOTICES: SHIP_NOTICE_COLUMNS,
    INVOICES: INVOICE_COLUMNS,
}
# Column holding the document number of each raw table.
DOCUMENT_NUMBER = {
    ORDERS: "po_number",
    SHIP_NOTICES: "bol_shipment_number",
    INVOICES: "invoice_number",
}
# Column holding the business date of each raw table.
BUSINESS_DATE = {ORDERS: "po_date", SHIP_NOTICES: "ship_date", INVOICES: "invoice_date"}

# Typed raw columns and the kind of text each must be: 'date', 'int' or 'money'.
TYPED_COLUMNS = {
    ORDERS: {
        "po_date": "date", "ship_date": "date", "delivery_date": "date",
        "line_number": "int", "item_qty": "int",
        "unit_price": "money", "allowance_charge_amt": "money",
    },
    SHIP_NOTICES: {
        "ship_date": "date", "delivery_date": "date",
        "line_number": "int", "item_qty": "int", "pallet_case_qty": "int",
        "unit_price": "money",
    },
    INVOICES: {
        "invoice_date": "date", "po_date": "date", "ship_date": "date",
        "line_number": "int", "item_qty": "int",
        "unit_price": "money", "allowance_charge_amt": "money",
    },
}


def raw_schema(table: str) -> StructType:
    """All-text schema of a raw document table, loader columns included."""
    fields = [StructField(c, StringType(), True) for c in DOCUMENT_COLUMNS[table]]
    fields += [StructField("_file_id", LongType(), True),
               StructField("_loaded_at", TimestampType(), True)]
    return StructType(fields)


def landed_text_schema(table: str) -> StructType:
    """All-text schema of a landed document file, as the partner sends it."""
    return StructType([StructField(c, StringType(), True) for c in DOCUMENT_COLUMNS[table]])
