"""Small raw tables built by tests, written as a folder of Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from edimatch import schemas
from pyspark.sql.types import (DateType, DecimalType, DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

LOADED = dt.datetime(2024, 3, 2, 8, 0, 0)

LANDED_FILES_SCHEMA = StructType([
    StructField("file_id", LongType()), StructField("doc_type", StringType()),
    StructField("file_name", StringType()), StructField("source_url", StringType()),
    StructField("sender_duns", StringType()), StructField("landed_at", TimestampType()),
    StructField("byte_size", LongType()), StructField("control_line_count", LongType())])
PARTNERS_SCHEMA = StructType([
    StructField("partner_id", LongType()), StructField("duns", StringType()),
    StructField("partner_name", StringType()), StructField("partner_role", StringType()),
    StructField("city", StringType()), StructField("country_code", StringType()),
    StructField("latitude", DoubleType()), StructField("longitude", DoubleType()),
    StructField("valid_from", DateType()), StructField("valid_to", DateType())])
CATALOG_SCHEMA = StructType([
    StructField("gtin", StringType()), StructField("supplier_duns", StringType()),
    StructField("description", StringType()), StructField("unit_of_measure", StringType()),
    StructField("case_pack", LongType()), StructField("list_price", DecimalType(12, 2))])


def raw_rows(table: str, rows: list[dict], file_id: int = 1, loaded_at: dt.datetime = LOADED) -> list[tuple]:
    """Tuples in raw-table column order; missing fields are NULL."""
    cols = schemas.DOCUMENT_COLUMNS[table]
    out = []
    for r in rows:
        out.append(tuple(r.get(c) for c in cols) + (r.get("_file_id", file_id), r.get("_loaded_at", loaded_at)))
    return out


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write the given raw tables (and empty master tables) into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="edimatch-tables-")
    schemas_by_name = {
        schemas.ORDERS: schemas.raw_schema(schemas.ORDERS),
        schemas.SHIP_NOTICES: schemas.raw_schema(schemas.SHIP_NOTICES),
        schemas.INVOICES: schemas.raw_schema(schemas.INVOICES),
        schemas.LANDED_FILES: LANDED_FILES_SCHEMA,
        schemas.TRADING_PARTNERS: PARTNERS_SCHEMA,
        schemas.PRODUCT_CATALOG: CATALOG_SCHEMA,
    }
    for name, schema in schemas_by_name.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1) \
            .write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
