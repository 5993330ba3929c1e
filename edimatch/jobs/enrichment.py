"""Jobs that add derived columns to document lines or reshape document tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from edimatch import schemas
from edimatch.functions import arithmetic, keys, parsing, web
from edimatch.operators import transforms
from edimatch.plans.model import Reconciliation
from edimatch.sources import catalog, tables

# Order-value histogram: 10 equal-width bands over 0..5000.
VALUE_BAND_MIN, VALUE_BAND_MAX, VALUE_BANDS = 0, 5000, 10
# Calendar covered by the daily document volume report, end excluded.
VOLUME_CALENDAR_START = _dt.date(2024, 1, 1)
VOLUME_CALENDAR_END = _dt.date(2026, 3, 1)
# Columns the loader adds, left out of partner hand-offs.
LOAD_METADATA_COLUMNS = ("_FILE_ID", "_Loaded_At")
# Pattern naming the raw document tables in the catalog.
RAW_TABLE_PATTERN = "raw_8%"
TOP_GTINS = 10


def shipment_quantity_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered minus shipped quantity on every matched order line, NULLs taken as 0."""
    m = Reconciliation.from_tables(spark, tables_dir).shipment_match
    return m.select("po_number", "line_number", "bol_shipment_number", "ordered_qty", "shipped_qty",
                    arithmetic.safe_subtract(["ordered_qty", "shipped_qty"]).cast("long").alias("qty_gap"))


def units_per_pallet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped units per stated pallet or case on each staged ship-notice line."""
    n = Reconciliation.from_tables(spark, tables_dir).ship_notices
    return n.select("bol_shipment_number", "po_number", "line_number", "shipped_qty", "pallet_case_qty",
                    arithmetic.safe_divide("shipped_qty", "pallet_case_qty").alias("units_per_pallet"))


def order_value_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of staged order lines by line value in ten equal-width bands."""
    o = Reconciliation.from_tables(spark, tables_dir).orders
    value = o["ordered_qty"].cast(DecimalType(19, 0)) * o["unit_price"]
    band = arithmetic.width_bucket(value, VALUE_BAND_MIN, VALUE_BAND_MAX, VALUE_BANDS).cast("long")
    return o.select(band.alias("value_bucket")).groupBy("value_bucket") \
        .agg(F.count(F.lit(1)).alias("lines"))


def files_by_source_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files per source host, the host cut out of the source URL by plain splitting."""
    files = tables.read_landed_files(spark, tables_dir)
    return files.groupBy(web.url_host(F.col("source_url")).alias("source_host")) \
        .agg(F.count(F.lit(1)).alias("files"))


def file_source_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The path part of each landed file's source URL."""
    files = tables.read_landed_files(spark, tables_dir)
    return files.select("file_id", web.url_path(F.col("source_url")).alias("source_path"))


def file_sender_parameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``sender`` URL parameter of each landed file, compared with the manifest's sender."""
    files = tables.read_landed_files(spark, tables_dir)
    param = web.url_parameter(F.col("source_url"), "sender")
    return files.select("file_id", param.alias("sender_param"), "sender_duns",
                        (param == F.col("sender_duns")).alias("matches_manifest"))


def order_line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A hashed surrogate key on every raw order line from order, line and GTIN."""
    o = tables.read_orders(spark, tables_dir)
    return o.select("po_number", "line_number", "upc_gtin",
                    keys.surrogate_key(["po_number", "line_number", "upc_gtin"]).alias("order_line_key"))


def order_line_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line value plus allowance or charge on each staged order line, NULLs taken as 0."""
    o = Reconciliation.from_tables(spark, tables_dir).orders
    line_value = (o["ordered_qty"].cast(DecimalType(19, 0)) * o["unit_price"]).cast(DecimalType(37, 9))
    gross = (F.coalesce(line_value, F.lit(0).cast(DecimalType(37, 9)))
             + F.coalesce(o["allowance_charge_amt"], F.lit(0).cast(schemas.MONEY)))
    return o.select("po_number", "line_number", line_value.cast(DecimalType(38, 9)).alias("line_value"),
                    "allowance_charge_amt", gross.cast(DecimalType(38, 9)).alias("gross_amount"))


def files_per_sender_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files per sending partner, one count column per document type."""
    files = tables.read_landed_files(spark, tables_dir)
    doc_types = ["850", "856", "810"]
    out = transforms.pivot(files, ["sender_duns"], "doc_type", values=doc_types, agg="sum",
                           then_value=1, else_value=0, names=[f"files_{t}" for t in doc_types])
    return out.select("sender_duns", *[F.col(f"files_{t}").cast("long").alias(f"files_{t}")
                                       for t in doc_types])


def order_dates_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three dates of each staged order line as rows, for date-quality review."""
    o = Reconciliation.from_tables(spark, tables_dir).orders
    dates = o.select("po_number", "line_number", "po_date", "ship_date_requested",
                     "delivery_date_requested")
    return transforms.unpivot(dates, exclude=["po_number", "line_number"])


def all_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three raw document tables as one table over the superset of their columns."""
    raw = tables.read_raw_documents(spark, tables_dir)
    ordered = [(t, raw[t]) for t in (schemas.ORDERS, schemas.SHIP_NOTICES, schemas.INVOICES)]
    return transforms.union_relations(ordered)


def raw_tables_by_pattern(spark: SparkSession, tables_dir: str,
                          pattern: str = RAW_TABLE_PATTERN) -> DataFrame:
    """Union of every catalog table whose name matches ``pattern`` (tables of ``tables_dir``
    are registered as session views first)."""
    catalog.register_table_folder(spark, tables_dir)
    return catalog.union_by_pattern(spark, pattern)


def orders_without_load_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw order column except the loader's, renamed with a ``src_`` prefix."""
    return transforms.select_except(tables.read_orders(spark, tables_dir),
                                    LOAD_METADATA_COLUMNS, prefix="src_")


def invoices_blank_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw invoices with empty strings turned into NULLs in every text column."""
    return transforms.blank_to_null(tables.read_invoices(spark, tables_dir))


def top_ordered_gtins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten GTINs on the most raw order lines, ties by GTIN."""
    o = tables.read_orders(spark, tables_dir)
    return transforms.column_values(o, "upc_gtin", max_records=TOP_GTINS,
                                    where=F.col("upc_gtin").isNotNull())


def _distinct_per_day(df: DataFrame, date_col: str, number_col: str, name: str) -> DataFrame:
    day = parsing.parse_date(date_col)
    pairs = df.select(day.alias("date_day"), F.col(number_col).alias("_n")) \
        .filter(F.col("date_day").isNotNull() & F.col("_n").isNotNull()) \
        .filter((F.col("date_day") >= F.lit(VOLUME_CALENDAR_START))
                & (F.col("date_day") < F.lit(VOLUME_CALENDAR_END)))
    return pairs.groupBy("date_day").agg(F.count_distinct("_n").alias(name))


def daily_document_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders placed, shipments sent and invoices issued per day, on a zero-filled calendar."""
    raw = tables.read_raw_documents(spark, tables_dir)
    cal = transforms.date_spine(spark, "day", VOLUME_CALENDAR_START, VOLUME_CALENDAR_END) \
        .withColumnRenamed("date_day", "date_day")
    counts = [
        _distinct_per_day(raw[schemas.ORDERS], "po_date", "po_number", "orders"),
        _distinct_per_day(raw[schemas.SHIP_NOTICES], "ship_date", "bol_shipment_number", "ship_notices"),
        _distinct_per_day(raw[schemas.INVOICES], "invoice_date", "invoice_number", "invoices"),
    ]
    out = cal
    for c in counts:
        out = out.join(c, "date_day", "left")
    return out.select("date_day", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n)
                                    for n in ("orders", "ship_notices", "invoices")])
