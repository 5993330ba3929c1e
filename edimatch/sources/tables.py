"""Readers for the stored tables a job works on.

Every table lives as Parquet under one folder, ``<tables_dir>/<name>.parquet``
(a file or a directory of part files). Reads are lazy, so Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edimatch import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schemas.ORDERS)


def read_ship_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schemas.SHIP_NOTICES)


def read_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schemas.INVOICES)


def read_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schemas.LANDED_FILES)


def read_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schemas.TRADING_PARTNERS)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, schemas.PRODUCT_CATALOG)


def read_raw_documents(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three raw document tables keyed by table name."""
    return {t: read_table(spark, tables_dir, t) for t in schemas.DOCUMENT_COLUMNS}
