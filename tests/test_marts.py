"""How the marts are built and stored."""

from __future__ import annotations

import pytest

from builders import raw_rows, write_tables
from edimatch import schemas
from edimatch.streaming import jobs as streams


def test_the_order_stream_keeps_what_the_mart_needs_and_lines_that_do_not_parse(spark, tmp_path):
    # Order lines made up for the test; the second has a quantity that is no number.
    lines = [{"po_number": "PO-1", "line_number": str(n), "upc_gtin": "1", "item_qty": qty, "product_desc": "Soap"} for n, qty in ((1, "5"), (2, "x"))]
    streams.stream_perfect_orders(spark, write_tables(spark, {schemas.ORDERS: raw_rows(schemas.ORDERS, lines)}), str(tmp_path))
    seen = {r.line_number: (r.item_qty, r.product_desc) for r in spark.read.parquet(f"{tmp_path}/seen").collect()}
    assert seen == {"1": ("5", None), "2": ("x", "Soap")}
    rejected = spark.read.parquet(f"{tmp_path}/quarantine/{schemas.ORDERS}").collect()
    assert [(r.product_desc, r._file_id, r.failed_columns) for r in rejected] == [("Soap", 1, ["item_qty"])]
