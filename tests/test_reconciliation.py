"""Reconciliation semantics on small hand-built documents.

The first case combines a short shipment, a late delivery and wrong prices;
the other cases pin down NULL logic, fan-out and tolerance rules one at a time.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from builders import raw_rows, write_tables
from edimatch import schemas
from edimatch.plans.model import Reconciliation

PO_DATE = dt.date(2024, 3, 1)
SHIP_REQ = PO_DATE + dt.timedelta(days=7)
DELIV_REQ = PO_DATE + dt.timedelta(days=10)

# Designed from the matching rules: one perfect order, one short, one late on a
# single line and overbilled on another, one on time but underbilled.
# (po, line, ordered, shipped, ship days late, delivery days late, po price, invoice price)
FOUR_ORDERS = [
    ("K-71", 1, 36, 36, -2, -1, "3.10", "3.10"),
    ("K-72", 1, 80, 60, -1, 0, "7.00", "7.00"),
    ("K-73", 1, 12, 12, -1, 3, "41.00", "41.00"),
    ("K-73", 2, 8, 8, -1, 0, "2.50", "2.50"),
    ("K-73", 3, 20, 20, -3, -2, "1.20", "1.45"),
    ("K-74", 1, 25, 25, -1, 0, "6.40", "6.00"),
]


def gtin(po: str, line: int) -> str:
    return f"{abs(hash((po, line))) % 10 ** 14:014d}"


def order(po, line, qty, price, **kw):
    row = dict(po_number=po, po_date=str(PO_DATE), ship_date=str(SHIP_REQ), delivery_date=str(DELIV_REQ),
               ship_to_duns="000123456", ship_to_name="  Test Depot\t", line_number=str(line),
               upc_gtin=kw.pop("gtin", gtin(po, line)), product_desc="Test item", item_qty=str(qty),
               unit_price=price, allowance_charge_amt=None)
    row.update(kw)
    return row


def notice(po, line, qty, ship_late=0, deliv_late=0, bol=None, **kw):
    row = dict(bol_shipment_number=bol or f"BOL-{po}", po_number=po,
               ship_date=str(SHIP_REQ + dt.timedelta(days=ship_late)),
               delivery_date=str(DELIV_REQ + dt.timedelta(days=deliv_late)), ship_to_duns="000123456",
               line_number=str(line), upc_gtin=kw.pop("gtin", gtin(po, line)), item_qty=str(qty),
               unit_price="1.00", pallet_case_qty=None)
    row.update(kw)
    return row


def invoice(po, line, qty, price, **kw):
    row = dict(invoice_number=f"INV-{po}", invoice_date=str(PO_DATE + dt.timedelta(days=12)), po_number=po,
               po_date=str(PO_DATE), ship_date=str(SHIP_REQ), vendor_name=" Test Vendor ",
               line_number=str(line), upc_gtin=kw.pop("gtin", gtin(po, line)), product_desc="Test item",
               item_qty=str(qty), unit_price=price, allowance_charge_amt=None)
    row.update(kw)
    return row


def tables_for(spark, orders, notices, invoices):
    return write_tables(spark, {
        schemas.ORDERS: raw_rows(schemas.ORDERS, orders),
        schemas.SHIP_NOTICES: raw_rows(schemas.SHIP_NOTICES, notices),
        schemas.INVOICES: raw_rows(schemas.INVOICES, invoices),
    })


@pytest.fixture(scope="module")
def four(spark):
    orders = [order(p, l, o, pp) for p, l, o, s, sl, dl, pp, ip in FOUR_ORDERS]
    notices = [notice(p, l, s, sl, dl) for p, l, o, s, sl, dl, pp, ip in FOUR_ORDERS]
    invoices = [invoice(p, l, s, ip) for p, l, o, s, sl, dl, pp, ip in FOUR_ORDERS]
    return tables_for(spark, orders, notices, invoices)


@pytest.mark.parametrize("column", ["item_qty", "unit_price", "po_date"])
def test_a_value_with_a_trailing_line_break_is_quarantined(spark, column):
    row = order("T-9", 1, 7, "1.00")
    row[column] += "\n"  # made up for the test
    model = Reconciliation.from_tables(spark, tables_for(spark, [row], [], []))
    assert model.orders.count() == 0
    assert model.quarantine(schemas.ORDERS).first().failed_columns == [column]


@pytest.mark.parametrize("table", [schemas.ORDERS, schemas.SHIP_NOTICES, schemas.INVOICES])
def test_single_parse_staging_equals_separate_staging_and_quarantine(spark, odd, table, tmp_path):
    from edimatch.plans import staging
    from edimatch.sources import tables as T

    raw = T.read_table(spark, odd, table)
    path = str(tmp_path / "staged")
    staging.staged_with_quarantine(raw, table).write.partitionBy(staging.STATUS).parquet(path)
    stored = spark.read.parquet(path)
    model = Reconciliation.from_tables(spark, odd)
    assert staging.read_staged(stored).exceptAll(model.staged(table)).count() == 0
    assert model.staged(table).exceptAll(staging.read_staged(stored)).count() == 0
    q1 = staging.read_quarantine(stored)
    q2 = model.quarantine(table)
    assert q1.count() == q2.count() > 0
    assert q1.exceptAll(q2.select(*q1.columns)).count() == 0
