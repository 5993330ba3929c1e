"""Reference SQL (DuckDB dialect) stating what the shipment jobs return."""

from __future__ import annotations

from edimatch.jobs.documents_sql import LATEST_ASN_LINES_SQL, LATEST_INVOICE_LINES_SQL, LATEST_PO_LINES_SQL
from edimatch.jobs.reconciliation_sql import (SHIPMENT_MATCH_CTE, STAGED_INVOICES_CTE, STAGED_ORDERS_CTE,
                                              STAGED_SHIP_NOTICES_CTE, _trim)

CARRIER_SCORECARD_MONTHLY_SQL = f"""
WITH latest_o AS ({LATEST_PO_LINES_SQL}), latest_s AS ({LATEST_ASN_LINES_SQL}),
{STAGED_ORDERS_CTE.replace("raw_850_purchase_orders", "latest_o")},
{STAGED_SHIP_NOTICES_CTE.replace("raw_856_asn", "latest_s")},
{SHIPMENT_MATCH_CTE},
named AS (SELECT bol_shipment_number AS bol, upper({_trim('carrier_code')}) AS code, _loaded_at, _file_id FROM shipment_carriers),
carrier AS (SELECT bol, code FROM named WHERE code <> ''
            QUALIFY row_number() OVER (PARTITION BY bol ORDER BY _loaded_at DESC, _file_id DESC, code DESC) = 1)
SELECT code AS carrier_code, CAST(date_trunc('month', actual_ship_date) AS DATE) AS ship_month,
  count(DISTINCT bol_shipment_number) AS shipments, count(*) AS lines,
  count(*) FILTER (WHERE is_delivered_on_time) AS on_time_lines, count(*) FILTER (WHERE NOT is_delivered_on_time) AS late_lines,
  count(*) FILTER (WHERE NOT is_delivered_on_time AND is_shipped_on_time) AS carrier_late_lines,
  count(*) FILTER (WHERE is_delivered_on_time) / nullif(count(is_delivered_on_time), 0) AS on_time_rate,
  avg(actual_delivery_date - actual_ship_date) AS mean_transit_days
FROM m1x LEFT JOIN carrier ON bol = bol_shipment_number WHERE bol_shipment_number IS NOT NULL GROUP BY 1, 2"""


def _spans(staged: str, number: str, qty: str, date: str) -> str:
    """The units of an order line that each document covers, as numbers after ``a`` up to ``b``."""
    return f"""
SELECT *, b - qty AS a FROM (
  SELECT *, sum(qty) OVER (PARTITION BY po_number, line_number, upc_gtin ORDER BY day NULLS LAST, doc) AS b FROM (
    SELECT po_number, line_number, upc_gtin, {number} AS doc, sum({qty}) AS qty, min({date}) AS day FROM {staged}
    WHERE is_valid_qty AND po_number IS NOT NULL AND line_number IS NOT NULL AND upc_gtin IS NOT NULL GROUP BY 1, 2, 3, 4))"""


_LINE = "po_number, line_number, upc_gtin"

ALLOCATE_INVOICES_TO_SHIPMENTS_SQL = f"""
WITH latest_s AS ({LATEST_ASN_LINES_SQL}), latest_i AS ({LATEST_INVOICE_LINES_SQL}),
{STAGED_SHIP_NOTICES_CTE.replace("raw_856_asn", "latest_s")},
{STAGED_INVOICES_CTE.replace("raw_810_invoices", "latest_i")},
s AS ({_spans("stg_s", "bol_shipment_number", "shipped_qty", "actual_ship_date")}),
i AS ({_spans("stg_i", "invoice_number", "invoiced_qty", "invoice_date")}),
s_end AS (SELECT {_LINE}, max(b) AS total FROM s GROUP BY ALL),
i_end AS (SELECT {_LINE}, max(b) AS total FROM i GROUP BY ALL),
parts AS (
  SELECT {_LINE}, s.doc AS bol, i.doc AS inv, s.day AS shipped, i.day AS billed, least(s.b, i.b) - greatest(s.a, i.a) AS qty
  FROM s JOIN i USING ({_LINE}) WHERE least(s.b, i.b) > greatest(s.a, i.a)
  UNION ALL
  SELECT {_LINE}, doc, NULL, day, NULL, b - greatest(a, coalesce(total, 0)) FROM s LEFT JOIN i_end USING ({_LINE}) WHERE b > coalesce(total, 0)
  UNION ALL
  SELECT {_LINE}, NULL, doc, NULL, day, b - greatest(a, coalesce(total, 0)) FROM i LEFT JOIN s_end USING ({_LINE}) WHERE b > coalesce(total, 0))
SELECT {_LINE}, bol AS bol_shipment_number, inv AS invoice_number, shipped AS actual_ship_date, billed AS invoice_date,
  CAST(qty AS BIGINT) AS qty, billed - shipped AS days_to_bill
FROM parts"""
