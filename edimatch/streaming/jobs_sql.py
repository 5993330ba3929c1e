"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs.

A stream's final result, after all input has landed, must equal a batch query
over the complete tables; these statements are those batch queries.
"""

from __future__ import annotations

from edimatch.jobs.reconciliation_sql import PERFECT_ORDERS_SQL, _date

SYNC_LANDING_STREAM_SQL = """
SELECT '850' AS doc_type, po_number AS document_number, line_number, _file_id, _loaded_at
FROM raw_850_purchase_orders
UNION ALL
SELECT '856', bol_shipment_number, line_number, _file_id, _loaded_at FROM raw_856_asn
UNION ALL
SELECT '810', invoice_number, line_number, _file_id, _loaded_at FROM raw_810_invoices"""

STREAM_DEDUP_SHIP_NOTICES_SQL = "SELECT DISTINCT * FROM raw_856_asn"

STREAM_HOURLY_LANDING_COUNTS_SQL = f"""
SELECT doc_type, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS rows,
  count(*) FILTER (WHERE business_date < CAST(window_start AS DATE) - 3) AS late_rows
FROM (
  SELECT '850' AS doc_type, date_trunc('hour', _loaded_at) AS window_start, {_date('po_date')} AS business_date
  FROM raw_850_purchase_orders
  UNION ALL
  SELECT '856', date_trunc('hour', _loaded_at), {_date('ship_date')} FROM raw_856_asn
  UNION ALL
  SELECT '810', date_trunc('hour', _loaded_at), {_date('invoice_date')} FROM raw_810_invoices)
GROUP BY doc_type, window_start"""

STREAM_PERFECT_ORDERS_SQL = PERFECT_ORDERS_SQL
