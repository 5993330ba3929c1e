"""Reference SQL (DuckDB dialect) stating what the data-quality check jobs return."""

from __future__ import annotations

from edimatch.jobs.reconciliation_sql import RECONCILIATION_CTES, _trim

NULL_PO_NUMBERS_SQL = "SELECT * FROM raw_850_purchase_orders WHERE po_number IS NULL"

UNIQUE_CURRENT_PARTNER_DUNS_SQL = """
SELECT duns, count(*) AS n_records FROM trading_partners
WHERE valid_to IS NULL AND duns IS NOT NULL GROUP BY duns HAVING count(*) > 1"""

ACCEPTED_UOM_SQL = """
SELECT unit_of_measure, count(*) AS n_records FROM product_catalog
WHERE unit_of_measure IS NOT NULL AND unit_of_measure NOT IN ('EA', 'CS') GROUP BY unit_of_measure"""

UNIQUE_ORDER_LINES_SQL = RECONCILIATION_CTES + """
SELECT po_number, line_number, count(*) AS n_records FROM stg_o
GROUP BY po_number, line_number HAVING count(*) > 1"""

FILL_RATE_RANGE_SQL = RECONCILIATION_CTES + """
SELECT po_number, line_number, upc_gtin, bol_shipment_number, fill_rate_pct FROM m1x
WHERE fill_rate_pct < 0 OR fill_rate_pct > 1"""

FORBIDDEN_PRICE_TEXT_SQL = """
SELECT DISTINCT unit_price AS value_field FROM raw_810_invoices
WHERE unit_price IN ('N/A', 'n/a', 'TBD', 'NULL', '')"""

DELIVERY_AFTER_SHIP_SQL = RECONCILIATION_CTES + """
SELECT bol_shipment_number, po_number, line_number, actual_ship_date, actual_delivery_date FROM stg_s
WHERE NOT (actual_delivery_date >= actual_ship_date)"""

BLANK_SHIP_TO_NAMES_SQL = f"""
SELECT po_number, line_number, ship_to_name FROM raw_850_purchase_orders
WHERE {_trim('ship_to_name')} = ''"""

PALLET_COUNT_PER_ORDER_SQL = """
SELECT po_number, count(*) AS n_rows FROM raw_856_asn GROUP BY po_number
HAVING count(pallet_case_qty) = 0"""

CATALOG_PRICE_NOT_CONSTANT_SQL = """
SELECT supplier_duns, min(list_price) AS list_price FROM product_catalog GROUP BY supplier_duns
HAVING count(DISTINCT list_price) = 1"""

DELIVERY_DATE_SHARE_SQL = """
SELECT ship_to_duns, not_null_proportion FROM (
  SELECT ship_to_duns, CAST(count(delivery_date) AS DOUBLE) / count(*) AS not_null_proportion
  FROM raw_856_asn GROUP BY ship_to_duns)
WHERE not_null_proportion < 0.99 OR not_null_proportion > 1"""

FEED_RECENCY_SQL = """
SELECT doc_type, most_recent, threshold FROM (
  SELECT doc_type, max(landed_at) AS most_recent,
    TIMESTAMPTZ '2026-01-14 00:00:00+00' AS threshold
  FROM landed_files GROUP BY doc_type)
WHERE most_recent < threshold OR most_recent IS NULL"""

ORPHAN_SHIP_NOTICES_SQL = """
SELECT s.bol_shipment_number, s.po_number, s.line_number FROM raw_856_asn s
WHERE s.po_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_850_purchase_orders o WHERE o.po_number = s.po_number)"""

ORDER_INVOICE_LINE_COUNTS_SQL = """
WITH a AS (SELECT po_number, count(*) AS n FROM raw_850_purchase_orders GROUP BY po_number),
     b AS (SELECT po_number, count(*) AS n FROM raw_810_invoices GROUP BY po_number)
SELECT coalesce(a.po_number, b.po_number) AS po_number, a.n AS count_a, b.n AS count_b,
  abs(a.n - b.n) AS diff_count
FROM a FULL JOIN b ON a.po_number = b.po_number"""

FEWER_NOTICE_LINES_SQL = """
WITH a AS (SELECT po_number, count(*) AS n FROM raw_856_asn GROUP BY po_number),
     b AS (SELECT po_number, count(*) AS n FROM raw_850_purchase_orders GROUP BY po_number)
SELECT coalesce(a.po_number, b.po_number) AS po_number, a.n AS count_a, b.n AS count_b,
  CASE WHEN a.n > b.n THEN a.n - b.n WHEN a.n = b.n THEN 1 WHEN a.n < b.n THEN 0 END AS row_count_delta
FROM a FULL JOIN b ON a.po_number = b.po_number"""

ORDER_INVOICE_CARDINALITY_SQL = """
WITH a AS (SELECT po_number AS value, count(*) AS num_rows FROM raw_850_purchase_orders GROUP BY po_number),
     b AS (SELECT po_number AS value, count(*) AS num_rows FROM raw_810_invoices GROUP BY po_number)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)"""

ORDERED_VS_INVOICED_LINES_SQL = """
WITH a AS (SELECT po_number, line_number, upc_gtin FROM raw_850_purchase_orders),
     b AS (SELECT po_number, line_number, upc_gtin FROM raw_810_invoices)
(SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL
(SELECT 'b_minus_a' AS which_diff, * FROM (SELECT * FROM b EXCEPT SELECT * FROM a))"""

LINE_NUMBER_SEQUENCE_SQL = RECONCILIATION_CTES + """
SELECT po_number, line_number, previous_line_number FROM (
  SELECT po_number, line_number,
    lag(line_number) OVER (PARTITION BY po_number ORDER BY line_number) AS previous_line_number
  FROM stg_o WHERE line_number IS NOT NULL)
WHERE previous_line_number IS NOT NULL AND line_number <> previous_line_number + 1"""

PARTNER_VERSION_RANGES_SQL = """
SELECT partner_id, duns, valid_from, valid_to, next_valid_from FROM (
  SELECT *, lead(valid_from) OVER w AS next_valid_from, lead(1) OVER w AS has_next,
    coalesce(valid_to, DATE '9999-12-31') AS upper_bound
  FROM trading_partners
  WINDOW w AS (PARTITION BY duns ORDER BY valid_from, coalesce(valid_to, DATE '9999-12-31'), partner_id))
WHERE NOT (valid_from < upper_bound) OR (has_next IS NOT NULL AND NOT (upper_bound <= next_valid_from))"""
