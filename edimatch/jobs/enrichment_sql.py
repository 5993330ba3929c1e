"""Reference SQL (DuckDB dialect) stating what the enrichment and reshaping jobs return."""

from __future__ import annotations

from edimatch import schemas
from edimatch.jobs.reconciliation_sql import RECONCILIATION_CTES, _date

SHIPMENT_QUANTITY_GAP_SQL = RECONCILIATION_CTES + """
SELECT po_number, line_number, bol_shipment_number, ordered_qty, shipped_qty,
  coalesce(ordered_qty, 0) - coalesce(shipped_qty, 0) AS qty_gap FROM m1x"""

UNITS_PER_PALLET_SQL = RECONCILIATION_CTES + """
SELECT bol_shipment_number, po_number, line_number, shipped_qty, pallet_case_qty,
  CASE WHEN pallet_case_qty <> 0 THEN CAST(shipped_qty AS DOUBLE) / pallet_case_qty END AS units_per_pallet
FROM stg_s"""

ORDER_VALUE_BANDS_SQL = RECONCILIATION_CTES + """
SELECT value_bucket, count(*) AS lines FROM (
  SELECT CASE WHEN v IS NULL THEN NULL WHEN v < 0 THEN 0 WHEN v >= 5000 THEN 11
              ELSE 1 + CAST(floor(v / 500) AS BIGINT) END AS value_bucket
  FROM (SELECT CAST(ordered_qty AS DECIMAL(19,0)) * unit_price AS v FROM stg_o))
GROUP BY value_bucket"""

_REST_HOST = ("replace(replace(replace(source_url, 'android-app://', ''), 'http://', ''), "
              "'https://', '')")
_REST_PATH = "replace(replace(source_url, 'http://', ''), 'https://', '')"

FILES_BY_SOURCE_HOST_SQL = f"""
SELECT split_part(split_part({_REST_HOST}, '/', 1), '?', 1) AS source_host, count(*) AS files
FROM landed_files GROUP BY 1"""

FILE_SOURCE_PATHS_SQL = f"""
SELECT file_id,
  CASE WHEN strpos({_REST_PATH}, '/') > 0
         THEN split_part(substring({_REST_PATH}, strpos({_REST_PATH}, '/') + 1), '?', 1)
       WHEN strpos({_REST_PATH}, '?') > 0 THEN ''
       ELSE {_REST_PATH} END AS source_path
FROM landed_files"""

FILE_SENDER_PARAMETER_SQL = """
SELECT file_id, p AS sender_param, sender_duns, p = sender_duns AS matches_manifest FROM (
  SELECT file_id, sender_duns, nullif(split_part(split_part(source_url, 'sender=', 2), '&', 1), '') AS p
  FROM landed_files)"""

_SENTINEL = "'_dbt_utils_surrogate_key_null_'"
ORDER_LINE_KEYS_SQL = f"""
SELECT po_number, line_number, upc_gtin,
  md5(coalesce(po_number, {_SENTINEL}) || '-' || coalesce(line_number, {_SENTINEL}) || '-'
      || coalesce(upc_gtin, {_SENTINEL})) AS order_line_key
FROM raw_850_purchase_orders"""

ORDER_LINE_GROSS_SQL = RECONCILIATION_CTES + """
SELECT po_number, line_number, line_value, allowance_charge_amt,
  coalesce(line_value, 0) + coalesce(allowance_charge_amt, 0) AS gross_amount
FROM (SELECT *, CAST(ordered_qty AS DECIMAL(19,0)) * unit_price AS line_value FROM stg_o)"""

FILES_PER_SENDER_PIVOT_SQL = """
SELECT sender_duns,
  sum(CASE WHEN doc_type = '850' THEN 1 ELSE 0 END) AS files_850,
  sum(CASE WHEN doc_type = '856' THEN 1 ELSE 0 END) AS files_856,
  sum(CASE WHEN doc_type = '810' THEN 1 ELSE 0 END) AS files_810
FROM landed_files GROUP BY sender_duns"""

ORDER_DATES_LONG_SQL = RECONCILIATION_CTES + """
SELECT po_number, line_number, 'po_date' AS field_name, strftime(po_date, '%Y-%m-%d') AS value FROM stg_o
UNION ALL
SELECT po_number, line_number, 'ship_date_requested', strftime(ship_date_requested, '%Y-%m-%d') FROM stg_o
UNION ALL
SELECT po_number, line_number, 'delivery_date_requested', strftime(delivery_date_requested, '%Y-%m-%d')
FROM stg_o"""


def _union_sql(tables_in_order: list[str]) -> str:
    order: list[str] = []
    for t in tables_in_order:
        for c in (*schemas.DOCUMENT_COLUMNS[t], "_file_id", "_loaded_at"):
            if c not in order:
                order.append(c)
    selects = []
    for t in tables_in_order:
        have = set(schemas.DOCUMENT_COLUMNS[t]) | {"_file_id", "_loaded_at"}
        cols = ", ".join(c if c in have else f"CAST(NULL AS VARCHAR) AS {c}" for c in order)
        selects.append(f"SELECT '{t}' AS _source_relation, {cols} FROM {t}")
    return "\nUNION ALL\n".join(selects)


ALL_DOCUMENT_LINES_SQL = _union_sql([schemas.ORDERS, schemas.SHIP_NOTICES, schemas.INVOICES])
RAW_TABLES_BY_PATTERN_SQL = _union_sql(sorted([schemas.ORDERS, schemas.SHIP_NOTICES, schemas.INVOICES]))

ORDERS_WITHOUT_LOAD_METADATA_SQL = "SELECT " + ", ".join(
    f"{c} AS src_{c}" for c in schemas.ORDER_COLUMNS) + " FROM raw_850_purchase_orders"

INVOICES_BLANK_TO_NULL_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" for c in schemas.INVOICE_COLUMNS) + ", _file_id, _loaded_at FROM raw_810_invoices"

TOP_ORDERED_GTINS_SQL = """
SELECT upc_gtin, count(*) AS n_rows FROM raw_850_purchase_orders WHERE upc_gtin IS NOT NULL
GROUP BY upc_gtin ORDER BY n_rows DESC, upc_gtin LIMIT 10"""

DAILY_DOCUMENT_VOLUME_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS date_day
             FROM range(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 DAY) t(d)),
o AS (SELECT {_date('po_date')} AS d, count(DISTINCT po_number) AS n FROM raw_850_purchase_orders
      WHERE po_number IS NOT NULL GROUP BY 1),
s AS (SELECT {_date('ship_date')} AS d, count(DISTINCT bol_shipment_number) AS n FROM raw_856_asn
      WHERE bol_shipment_number IS NOT NULL GROUP BY 1),
i AS (SELECT {_date('invoice_date')} AS d, count(DISTINCT invoice_number) AS n FROM raw_810_invoices
      WHERE invoice_number IS NOT NULL GROUP BY 1)
SELECT cal.date_day, coalesce(o.n, 0) AS orders, coalesce(s.n, 0) AS ship_notices, coalesce(i.n, 0) AS invoices
FROM cal LEFT JOIN o ON o.d = cal.date_day LEFT JOIN s ON s.d = cal.date_day LEFT JOIN i ON i.d = cal.date_day"""
