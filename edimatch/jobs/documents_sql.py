"""Reference SQL (DuckDB dialect) stating what the document-lifecycle jobs return."""

from __future__ import annotations

from edimatch import schemas
from edimatch.jobs.reconciliation_sql import (_PARSE, RECONCILIATION_CTES, STAGED_INVOICES_CTE, STAGED_ORDERS_CTE,
                                              STAGED_SHIP_NOTICES_CTE, _date, _long, _trim)

_DOCS = [(t, schemas.DOC_TYPE_OF_TABLE[t]) for t in (schemas.ORDERS, schemas.SHIP_NOTICES, schemas.INVOICES)]

_PER_FILE = "\nUNION ALL\n".join(
    f"SELECT '{code}' AS doc_type, _file_id AS file_id, count(*) AS loaded_rows, "
    f"min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at FROM {t} GROUP BY _file_id"
    for t, code in _DOCS)

LOAD_RAW_DOCUMENTS_SQL = f"""
WITH f AS ({_PER_FILE})
SELECT f.doc_type, f.file_id, f.loaded_rows, f.first_loaded_at, f.last_loaded_at,
  EXISTS (SELECT 1 FROM landed_files l WHERE l.file_id = f.file_id AND l.doc_type = f.doc_type) AS in_manifest
FROM f"""

RECONCILE_LANDED_FILES_SQL = f"""
WITH f AS ({_PER_FILE})
SELECT l.file_id, l.doc_type, l.file_name, l.control_line_count,
  coalesce(f.loaded_rows, 0) AS loaded_rows,
  CASE WHEN coalesce(f.loaded_rows, 0) = 0 THEN 'not_loaded'
       WHEN l.control_line_count IS NULL THEN 'unknown_count'
       WHEN l.control_line_count <> coalesce(f.loaded_rows, 0) THEN 'count_mismatch'
       ELSE 'ok' END AS status
FROM landed_files l LEFT JOIN f ON f.file_id = l.file_id AND f.doc_type = l.doc_type"""


def _redelivered(table: str, code: str) -> str:
    number = schemas.DOCUMENT_NUMBER[table]
    line = "to_json(struct_pack(" + ", ".join(schemas.DOCUMENT_COLUMNS[table]) + "))"
    return f"""
SELECT '{code}' AS doc_type, document_number, files, first_loaded_at, last_loaded_at, signatures > 1 AS revised
FROM (
  SELECT document_number, count(*) AS files, min(first_at) AS first_loaded_at, max(last_at) AS last_loaded_at,
    count(DISTINCT signature) AS signatures
  FROM (
    SELECT {number} AS document_number, _file_id, min(_loaded_at) AS first_at, max(_loaded_at) AS last_at,
      list_sort(list(DISTINCT {line})) AS signature
    FROM {table} WHERE {number} IS NOT NULL GROUP BY {number}, _file_id)
  GROUP BY document_number)
WHERE files > 1"""


REDELIVERED_DOCUMENTS_SQL = "\nUNION ALL\n".join(_redelivered(t, c) for t, c in _DOCS)


def _latest(table: str, keys: list[str]) -> str:
    cols = schemas.DOCUMENT_COLUMNS[table]
    order = ", ".join(["_loaded_at DESC", "_file_id DESC"] + [f"{c} DESC NULLS LAST" for c in cols])
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS rn
  FROM {table} WHERE {not_null})
WHERE rn = 1"""


LATEST_PO_LINES_SQL = _latest(schemas.ORDERS, ["po_number", "line_number"])
LATEST_ASN_LINES_SQL = _latest(schemas.SHIP_NOTICES, ["bol_shipment_number", "line_number"])
LATEST_INVOICE_LINES_SQL = _latest(schemas.INVOICES, ["invoice_number", "line_number"])

LATE_ARRIVING_DOCUMENTS_SQL = f"""
SELECT * FROM (
  SELECT doc_type, document_number, business_date, first_loaded_at,
    CAST(CAST(first_loaded_at AS DATE) - business_date AS BIGINT) AS days_late
  FROM (
    SELECT '856' AS doc_type, bol_shipment_number AS document_number,
      min({_date('ship_date')}) AS business_date, min(_loaded_at) AS first_loaded_at
    FROM raw_856_asn WHERE bol_shipment_number IS NOT NULL GROUP BY 2
    UNION ALL
    SELECT '810', invoice_number, min({_date('invoice_date')}), min(_loaded_at)
    FROM raw_810_invoices WHERE invoice_number IS NOT NULL GROUP BY 2))
WHERE days_late > 7"""

MISSING_ORDER_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT po_number, {_long('line_number')} AS n FROM raw_850_purchase_orders
           WHERE po_number IS NOT NULL AND {_long('line_number')} IS NOT NULL),
m AS (SELECT po_number, max(n) AS top FROM l GROUP BY po_number HAVING max(n) >= 1),
s AS (SELECT po_number, unnest(generate_series(1, top)) AS missing_line_number FROM m)
SELECT s.po_number, s.missing_line_number FROM s
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.po_number = s.po_number AND l.n = s.missing_line_number)"""


def _unparseable(table: str, code: str) -> str:
    parts = []
    for c, kind in schemas.TYPED_COLUMNS[table].items():
        parts.append(f"SELECT '{code}' AS doc_type, '{c}' AS column_name, {c} AS raw_value, count(*) AS n_rows "
                     f"FROM {table} WHERE {c} IS NOT NULL AND {_PARSE[kind](c)} IS NULL GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(_unparseable(t, c) for t, c in _DOCS)

_CHECK = " + ".join(f"TRY_CAST(substr(g, {i + 1}, 1) AS INTEGER) * {3 if i % 2 == 0 else 1}" for i in range(13))


def _gtins(source: str, col: str) -> str:
    return f"""
SELECT '{source}' AS source, g AS gtin,
  CASE WHEN NOT regexp_full_match(g, '[0-9]{{14}}') THEN 'format'
       WHEN TRY_CAST(substr(g, 14, 1) AS INTEGER) <> (10 - ({_CHECK}) % 10) % 10 THEN 'check_digit' END AS reason,
  n AS n_rows
FROM (SELECT {col} AS g, count(*) AS n FROM {source} WHERE {col} IS NOT NULL GROUP BY {col})"""


INVALID_GTINS_SQL = "SELECT * FROM (" + "\nUNION ALL\n".join(
    [_gtins(t, "upc_gtin") for t, _ in _DOCS] + [_gtins(schemas.PRODUCT_CATALOG, "gtin")]
) + ") WHERE reason IS NOT NULL"

DUPLICATE_BILLING_SQL = """
WITH i AS (
  SELECT DISTINCT * FROM (""" + RECONCILIATION_CTES + """
  SELECT * FROM stg_i) WHERE po_number IS NOT NULL AND line_number IS NOT NULL AND upc_gtin IS NOT NULL)
SELECT po_number, line_number, upc_gtin, count(DISTINCT invoice_number) AS invoice_count,
  sum(invoiced_qty) AS billed_qty, CAST(round(sum(invoiced_line_amount), 2) AS DECIMAL(38,2)) AS billed_amount
FROM i GROUP BY 1, 2, 3 HAVING count(DISTINCT invoice_number) > 1"""

PARTNER_VERSION_GAPS_SQL = """
WITH v AS (SELECT duns, valid_from AS f, coalesce(valid_to, DATE '9999-12-31') AS t FROM trading_partners
           WHERE valid_to IS NULL OR valid_to > valid_from),
ends AS (SELECT DISTINCT duns, t FROM v
         WHERE NOT EXISTS (SELECT 1 FROM v AS c WHERE c.duns = v.duns AND c.f <= v.t AND c.t > v.t)),
gaps AS (SELECT e.duns, e.t AS gap_start, min(v.f) AS gap_end FROM ends e JOIN v ON v.duns = e.duns AND v.f > e.t GROUP BY ALL)
SELECT duns, gap_start, gap_end, CAST(gap_end - gap_start AS BIGINT) AS gap_days FROM gaps"""

_NOTICE_PARSES = " AND ".join(f"({c} IS NULL OR {_PARSE[kind](c)} IS NOT NULL)"
                              for c, kind in schemas.TYPED_COLUMNS[schemas.SHIP_NOTICES].items())

SHIP_NOTICE_WITHOUT_INVOICE_SQL = f"""
WITH latest AS ({LATEST_ASN_LINES_SQL}),
n AS (SELECT bol_shipment_number, po_number, {_long('line_number')} AS line_number, upc_gtin, ship_to_duns,
        {_date('delivery_date')} AS actual_delivery_date, {_long('item_qty')} AS shipped_qty,
        {_PARSE['money']('unit_price')} AS unit_price
      FROM latest WHERE {_NOTICE_PARSES})
SELECT bol_shipment_number, po_number, line_number, upc_gtin, ship_to_duns, actual_delivery_date, shipped_qty,
  CAST(DATE '2026-01-15' - actual_delivery_date AS BIGINT) AS days_since_delivery,
  CAST(shipped_qty * unit_price AS DECIMAL(38, 9)) AS unbilled_amount
FROM n WHERE DATE '2026-01-15' - actual_delivery_date > 30 AND NOT EXISTS (
  SELECT 1 FROM raw_810_invoices i WHERE i.po_number = n.po_number AND {_long('i.line_number')} = n.line_number)"""


_SAME_LINE = "{0}.po_number = o.po_number AND {0}.line_number = o.line_number AND {0}.upc_gtin = o.upc_gtin"

ORDER_LINE_LEDGER_SQL = f"""
WITH latest_o AS ({LATEST_PO_LINES_SQL}), latest_s AS ({LATEST_ASN_LINES_SQL}), latest_i AS ({LATEST_INVOICE_LINES_SQL}),
{STAGED_ORDERS_CTE.replace("raw_850_purchase_orders", "latest_o")},
{STAGED_SHIP_NOTICES_CTE.replace("raw_856_asn", "latest_s")},
{STAGED_INVOICES_CTE.replace("raw_810_invoices", "latest_i")},
totals AS (SELECT po_number, line_number, upc_gtin, ship_to_duns, po_date, ordered_qty,
  coalesce((SELECT sum(shipped_qty) FROM stg_s s WHERE {_SAME_LINE.format("s")}), 0) AS shipped,
  coalesce((SELECT sum(shipped_qty) FROM stg_s s WHERE {_SAME_LINE.format("s")} AND actual_delivery_date IS NOT NULL), 0) AS delivered,
  coalesce((SELECT sum(invoiced_qty) FROM stg_i i WHERE {_SAME_LINE.format("i")}), 0) AS invoiced,
  coalesce((SELECT sum(invoiced_line_amount) FROM stg_i i WHERE {_SAME_LINE.format("i")}), 0) AS amount
  FROM stg_o o)
SELECT po_number, line_number, upc_gtin, ship_to_duns, po_date, ordered_qty, CAST(shipped AS BIGINT) AS shipped_qty,
  CAST(delivered AS BIGINT) AS delivered_qty, CAST(invoiced AS BIGINT) AS invoiced_qty, amount AS invoiced_amount,
  CAST(ordered_qty - shipped AS BIGINT) AS unshipped_qty, CAST(shipped - invoiced AS BIGINT) AS unbilled_qty
FROM totals"""

ARCHIVE_DOCUMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{code}' AS doc_type, CAST(_loaded_at AS DATE) AS load_date, count(DISTINCT _file_id) AS files, "
    f"count(*) AS archived_rows, 0 AS differing_rows FROM {t} GROUP BY 2" for t, code in _DOCS)

FEED_OUTAGES_SQL = """
WITH landed AS (SELECT DISTINCT doc_type, date_trunc('hour', CAST(landed_at AS TIMESTAMP)) AS h FROM landed_files),
watched AS (SELECT doc_type, unnest(generate_series(min(h), (SELECT max(h) FROM landed), INTERVAL 1 HOUR)) AS h
            FROM landed GROUP BY doc_type),
silent AS (SELECT *, h - row_number() OVER (PARTITION BY doc_type ORDER BY h) * INTERVAL 1 HOUR AS run
           FROM (SELECT * FROM watched EXCEPT SELECT * FROM landed))
SELECT doc_type, min(h) AS silent_from, max(h) + INTERVAL 1 HOUR AS silent_until, count(*) AS silent_hours
FROM silent GROUP BY doc_type, run"""

_LOOSE = f"""lower({_trim('po_number')}) AS po, ltrim(lower({_trim('line_number')}), '0') AS line,
  ltrim(lower({_trim('upc_gtin')}), '0') AS gtin"""

UNMATCHED_LINE_REASONS_SQL = f"""
WITH lines AS (
  SELECT '856' AS doc_type, bol_shipment_number AS document_number, po_number, line_number, upc_gtin FROM raw_856_asn
  UNION ALL SELECT '810', invoice_number, po_number, line_number, upc_gtin FROM raw_810_invoices),
unmatched AS (
  SELECT *, count(*) AS n_rows, {_LOOSE} FROM lines n WHERE NOT EXISTS (SELECT 1 FROM raw_850_purchase_orders o
    WHERE o.po_number = n.po_number AND o.line_number = n.line_number AND o.upc_gtin = n.upc_gtin) GROUP BY ALL),
known AS (SELECT DISTINCT {_LOOSE} FROM raw_850_purchase_orders)
SELECT doc_type, document_number, po_number, line_number, upc_gtin,
  CASE WHEN po_number IS NULL OR line_number IS NULL OR upc_gtin IS NULL THEN 'missing_key'
       WHEN EXISTS (SELECT 1 FROM known k WHERE k.po = u.po AND k.line = u.line AND k.gtin = u.gtin) THEN 'spelling'
       WHEN EXISTS (SELECT 1 FROM known k WHERE k.po = u.po AND k.line = u.line) THEN 'gtin_mismatch'
       WHEN EXISTS (SELECT 1 FROM known k WHERE k.po = u.po AND k.gtin = u.gtin) THEN 'line_mismatch'
       WHEN EXISTS (SELECT 1 FROM known k WHERE k.po = u.po) THEN 'not_on_order'
       ELSE 'unknown_order' END AS reason, n_rows
FROM unmatched u"""


_VALUES = [c for c in schemas.DOCUMENT_COLUMNS[schemas.ORDERS] if c not in ("po_number", "line_number")]
_LINE_LOADS = "PARTITION BY po_number, line_number ORDER BY _loaded_at"

ORDER_LINE_HISTORY_SQL = f"""
WITH seen AS ({_latest(schemas.ORDERS, ["po_number", "line_number", "_loaded_at"])}),
compared AS (SELECT *, row_number() OVER w AS nth, list_filter([{", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _VALUES)}], lambda c: c IS NOT NULL) AS changed
  FROM seen WINDOW w AS ({_LINE_LOADS}))
SELECT po_number, line_number, row_number() OVER w AS version, _loaded_at AS valid_from, lead(_loaded_at) OVER w AS valid_to,
  CASE WHEN nth = 1 THEN [] ELSE changed END AS changed_columns, {", ".join(_VALUES)}
FROM compared WHERE nth = 1 OR len(changed) > 0 WINDOW w AS ({_LINE_LOADS})"""
