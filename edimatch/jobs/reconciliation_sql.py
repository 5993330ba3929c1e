"""Reference SQL (DuckDB dialect) stating what the reconciliation jobs return.

Each constant is one SELECT over the raw tables registered as views under their
own names. The tests compare the Spark jobs with these statements.
"""

from __future__ import annotations


def _date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({c} AS DATE) END)"


def _long(c: str) -> str:
    return f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN try_cast({c} AS BIGINT) END)"


def _money(c: str) -> str:
    return (f"(CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.[0-9]{{1,9}})?') "
            f"THEN try_cast({c} AS DECIMAL(18,9)) END)")


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+|[\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+$', '', 'g')"


_PARSE = {"date": _date, "int": _long, "money": _money}


def _clean(cols: dict[str, str]) -> str:
    return " AND ".join(f"({c} IS NULL OR {_PARSE[k](c)} IS NOT NULL)" for c, k in cols.items())


STAGED_ORDERS_CTE = f"""
stg_o AS (
  SELECT *,
    ordered_qty > 0 AS is_valid_qty,
    unit_price >= 0 AS is_valid_price,
    ship_date_requested >= po_date AS is_valid_ship_date,
    delivery_date_requested >= ship_date_requested AS is_valid_delivery_date
  FROM (
    SELECT po_number, {_long('line_number')} AS line_number, {_date('po_date')} AS po_date,
      {_date('ship_date')} AS ship_date_requested, {_date('delivery_date')} AS delivery_date_requested,
      ship_to_duns, {_trim('ship_to_name')} AS ship_to_name, upc_gtin,
      {_trim('product_desc')} AS product_desc, {_long('item_qty')} AS ordered_qty,
      {_money('unit_price')} AS unit_price,
      coalesce({_money('allowance_charge_amt')}, CAST(0 AS DECIMAL(18,9))) AS allowance_charge_amt
    FROM raw_850_purchase_orders
    WHERE {_clean({'po_date': 'date', 'ship_date': 'date', 'delivery_date': 'date',
                   'line_number': 'int', 'item_qty': 'int', 'unit_price': 'money',
                   'allowance_charge_amt': 'money'})}
  )
)"""

STAGED_SHIP_NOTICES_CTE = f"""
stg_s AS (
  SELECT *,
    shipped_qty > 0 AS is_valid_qty,
    unit_price >= 0 AS is_valid_price,
    actual_delivery_date >= actual_ship_date AS is_valid_delivery_sequence
  FROM (
    SELECT bol_shipment_number, po_number, {_long('line_number')} AS line_number,
      {_date('ship_date')} AS actual_ship_date, {_date('delivery_date')} AS actual_delivery_date,
      ship_to_duns, upc_gtin, {_long('item_qty')} AS shipped_qty, {_money('unit_price')} AS unit_price,
      coalesce({_long('pallet_case_qty')}, 0) AS pallet_case_qty
    FROM raw_856_asn
    WHERE {_clean({'ship_date': 'date', 'delivery_date': 'date', 'line_number': 'int',
                   'item_qty': 'int', 'pallet_case_qty': 'int', 'unit_price': 'money'})}
  )
)"""

STAGED_INVOICES_CTE = f"""
stg_i AS (
  SELECT invoice_number, po_number, line_number, invoice_date, po_date_on_invoice,
    ship_date_on_invoice, vendor_name, upc_gtin, product_desc, invoiced_qty, invoiced_unit_price,
    allowance_charge_amt,
    CAST(CAST(invoiced_qty AS DECIMAL(19,0)) * invoiced_unit_price AS DECIMAL(38,9)) AS invoiced_line_amount,
    invoiced_qty > 0 AS is_valid_qty,
    invoiced_unit_price >= 0 AS is_valid_price,
    invoice_date >= po_date_on_invoice AS is_valid_invoice_date
  FROM (
    SELECT invoice_number, po_number, {_long('line_number')} AS line_number,
      {_date('invoice_date')} AS invoice_date, {_date('po_date')} AS po_date_on_invoice,
      {_date('ship_date')} AS ship_date_on_invoice, {_trim('vendor_name')} AS vendor_name, upc_gtin,
      {_trim('product_desc')} AS product_desc, {_long('item_qty')} AS invoiced_qty,
      {_money('unit_price')} AS invoiced_unit_price,
      coalesce({_money('allowance_charge_amt')}, CAST(0 AS DECIMAL(18,9))) AS allowance_charge_amt
    FROM raw_810_invoices
    WHERE {_clean({'invoice_date': 'date', 'po_date': 'date', 'ship_date': 'date',
                   'line_number': 'int', 'item_qty': 'int', 'unit_price': 'money',
                   'allowance_charge_amt': 'money'})}
  )
)"""

SHIPMENT_MATCH_CTE = """
m1 AS (
  SELECT o.po_number, o.line_number, o.upc_gtin, o.product_desc, o.ordered_qty,
    o.unit_price AS po_unit_price, o.ship_date_requested, o.delivery_date_requested,
    o.ship_to_duns, o.ship_to_name, o.po_date, s.bol_shipment_number, s.shipped_qty,
    s.actual_ship_date, s.actual_delivery_date, s.pallet_case_qty,
    CASE WHEN o.ordered_qty <> 0 THEN CAST(s.shipped_qty AS DOUBLE) / CAST(o.ordered_qty AS DOUBLE) END
      AS fill_rate_pct,
    s.actual_ship_date <= o.ship_date_requested AS is_shipped_on_time,
    s.actual_delivery_date <= o.delivery_date_requested AS is_delivered_on_time
  FROM stg_o o LEFT JOIN stg_s s
    ON o.po_number = s.po_number AND o.line_number = s.line_number AND o.upc_gtin = s.upc_gtin
),
m1x AS (
  SELECT *, (fill_rate_pct = 1.0) AND is_shipped_on_time AND is_delivered_on_time AS is_otif FROM m1
)"""

INVOICE_MATCH_CTE = """
m2 AS (
  SELECT i.invoice_number, i.invoice_date, i.line_number, i.upc_gtin, i.product_desc, i.vendor_name,
    o.po_number, o.po_date, o.ordered_qty, i.invoiced_qty, o.unit_price AS po_unit_price,
    i.invoiced_unit_price, i.invoiced_line_amount,
    i.invoiced_unit_price - o.unit_price AS price_variance,
    i.invoiced_qty - o.ordered_qty AS qty_variance,
    abs(i.invoiced_unit_price - o.unit_price) > 0.01 AS has_price_discrepancy,
    (i.invoiced_qty - o.ordered_qty) <> 0 AS has_qty_discrepancy
  FROM stg_i i LEFT JOIN stg_o o
    ON i.po_number = o.po_number AND i.line_number = o.line_number AND i.upc_gtin = o.upc_gtin
),
m2x AS (
  SELECT *, NOT has_price_discrepancy AND NOT has_qty_discrepancy AS is_invoice_matched FROM m2
)"""

OTIF_LINES_CTE = """
m3 AS (
  SELECT po_number, line_number, upc_gtin, product_desc, ship_to_duns, ship_to_name, po_date,
    ship_date_requested, actual_ship_date, delivery_date_requested, actual_delivery_date,
    ordered_qty, shipped_qty, round(fill_rate_pct * 100.0, 2) AS fill_rate_pct,
    is_shipped_on_time, is_delivered_on_time, is_otif,
    CAST(actual_ship_date - ship_date_requested AS BIGINT) AS ship_date_variance_days,
    CAST(actual_delivery_date - delivery_date_requested AS BIGINT) AS delivery_date_variance_days
  FROM m1x
)"""

THREE_WAY_CTE = """
m4 AS (
  SELECT m.invoice_number, m.invoice_date, m.po_number, m.po_date, m.line_number, m.upc_gtin,
    m.product_desc, m.vendor_name, m.ordered_qty, s.shipped_qty, m.invoiced_qty, m.po_unit_price,
    m.invoiced_unit_price, m.invoiced_line_amount, m.price_variance, m.has_price_discrepancy,
    m.invoiced_qty - s.shipped_qty AS qty_variance,
    (m.invoiced_qty - s.shipped_qty) <> 0 AS has_qty_discrepancy,
    NOT m.has_price_discrepancy AND NOT ((m.invoiced_qty - s.shipped_qty) <> 0) AS is_invoice_matched,
    CAST(round(m.price_variance * CAST(m.invoiced_qty AS DECIMAL(18,0)), 2) AS DECIMAL(38,2))
      AS price_discrepancy_amt
  FROM m2x m LEFT JOIN (SELECT po_number, line_number, upc_gtin, shipped_qty FROM stg_s) s
    ON m.po_number = s.po_number AND m.line_number = s.line_number AND m.upc_gtin = s.upc_gtin
)"""

FULFILMENT_CTE = """
a1 AS (
  SELECT po_number, count(*) AS total_lines,
    CAST(sum(ordered_qty) AS BIGINT) AS total_ordered_qty,
    CAST(sum(shipped_qty) AS BIGINT) AS total_shipped_qty,
    round(CASE WHEN sum(ordered_qty) <> 0
          THEN CAST(sum(shipped_qty) AS DOUBLE) / CAST(sum(ordered_qty) AS DOUBLE) END * 100.0, 2)
      AS po_fill_rate_pct,
    bool_and(is_otif) AS is_po_otif,
    bool_and(is_shipped_on_time) AS is_po_shipped_on_time,
    bool_and(is_delivered_on_time) AS is_po_delivered_on_time,
    min(actual_ship_date) AS first_ship_date,
    max(actual_delivery_date) AS last_delivery_date
  FROM m3 GROUP BY po_number
)"""

BILLING_CTE = """
a2 AS (
  SELECT po_number,
    CAST(round(sum(invoiced_line_amount), 2) AS DECIMAL(38,2)) AS total_invoiced_amt,
    CAST(round(sum(price_discrepancy_amt), 2) AS DECIMAL(38,2)) AS total_price_discrepancy_amt,
    bool_and(is_invoice_matched) AS is_po_invoice_matched,
    count(*) FILTER (WHERE has_price_discrepancy) AS lines_with_price_discrepancy,
    count(*) FILTER (WHERE has_qty_discrepancy) AS lines_with_qty_discrepancy
  FROM m4 GROUP BY po_number
)"""

PERFECT_CTE = """
a3 AS (
  SELECT a1.*, a2.total_invoiced_amt, a2.total_price_discrepancy_amt, a2.is_po_invoice_matched,
    a2.lines_with_price_discrepancy, a2.lines_with_qty_discrepancy,
    a1.is_po_otif AND a2.is_po_invoice_matched AS is_perfect_order
  FROM a1 LEFT JOIN a2 ON a1.po_number = a2.po_number
)"""

_ALL = ",".join([STAGED_ORDERS_CTE, STAGED_SHIP_NOTICES_CTE, STAGED_INVOICES_CTE, SHIPMENT_MATCH_CTE,
                 INVOICE_MATCH_CTE, OTIF_LINES_CTE, THREE_WAY_CTE, FULFILMENT_CTE, BILLING_CTE,
                 PERFECT_CTE])
RECONCILIATION_CTES = "WITH " + _ALL


def _over_model(select: str) -> str:
    return f"{RECONCILIATION_CTES}\n{select}"


STAGED_ORDERS_SQL = _over_model("SELECT * FROM stg_o")
STAGED_SHIP_NOTICES_SQL = _over_model("SELECT * FROM stg_s")
STAGED_INVOICES_SQL = _over_model("SELECT * FROM stg_i")
SHIPMENT_MATCH_SQL = _over_model("SELECT * FROM m1x")
INVOICE_MATCH_SQL = _over_model(
    "SELECT invoice_number, invoice_date, line_number, upc_gtin, product_desc, vendor_name, po_number, "
    "po_date, ordered_qty, invoiced_qty, po_unit_price, invoiced_unit_price, invoiced_line_amount, "
    "price_variance, qty_variance, has_price_discrepancy, has_qty_discrepancy, is_invoice_matched "
    "FROM m2x")
OTIF_LINES_SQL = _over_model("SELECT * FROM m3")
THREE_WAY_MATCH_SQL = _over_model("SELECT * FROM m4")
ORDER_FULFILMENT_SQL = _over_model("SELECT * FROM a1")
ORDER_BILLING_SQL = _over_model("SELECT * FROM a2")
PERFECT_ORDERS_SQL = _over_model("SELECT * FROM a3")
PERFECT_ORDER_RATE_SQL = _over_model(
    "SELECT count(*) AS total_orders, count(*) FILTER (WHERE is_perfect_order) AS perfect_orders, "
    "CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_perfect_order)) / count(*) END "
    "AS perfect_order_rate FROM a3")
OTIF_RATE_BY_ORDER_SQL = _over_model(
    "SELECT count(*) AS total_orders, count(*) FILTER (WHERE is_po_otif) AS otif_orders, "
    "CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_po_otif)) / count(*) END AS otif_rate "
    "FROM a1")
OTIF_RATE_BY_LINE_SQL = _over_model(
    "SELECT count(*) AS total_lines, count(*) FILTER (WHERE is_otif) AS otif_lines, "
    "CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_otif)) / count(*) END AS otif_line_rate "
    "FROM m3")
INVOICE_DISCREPANCY_RATE_SQL = _over_model(
    "SELECT total_lines, p AS price_discrepancy_lines, q AS qty_discrepancy_lines, "
    "a AS any_discrepancy_lines, CASE WHEN total_lines > 0 THEN p / total_lines END AS price_discrepancy_share, "
    "CASE WHEN total_lines > 0 THEN q / total_lines END AS qty_discrepancy_share, "
    "CASE WHEN total_lines > 0 THEN a / total_lines END AS any_discrepancy_share FROM ("
    "SELECT count(*) AS total_lines, count(*) FILTER (WHERE has_price_discrepancy) AS p, "
    "count(*) FILTER (WHERE has_qty_discrepancy) AS q, "
    "count(*) FILTER (WHERE has_price_discrepancy OR has_qty_discrepancy) AS a FROM m4)")
AUDIT_OVERSHIPMENTS_SQL = _over_model(
    "SELECT po_number, line_number, fill_rate_pct FROM m1x WHERE fill_rate_pct > 1.0")
AUDIT_NEGATIVE_AMOUNTS_SQL = _over_model(
    "SELECT invoice_number, po_number, invoiced_line_amount FROM stg_i WHERE invoiced_line_amount < 0")
AUDIT_UNDERBILLING_SQL = _over_model(
    "SELECT invoice_number, po_number, price_variance, has_price_discrepancy FROM m4 "
    "WHERE has_price_discrepancy AND price_variance <= 0")


def _not_null_tests(relation: str, cte: str, cols: tuple[str, ...]) -> list[str]:
    return [f"SELECT '{relation}.not_null_{c}' AS test_name, count(*) FILTER (WHERE {c} IS NULL) AS failures "
            f"FROM {cte}" for c in cols]


_DATA_TESTS = (
    _not_null_tests("stg_850", "stg_o", ("po_number", "line_number", "upc_gtin", "ordered_qty", "unit_price",
                                         "po_date"))
    + ["SELECT 'stg_850.unique_po_number_line_number', count(*) FROM (SELECT po_number, line_number FROM stg_o "
       "GROUP BY ALL HAVING count(*) > 1)"]
    + _not_null_tests("stg_856", "stg_s", ("bol_shipment_number", "shipped_qty", "actual_ship_date"))
    + _not_null_tests("stg_810", "stg_i", ("invoice_number", "invoiced_qty", "invoiced_unit_price"))
    + _not_null_tests("int_shipment", "m1x", ("is_otif", "fill_rate_pct"))
    + ["SELECT 'int_shipment.range_fill_rate_pct', count(*) FILTER (WHERE fill_rate_pct < 0 OR fill_rate_pct > 1) "
       "FROM m1x"]
    + _not_null_tests("int_invoice", "m2x", ("has_price_discrepancy", "is_invoice_matched"))
    + _not_null_tests("mart_otif", "m3", ("po_number", "is_otif"))
    + _not_null_tests("mart_invoice", "m4", ("invoice_number", "is_invoice_matched"))
    + _not_null_tests("mart_perfect", "a3", ("po_number", "is_perfect_order"))
    + ["SELECT 'mart_perfect.unique_po_number', count(*) FROM (SELECT po_number FROM a3 WHERE po_number IS NOT NULL "
       "GROUP BY ALL HAVING count(*) > 1)",
       "SELECT 'audit.overshipments', count(*) FROM m1x WHERE fill_rate_pct > 1.0",
       "SELECT 'audit.negative_amounts', count(*) FROM stg_i WHERE invoiced_line_amount < 0",
       "SELECT 'audit.underbilling', count(*) FROM m4 WHERE has_price_discrepancy AND price_variance <= 0"]
)

DATA_TEST_REPORT_SQL = _over_model(
    "SELECT test_name, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n"
    + "\nUNION ALL\n".join(_DATA_TESTS) + ")")


def _failing(test: str, cte: str, where: str, document: str = "NULL", line: str = "line_number, upc_gtin") -> str:
    return f"SELECT '{test}' AS test_name, {document} AS document_number, po_number, {line} FROM {cte} WHERE {where}"


_NO_LINE = "NULL AS line_number, NULL AS upc_gtin"
_FAILING_ROWS = (
    [_failing(f"stg_850.not_null_{c}", "stg_o", f"{c} IS NULL")
     for c in ("po_number", "line_number", "upc_gtin", "ordered_qty", "unit_price", "po_date")]
    + [_failing(f"stg_856.not_null_{c}", "stg_s", f"{c} IS NULL", "bol_shipment_number")
       for c in ("bol_shipment_number", "shipped_qty", "actual_ship_date")]
    + [_failing(f"stg_810.not_null_{c}", "stg_i", f"{c} IS NULL", "invoice_number")
       for c in ("invoice_number", "invoiced_qty", "invoiced_unit_price")]
    + [_failing(f"int_shipment.not_null_{c}", "m1x", f"{c} IS NULL", "bol_shipment_number") for c in ("is_otif", "fill_rate_pct")]
    + [_failing(f"int_invoice.not_null_{c}", "m2x", f"{c} IS NULL", "invoice_number")
       for c in ("has_price_discrepancy", "is_invoice_matched")]
    + [_failing(f"mart_otif.not_null_{c}", "m3", f"{c} IS NULL") for c in ("po_number", "is_otif")]
    + [_failing(f"mart_invoice.not_null_{c}", "m4", f"{c} IS NULL", "invoice_number")
       for c in ("invoice_number", "is_invoice_matched")]
    + [_failing(f"mart_perfect.not_null_{c}", "a3", f"{c} IS NULL", line=_NO_LINE) for c in ("po_number", "is_perfect_order")]
    + [_failing("int_shipment.range_fill_rate_pct", "m1x", "fill_rate_pct < 0 OR fill_rate_pct > 1", "bol_shipment_number"),
       _failing("audit.overshipments", "m1x", "fill_rate_pct > 1.0", "bol_shipment_number"),
       _failing("audit.negative_amounts", "stg_i", "invoiced_line_amount < 0", "invoice_number"),
       _failing("audit.underbilling", "m4", "has_price_discrepancy AND price_variance <= 0", "invoice_number"),
       "SELECT 'stg_850.unique_po_number_line_number', NULL, po_number, line_number, upc_gtin FROM stg_o "
       "QUALIFY count(*) OVER (PARTITION BY po_number, line_number) > 1",
       f"SELECT 'mart_perfect.unique_po_number', NULL, po_number, {_NO_LINE} FROM a3 WHERE po_number IS NOT NULL "
       "QUALIFY count(*) OVER (PARTITION BY po_number) > 1"]
)

DATA_TEST_FAILING_ROWS_SQL = _over_model(
    "SELECT test_name, document_number, po_number, line_number, upc_gtin, count(*) AS failing_rows FROM (\n"
    + "\nUNION ALL\n".join(_FAILING_ROWS) + ") GROUP BY ALL")

_TESTED_TABLES = {"stg_850": "stg_o", "stg_856": "stg_s", "stg_810": "stg_i", "int_shipment": "m1x", "int_invoice": "m2x",
                  "mart_otif": "m3", "mart_invoice": "m4", "mart_perfect": "a3"}
_MART_TESTS = f"""
WITH tests AS (SELECT *, CASE test_name WHEN 'audit.overshipments' THEN 'int_shipment' WHEN 'audit.negative_amounts' THEN 'stg_810'
                         WHEN 'audit.underbilling' THEN 'mart_invoice' ELSE split_part(test_name, '.', 1) END AS relation
               FROM ({" UNION ALL ".join(_DATA_TESTS)})),
     sizes AS ({" UNION ALL ".join(f"SELECT '{r}' AS relation, count(*) AS tested_rows FROM {t}" for r, t in _TESTED_TABLES.items())}),
     judged AS (SELECT mart, test_name, tested_rows, failures,
                       CASE WHEN failures = 0 THEN 'pass' WHEN failures > 0.05 * tested_rows THEN 'error' ELSE 'warn' END AS status
                FROM tests JOIN sizes USING (relation) JOIN (VALUES
                  ('mart_otif', ['stg_850', 'stg_856', 'int_shipment', 'mart_otif']),
                  ('mart_invoice', ['stg_810', 'stg_850', 'stg_856', 'int_invoice', 'mart_invoice']),
                  ('mart_perfect', {list(_TESTED_TABLES)})) AS marts(mart, relations) ON list_contains(relations, relation))
SELECT *, bool_and(status <> 'error') OVER (PARTITION BY mart) AS released FROM judged"""
RELEASE_TESTED_MARTS_SQL = _over_model(f"SELECT * FROM ({_MART_TESTS})")
