"""Reference SQL (DuckDB dialect) stating what the exact scorecard jobs return."""

from __future__ import annotations

from edimatch.jobs.documents_sql import LATEST_ASN_LINES_SQL, LATEST_PO_LINES_SQL
from edimatch.jobs.reconciliation_sql import (PERFECT_ORDERS_SQL, RECONCILIATION_CTES, STAGED_ORDERS_CTE,
                                              STAGED_SHIP_NOTICES_CTE, _date, _trim)

SHIP_TO_OTIF_MONTHLY_SQL = RECONCILIATION_CTES + """,
g AS (SELECT ship_to_duns, CAST(date_trunc('month', po_date) AS DATE) AS order_month, po_number, is_otif
      FROM m3),
per_order AS (SELECT ship_to_duns, order_month, po_number, bool_and(is_otif) AS ok FROM g
              WHERE po_number IS NOT NULL GROUP BY ALL)
SELECT ship_to_duns, order_month, count(*) AS lines, count(*) FILTER (WHERE is_otif) AS otif_lines,
  count(DISTINCT po_number) AS orders,
  (SELECT count(*) FROM per_order p WHERE p.ok AND p.ship_to_duns IS NOT DISTINCT FROM g.ship_to_duns
     AND p.order_month IS NOT DISTINCT FROM g.order_month) AS otif_orders,
  CASE WHEN count(DISTINCT po_number) > 0 THEN
    (SELECT count(*) FROM per_order p WHERE p.ok AND p.ship_to_duns IS NOT DISTINCT FROM g.ship_to_duns
       AND p.order_month IS NOT DISTINCT FROM g.order_month) / count(DISTINCT po_number) END AS otif_rate
FROM g GROUP BY ship_to_duns, order_month"""

SUPPLIER_SCORECARD_MONTHLY_SQL = RECONCILIATION_CTES + """,
a AS (SELECT c.supplier_duns, CAST(date_trunc('month', m.po_date) AS DATE) AS order_month,
        count(*) AS lines, count(*) FILTER (WHERE m.is_otif) AS otif_lines,
        coalesce(sum(m.ordered_qty), 0) AS oq, coalesce(sum(m.shipped_qty), 0) AS sq
      FROM m3 m LEFT JOIN product_catalog c ON c.gtin = m.upc_gtin GROUP BY ALL),
b AS (SELECT c.supplier_duns, CAST(date_trunc('month', m.po_date) AS DATE) AS order_month,
        count(*) AS invoice_lines, count(*) FILTER (WHERE m.is_invoice_matched = false) AS mism,
        coalesce(sum(m.price_discrepancy_amt), 0) AS amt
      FROM m4 m LEFT JOIN product_catalog c ON c.gtin = m.upc_gtin GROUP BY ALL)
SELECT coalesce(a.supplier_duns, b.supplier_duns) AS supplier_duns,
  coalesce(a.order_month, b.order_month) AS order_month,
  coalesce(a.lines, 0) AS lines, coalesce(a.otif_lines, 0) AS otif_lines,
  coalesce(a.oq, 0) AS ordered_qty, coalesce(a.sq, 0) AS shipped_qty,
  round(CASE WHEN coalesce(a.oq, 0) <> 0 THEN CAST(a.sq AS DOUBLE) / a.oq END * 100.0, 2) AS fill_rate_pct,
  coalesce(b.invoice_lines, 0) AS invoice_lines, coalesce(b.mism, 0) AS mismatched_invoice_lines,
  CAST(coalesce(b.amt, 0) AS DECIMAL(38,2)) AS price_discrepancy_amt
FROM a FULL JOIN b ON a.supplier_duns IS NOT DISTINCT FROM b.supplier_duns
  AND a.order_month IS NOT DISTINCT FROM b.order_month"""

SUPPLIER_TO_DC_LANES_SQL = RECONCILIATION_CTES + """,
coords AS (
  SELECT duns, latitude AS lat, longitude AS lon FROM (
    SELECT *, row_number() OVER (PARTITION BY duns ORDER BY valid_from DESC, partner_id) AS rn
    FROM trading_partners WHERE valid_to IS NULL AND latitude IS NOT NULL AND longitude IS NOT NULL)
  WHERE rn = 1),
lanes AS (
  SELECT c.supplier_duns, o.ship_to_duns, count(*) AS order_lines
  FROM stg_o o JOIN product_catalog c ON c.gtin = o.upc_gtin
  WHERE o.ship_to_duns IS NOT NULL AND c.supplier_duns IS NOT NULL GROUP BY ALL)
SELECT l.supplier_duns, l.ship_to_duns, l.order_lines,
  2 * 3961 * asin(sqrt(pow(sin(radians(d.lat - s.lat) / 2), 2)
    + cos(radians(s.lat)) * cos(radians(d.lat)) * pow(sin(radians(d.lon - s.lon) / 2), 2))) * 1.60934
    AS distance_km
FROM lanes l LEFT JOIN coords s ON s.duns = l.supplier_duns LEFT JOIN coords d ON d.duns = l.ship_to_duns"""

ORDER_LINES_WITH_PARTNER_VERSION_SQL = RECONCILIATION_CTES + f""",
picked AS (
  SELECT o.po_number, o.line_number, o.ship_to_duns, o.po_date, o.ship_to_name,
    (SELECT p.partner_id FROM trading_partners p
      WHERE p.duns = o.ship_to_duns AND p.valid_from <= o.po_date
        AND (p.valid_to IS NULL OR o.po_date < p.valid_to)
      ORDER BY p.valid_from DESC, p.partner_id LIMIT 1) AS partner_id
  FROM stg_o o)
SELECT k.po_number, k.line_number, k.ship_to_duns, k.po_date, k.partner_id,
  {_trim('p.partner_name')} AS partner_name,
  lower(k.ship_to_name) <> lower({_trim('p.partner_name')}) AS name_differs
FROM picked k LEFT JOIN trading_partners p ON p.partner_id = k.partner_id"""

SUPPLIER_PRICE_DRIFT_SQL = RECONCILIATION_CTES + """
SELECT c.supplier_duns, CAST(date_trunc('month', i.invoice_date) AS DATE) AS invoice_month,
  count(*) AS invoice_lines,
  count(*) FILTER (WHERE i.invoiced_unit_price IS NOT NULL AND c.list_price IS NOT NULL) AS priced_lines,
  count(*) FILTER (WHERE i.invoiced_unit_price > c.list_price) AS lines_above_list,
  avg(CASE WHEN c.list_price > 0 THEN CAST(i.invoiced_unit_price AS DOUBLE) / CAST(c.list_price AS DOUBLE) END)
    AS avg_price_ratio,
  CAST(coalesce(round(sum(CASE WHEN i.invoiced_unit_price > c.list_price
    THEN (i.invoiced_unit_price - c.list_price) * CAST(i.invoiced_qty AS DECIMAL(19,0)) END), 2), 0)
    AS DECIMAL(38,2)) AS over_list_amount
FROM stg_i i JOIN product_catalog c ON c.gtin = i.upc_gtin
GROUP BY 1, 2"""

ORDER_CYCLE_TIMES_SQL = RECONCILIATION_CTES + """,
o AS (SELECT po_number, min(po_date) AS po_date FROM stg_o WHERE po_number IS NOT NULL GROUP BY 1),
s AS (SELECT po_number, min(actual_ship_date) AS fs, min(actual_delivery_date) AS fd FROM stg_s
      WHERE po_number IS NOT NULL GROUP BY 1),
i AS (SELECT po_number, min(invoice_date) AS fi FROM stg_i WHERE po_number IS NOT NULL GROUP BY 1)
SELECT o.po_number, o.po_date, s.fs AS first_ship_date, s.fd AS first_delivery_date, i.fi AS first_invoice_date,
  CAST(s.fs - o.po_date AS BIGINT) AS days_to_ship, CAST(s.fd - o.po_date AS BIGINT) AS days_to_deliver,
  CAST(i.fi - o.po_date AS BIGINT) AS days_to_invoice
FROM o LEFT JOIN s ON s.po_number = o.po_number LEFT JOIN i ON i.po_number = o.po_number"""

OPEN_ORDER_BACKLOG_SQL = f"""
WITH latest_o AS ({LATEST_PO_LINES_SQL}), latest_s AS ({LATEST_ASN_LINES_SQL}),
{STAGED_ORDERS_CTE.replace("raw_850_purchase_orders", "latest_o")},
{STAGED_SHIP_NOTICES_CTE.replace("raw_856_asn", "latest_s")},
w AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-02-23', INTERVAL 7 DAY)) AS DATE) AS week_start),
o AS (SELECT row_number() OVER () AS id, * FROM stg_o WHERE po_date IS NOT NULL AND ordered_qty > 0),
q AS (SELECT o.id, o.ship_to_duns, w.week_start, o.po_date, greatest(0, any_value(o.ordered_qty)
        - coalesce(sum(s.shipped_qty) FILTER (WHERE s.actual_ship_date <= w.week_start + 6), 0)) AS qty
      FROM w JOIN o ON o.po_date <= w.week_start + 6
      LEFT JOIN stg_s s ON s.po_number = o.po_number AND s.line_number = o.line_number AND s.upc_gtin = o.upc_gtin
      GROUP BY ALL)
SELECT ship_to_duns, week_start, count(*) AS open_lines, CAST(sum(qty) AS BIGINT) AS open_qty,
  CAST(sum(qty * (week_start + 6 - po_date)) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) AS mean_age_days
FROM q WHERE qty > 0 GROUP BY ALL"""


PRODUCT_ABC_CLASSES_SQL = f"""
WITH latest_o AS ({LATEST_PO_LINES_SQL}),
{STAGED_ORDERS_CTE.replace("raw_850_purchase_orders", "latest_o")},
p AS (SELECT upc_gtin, CAST(sum(ordered_qty * unit_price) AS DECIMAL(38,9)) AS ordered_value FROM stg_o
      WHERE upc_gtin IS NOT NULL GROUP BY 1 HAVING sum(ordered_qty * unit_price) > 0),
r AS (SELECT *, row_number() OVER best AS value_rank, sum(ordered_value) OVER best AS through, sum(ordered_value) OVER () AS total
      FROM p WINDOW best AS (ORDER BY ordered_value DESC, upc_gtin))
SELECT upc_gtin, ordered_value, value_rank, CAST(through AS DOUBLE) / CAST(total AS DOUBLE) AS cumulative_share,
  CASE WHEN (through - ordered_value) * 5 < total * 4 THEN 'A' WHEN (through - ordered_value) * 20 < total * 19 THEN 'B'
       ELSE 'C' END AS abc_class
FROM r"""


def _before_close(table: str) -> str:
    return f"""timely_{table[4:]} AS (SELECT t.* FROM {table} t JOIN m ON m.po_number = t.po_number
  WHERE CAST(t._loaded_at AS TIMESTAMP) < m.order_month + INTERVAL 2 MONTH)"""


KPI_RESTATEMENTS_SQL = f"""
WITH m AS (SELECT po_number, CAST(date_trunc('month', min({_date('po_date')})) AS DATE) AS order_month
           FROM raw_850_purchase_orders WHERE po_number IS NOT NULL GROUP BY 1 HAVING order_month IS NOT NULL),
{_before_close("raw_850_purchase_orders")}, {_before_close("raw_856_asn")}, {_before_close("raw_810_invoices")},
now AS (SELECT po_number, is_perfect_order AS flag, true AS found FROM ({PERFECT_ORDERS_SQL})),
reported AS (SELECT po_number, is_perfect_order AS flag, true AS found FROM ({PERFECT_ORDERS_SQL.replace("raw_8", "timely_8")})),
c AS (SELECT order_month, count(r.found) AS reported_orders, count(*) FILTER (WHERE r.flag) AS reported_perfect,
        count(n.found) AS current_orders, count(*) FILTER (WHERE n.flag) AS current_perfect,
        count(*) FILTER (WHERE r.flag IS DISTINCT FROM n.flag OR r.found IS DISTINCT FROM n.found) AS changed_orders
      FROM m LEFT JOIN reported r ON r.po_number = m.po_number LEFT JOIN now n ON n.po_number = m.po_number GROUP BY 1)
SELECT order_month, reported_orders, reported_perfect,
  CASE WHEN reported_orders > 0 THEN reported_perfect / reported_orders END AS reported_rate, current_orders, current_perfect,
  CASE WHEN current_orders > 0 THEN current_perfect / current_orders END AS current_rate, changed_orders
FROM c"""
