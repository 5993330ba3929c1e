"""Reference SQL (DuckDB dialect) stating what the payment jobs return."""

from __future__ import annotations

from edimatch.jobs.documents_sql import LATEST_INVOICE_LINES_SQL
from edimatch.jobs.reconciliation_sql import _date, _long, _money, _trim

_NUMBER = f"nullif(upper({_trim('invoice_number')}), '') AS invoice_number"

RECONCILE_PAYMENTS_SQL = f"""
WITH billed AS (
  SELECT {_NUMBER}, coalesce(sum(CAST({_long('item_qty')} AS DECIMAL(19,0)) * {_money('unit_price')}), 0) AS amount
  FROM ({LATEST_INVOICE_LINES_SQL}) GROUP BY 1),
paid AS (
  SELECT {_NUMBER}, coalesce(sum({_money('paid_amt')}), 0) AS amount, coalesce(sum({_money('discount_amt')}), 0) AS discount
  FROM (SELECT DISTINCT payment_number, payment_date, payee_duns, invoice_number, paid_amt, discount_amt FROM remittance_lines) GROUP BY 1),
both_sides AS (
  SELECT coalesce(b.invoice_number, p.invoice_number) AS invoice_number, b.amount IS NOT NULL AS is_billed, p.amount IS NOT NULL AS is_paid,
    coalesce(b.amount, 0) AS billed_amount, coalesce(p.amount, 0) AS paid_amount, coalesce(p.discount, 0) AS discount_amount
  FROM billed b FULL JOIN paid p ON b.invoice_number IS NOT DISTINCT FROM p.invoice_number)
SELECT invoice_number, billed_amount, paid_amount, discount_amount, billed_amount - paid_amount - discount_amount AS open_amount,
  CASE WHEN NOT is_billed THEN 'unknown_invoice' WHEN abs(billed_amount - paid_amount - discount_amount) <= 0.01 THEN 'settled'
       WHEN NOT is_paid THEN 'unpaid' WHEN billed_amount - paid_amount - discount_amount > 0 THEN 'short_paid' ELSE 'overpaid' END AS status
FROM both_sides"""


PAYABLES_AGING_MONTHLY_SQL = f"""
WITH billed AS (
  SELECT {_NUMBER}, coalesce(sum(CAST({_long('item_qty')} AS DECIMAL(19,0)) * {_money('unit_price')}), 0) AS amount,
    min({_date('invoice_date')}) AS day, min((SELECT min(supplier_duns) FROM product_catalog WHERE gtin = upc_gtin)) AS supplier_duns
  FROM ({LATEST_INVOICE_LINES_SQL}) GROUP BY 1),
paid AS (
  SELECT {_NUMBER}, coalesce({_date('payment_date')}, CAST(loaded AS DATE)) AS day,
    coalesce({_money('paid_amt')}, 0) + coalesce({_money('discount_amt')}, 0) AS amount
  FROM (SELECT payment_number, payment_date, payee_duns, invoice_number, paid_amt, discount_amt, min(_loaded_at) AS loaded
        FROM remittance_lines GROUP BY ALL)),
month_ends AS (SELECT last_day(unnest(generate_series(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH))) AS month_end),
balances AS (
  SELECT b.supplier_duns, month_end, month_end - b.day AS age, any_value(b.amount) - coalesce(sum(p.amount), 0) AS open_amount
  FROM billed b JOIN month_ends ON b.day <= month_end
    LEFT JOIN paid p ON p.invoice_number = b.invoice_number AND p.day <= month_end
  WHERE b.invoice_number IS NOT NULL GROUP BY b.invoice_number, b.supplier_duns, b.day, month_end)
SELECT supplier_duns, month_end, count(*) AS open_invoices, sum(open_amount) AS open_amount,
  coalesce(sum(open_amount) FILTER (WHERE age <= 30), 0) AS days_0_to_30,
  coalesce(sum(open_amount) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS days_31_to_60,
  coalesce(sum(open_amount) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS days_61_to_90,
  coalesce(sum(open_amount) FILTER (WHERE age > 90), 0) AS days_over_90
FROM balances WHERE abs(open_amount) > 0.01 GROUP BY 1, 2"""
