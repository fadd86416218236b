-- uses: current_versions

x AS (SELECT customer_id, outstanding_amount, DATE '2026-07-01' - due_date AS days FROM si
      WHERE docstatus = 1 AND outstanding_amount > 0 AND due_date < DATE '2026-07-01' AND customer_id IS NOT NULL)
SELECT customer_id, CASE WHEN days <= 30 THEN '1-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE '90+' END AS bucket,
  CAST(sum(outstanding_amount) AS DECIMAL(38,4)) AS outstanding, count(*) AS invoices
FROM x GROUP BY ALL
