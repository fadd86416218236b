-- uses: current_versions

aged AS (
  SELECT w.*, DATE '2026-07-01' - p.due_date AS days
  FROM piw2 w JOIN pi p USING (doc_id)
  WHERE w.weight > 0 AND w.supplier_id IS NOT NULL AND w.outstanding_amount <> 0
)
SELECT supplier_id,
  CASE WHEN days > 90 THEN '90+' WHEN days > 60 THEN '61-90' WHEN days > 30 THEN '31-60' WHEN days > 0 THEN '1-30' ELSE 'not_due' END AS bucket,
  CAST(sum(outstanding_amount * weight) AS DECIMAL(38,4)) AS direct_billing,
  CAST(sum(outstanding_amount) AS DECIMAL(38,4)) AS outstanding,
  count(*) AS invoices
FROM aged GROUP BY ALL
