-- uses: current_versions, screening
SELECT doc_type, reason, bool_and(allowed) AS allowed, count(*) AS documents,
  CAST(coalesce(sum(coalesce(amount, 0)), 0) AS DECIMAL(38,4)) AS amount_total
FROM decisions GROUP BY doc_type, reason
