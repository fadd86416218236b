-- uses: current_versions, screening
SELECT company, reason, count(*) AS documents, CAST(coalesce(sum(coalesce(amount, 0)), 0) AS DECIMAL(38,4)) AS blocked_amount,
  count(DISTINCT party_id) AS parties
FROM decisions WHERE NOT allowed GROUP BY company, reason
