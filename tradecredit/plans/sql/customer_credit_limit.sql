-- uses: current_versions

pairs AS (SELECT customer_id, company, count(*) AS limit_rows FROM cl WHERE company IS NOT NULL GROUP BY customer_id, company)
SELECT p.customer_id, p.company,
  CAST(coalesce((SELECT x.credit_limit FROM cl x WHERE x.customer_id = p.customer_id AND x.company = p.company ORDER BY x.idx LIMIT 1), 0) AS DECIMAL(18,4)) AS credit_limit,
  CAST(p.limit_rows AS BIGINT) AS limit_rows
FROM pairs p
