-- uses: current_versions

pairs AS (SELECT DISTINCT customer_id, company FROM ol),
amt AS (
  SELECT p.customer_id, p.company,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = p.customer_id AND si.docstatus = 1
              AND si.outstanding_amount > 0 AND si.due_date < DATE '2026-07-01'), 0) AS overdue_amount
  FROM pairs p
),
chk AS (
  SELECT a.*,
    (SELECT coalesce(x.credit_limit, 0) FROM ol x WHERE x.customer_id = a.customer_id AND x.company IS NOT DISTINCT FROM a.company
       AND coalesce(x.credit_limit, 0) <= a.overdue_amount ORDER BY x.idx LIMIT 1) AS breached_limit
  FROM amt a
)
SELECT customer_id, company, CAST(overdue_amount AS DECIMAL(38,4)) AS overdue_amount, breached_limit IS NOT NULL AS breached,
  CAST(breached_limit AS DECIMAL(18,4)) AS breached_limit
FROM chk
