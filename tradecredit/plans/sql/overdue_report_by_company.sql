-- uses: current_versions

ov AS (SELECT customer_id, company, sum(grand_total) AS overdue_total FROM si WHERE status = 'Overdue' AND company IS NOT NULL GROUP BY customer_id, company),
ot AS (SELECT customer_id, company, sum(grand_total) AS order_total FROM so WHERE docstatus = 1 AND company IS NOT NULL GROUP BY customer_id, company),
r AS (
  SELECT c.customer_id, ov.company, c.customer_name AS customer,
    (SELECT x.credit_limit FROM cl x WHERE x.customer_id = c.customer_id AND x.company = ov.company ORDER BY x.idx LIMIT 1) AS credit_limit,
    (SELECT x.credit_limit FROM ol x WHERE x.customer_id = c.customer_id AND x.company = ov.company ORDER BY x.idx LIMIT 1) AS overdue_limit,
    ot.order_total AS grand_total,
    ov.overdue_total
      * greatest(1, (SELECT count(*) FROM cl x WHERE x.customer_id = c.customer_id AND x.company = ov.company))
      * greatest(1, (SELECT count(*) FROM ol x WHERE x.customer_id = c.customer_id AND x.company = ov.company)) AS overdue
  FROM customers c JOIN ov ON ov.customer_id = c.customer_id
  LEFT JOIN ot ON ot.customer_id = c.customer_id AND ot.company = ov.company
)
SELECT customer_id, company, customer, CAST(credit_limit AS DECIMAL(18,4)) AS credit_limit, CAST(overdue_limit AS DECIMAL(18,4)) AS overdue_limit,
  CAST(grand_total AS DECIMAL(38,4)) AS grand_total, CAST(overdue AS DECIMAL(38,4)) AS overdue,
  CAST(credit_limit - grand_total AS DECIMAL(38,4)) AS credit_balance, CAST(overdue_limit - overdue AS DECIMAL(38,4)) AS overdue_balance
FROM r
