-- uses: current_versions

ov AS (SELECT customer_id, sum(grand_total) AS overdue_total FROM si WHERE status = 'Overdue' GROUP BY customer_id),
ot AS (SELECT customer_id, sum(grand_total) AS order_total FROM so WHERE docstatus = 1 GROUP BY customer_id),
r AS (
  SELECT c.customer_id, c.customer_name AS customer,
    (SELECT x.credit_limit FROM cl x WHERE x.customer_id = c.customer_id ORDER BY x.idx LIMIT 1) AS credit_limit,
    (SELECT x.credit_limit FROM ol x WHERE x.customer_id = c.customer_id ORDER BY x.idx LIMIT 1) AS overdue_limit,
    ot.order_total AS grand_total,
    ov.overdue_total * greatest(1, coalesce(len(c.credit_limits), 0)) * greatest(1, coalesce(len(c.overdue_limits), 0)) AS overdue_multiplied,
    ov.overdue_total AS overdue_once
  FROM customers c JOIN ov ON ov.customer_id = c.customer_id LEFT JOIN ot ON ot.customer_id = c.customer_id
)
SELECT customer_id, customer, CAST(credit_limit AS DECIMAL(18,4)) AS credit_limit, CAST(overdue_limit AS DECIMAL(18,4)) AS overdue_limit,
  CAST(grand_total AS DECIMAL(38,4)) AS grand_total, CAST(overdue_multiplied AS DECIMAL(38,4)) AS overdue,
  CAST(credit_limit - grand_total AS DECIMAL(38,4)) AS credit_balance, CAST(overdue_limit - overdue_multiplied AS DECIMAL(38,4)) AS overdue_balance
FROM r
