-- uses: current_versions

a AS (SELECT customer_id, sum(outstanding_amount) AS v FROM si WHERE docstatus = 1 AND outstanding_amount > 0 AND due_date < DATE '2026-07-01' AND customer_id IS NOT NULL GROUP BY customer_id),
b AS (SELECT customer_id, sum(coalesce(outstanding_amount, 0)) AS v FROM si WHERE status = 'Overdue' AND customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT customer_id, sum(grand_total) AS v FROM si WHERE status = 'Overdue' AND customer_id IS NOT NULL GROUP BY customer_id),
k AS (SELECT customer_id FROM a UNION SELECT customer_id FROM b UNION SELECT customer_id FROM c)
SELECT k.customer_id, CAST(a.v AS DECIMAL(38,4)) AS by_due_date, CAST(b.v AS DECIMAL(38,4)) AS by_status, CAST(c.v AS DECIMAL(38,4)) AS status_grand_total,
  NOT coalesce(a.v = b.v AND b.v = c.v, false) AS differs
FROM k LEFT JOIN a USING (customer_id) LEFT JOIN b USING (customer_id) LEFT JOIN c USING (customer_id)
