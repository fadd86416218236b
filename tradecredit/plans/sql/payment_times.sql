-- Days until each submitted invoice was paid, or for how long it has been open, and each group's unpaid share over time.
opened AS (SELECT doc_id, max(modified) AS at FROM sales_invoices WHERE NOT (docstatus = 1 AND outstanding_amount <= 0) GROUP BY doc_id),
timed AS (
  SELECT si.*, (SELECT any_value(customer_group) FROM customers c WHERE c.customer_id = si.customer_id) AS customer_group,
    greatest(0, date_diff('day', si.posting_date, CASE WHEN si.outstanding_amount > 0 THEN DATE '2026-07-01' ELSE (
      SELECT min(v.modified)::DATE FROM sales_invoices v LEFT JOIN opened o USING (doc_id)
      WHERE v.doc_id = si.doc_id AND (o.at IS NULL OR v.modified > o.at)) END)) AS age
  FROM si WHERE docstatus = 1 AND is_return = 0
),
steps AS (
  SELECT customer_group, age AS days, count(*) AS paid,
    (SELECT count(*) FROM timed a WHERE a.customer_group IS NOT DISTINCT FROM t.customer_group AND a.age >= t.age) AS at_risk
  FROM timed t WHERE outstanding_amount <= 0 GROUP BY customer_group, age
),
curve AS (
  SELECT customer_group, days, at_risk, paid,
    (SELECT product(1 - s.paid / s.at_risk) FROM steps s WHERE s.customer_group IS NOT DISTINCT FROM t.customer_group AND s.days <= t.days) AS unpaid_share
  FROM steps t
)
