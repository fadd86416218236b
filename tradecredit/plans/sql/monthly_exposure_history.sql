-- Every month end from January 2023 to June 2026, brute force: the invoice versions as of that month end.
WITH months AS (SELECT CAST(DATE '2023-02-01' + to_months(CAST(i AS INTEGER)) - INTERVAL 1 DAY AS DATE) AS month_end FROM range(0, 42) t(i)),
v AS (SELECT DISTINCT doc_id, modified, customer_id, docstatus, outstanding_amount, due_date FROM sales_invoices),
x AS (
  SELECT m.month_end, v.* FROM months m JOIN v ON v.modified < timezone('UTC', CAST(m.month_end + INTERVAL 1 DAY AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY m.month_end, v.doc_id ORDER BY v.modified DESC) = 1
)
SELECT month_end, customer_id, CAST(sum(outstanding_amount) AS DECIMAL(38,4)) AS unpaid,
  CAST(coalesce(sum(outstanding_amount) FILTER (WHERE due_date < month_end), 0) AS DECIMAL(38,4)) AS overdue
FROM x WHERE docstatus = 1 AND outstanding_amount > 0 AND customer_id IS NOT NULL
GROUP BY month_end, customer_id HAVING sum(outstanding_amount) > 0
