e AS (
  SELECT customer_id, 'credit' AS kind, unnest(credit_limits, recursive := true) FROM customers
  UNION ALL SELECT customer_id, 'overdue', unnest(overdue_limits, recursive := true) FROM customers
),
issues AS (
  SELECT customer_id, 'duplicate_company' AS issue FROM e WHERE company IS NOT NULL GROUP BY customer_id, kind, company HAVING count(*) > 1
  UNION SELECT customer_id, 'null_company' FROM e WHERE company IS NULL
  UNION SELECT customer_id, 'padded_company' FROM e WHERE company <> trim(company, E' \t\n\r\x0B\f')
  UNION SELECT customer_id, 'null_limit' FROM e WHERE credit_limit IS NULL
  UNION SELECT customer_id, 'zero_overdue_limit' FROM e WHERE kind = 'overdue' AND credit_limit = 0
)
SELECT i.customer_id, list_sort(list(DISTINCT i.issue)) AS issues,
  CAST(coalesce(len(any_value(c.credit_limits)), 0) + coalesce(len(any_value(c.overdue_limits)), 0) AS INTEGER) AS elements
FROM issues i JOIN customers c USING (customer_id) GROUP BY i.customer_id
