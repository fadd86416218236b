SELECT customer_id, idx, company, credit_limit AS overdue_limit, true AS has_limits
FROM (SELECT customer_id, unnest(overdue_limits, recursive := true) FROM customers)
UNION ALL
SELECT customer_id, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS DECIMAL(18,4)), false
FROM customers WHERE overdue_limits IS NULL OR len(overdue_limits) = 0
