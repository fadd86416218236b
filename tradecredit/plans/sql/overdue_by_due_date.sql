-- uses: current_versions

SELECT customer_id, CAST(sum(outstanding_amount) AS DECIMAL(38,4)) AS overdue_amount, count(*) AS invoices
FROM si WHERE customer_id IS NOT NULL AND docstatus = 1 AND outstanding_amount > 0 AND due_date < DATE '2026-07-01' GROUP BY customer_id
