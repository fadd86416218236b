-- uses: current_versions

SELECT customer_id, CAST(sum(coalesce(outstanding_amount, 0)) AS DECIMAL(38,4)) AS overdue_amount, count(*) AS invoices
FROM si WHERE customer_id IS NOT NULL AND status = 'Overdue' GROUP BY customer_id
