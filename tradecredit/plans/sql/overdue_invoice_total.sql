-- uses: current_versions

SELECT customer_id, CAST(sum(grand_total) AS DECIMAL(38,4)) AS overdue_total, count(*) AS invoices
FROM si WHERE customer_id IS NOT NULL AND status = 'Overdue' GROUP BY customer_id
