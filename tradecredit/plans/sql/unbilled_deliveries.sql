-- uses: current_versions

SELECT customer_id, CAST(sum(grand_total) AS DECIMAL(38,4)) AS unbilled_deliveries, count(*) AS deliveries
FROM dn WHERE customer_id IS NOT NULL AND docstatus = 1 AND coalesce(per_billed, 0) < 100 GROUP BY customer_id
