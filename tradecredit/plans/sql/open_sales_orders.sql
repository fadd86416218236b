-- uses: current_versions

SELECT customer_id, CAST(sum(grand_total) AS DECIMAL(38,4)) AS open_orders, count(*) AS orders
FROM so WHERE customer_id IS NOT NULL AND docstatus = 1 AND coalesce(per_delivered, 0) < 100 GROUP BY customer_id
