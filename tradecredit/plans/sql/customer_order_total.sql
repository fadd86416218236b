-- uses: current_versions

SELECT customer_id, CAST(sum(grand_total) AS DECIMAL(38,4)) AS order_total, count(*) AS orders
FROM so WHERE customer_id IS NOT NULL AND docstatus = 1 GROUP BY customer_id
