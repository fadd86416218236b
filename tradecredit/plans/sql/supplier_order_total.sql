-- uses: current_versions

SELECT supplier_id, CAST(sum(grand_total) AS DECIMAL(38,4)) AS order_total, count(*) AS orders
FROM po WHERE supplier_id IS NOT NULL AND docstatus = 1 GROUP BY supplier_id
