-- uses: current_versions
ot AS (SELECT supplier_id, sum(grand_total) AS order_total FROM po WHERE docstatus = 1 GROUP BY supplier_id),
x AS (SELECT s.supplier_id, nullif(s.credit_limit, 0) AS credit_limit, ot.order_total, nullif(s.credit_limit, 0) - ot.order_total AS order_headroom
      FROM suppliers s LEFT JOIN ot USING (supplier_id))
SELECT CAST(row_number() OVER (ORDER BY order_headroom, supplier_id) AS INTEGER) AS rank, supplier_id, CAST(credit_limit AS DECIMAL(18,4)) AS credit_limit,
  CAST(order_total AS DECIMAL(38,4)) AS order_total, CAST(order_headroom AS DECIMAL(38,4)) AS order_headroom
FROM x WHERE order_headroom IS NOT NULL ORDER BY order_headroom, supplier_id LIMIT 50
