-- uses: current_versions

ot AS (SELECT supplier_id, sum(grand_total) AS order_total FROM po WHERE docstatus = 1 GROUP BY supplier_id),
db AS (SELECT supplier_id, sum(outstanding_amount * weight) AS direct_billing FROM piw2 WHERE weight > 0 GROUP BY supplier_id),
x AS (SELECT s.supplier_id, nullif(s.credit_limit, 0) AS credit_limit, nullif(s.billing_limit, 0) AS billing_limit, ot.order_total, db.direct_billing
      FROM suppliers s LEFT JOIN ot USING (supplier_id) LEFT JOIN db USING (supplier_id))
SELECT supplier_id, CAST(credit_limit AS DECIMAL(18,4)) AS credit_limit, CAST(billing_limit AS DECIMAL(18,4)) AS billing_limit,
  CAST(order_total AS DECIMAL(38,4)) AS order_total, CAST(direct_billing AS DECIMAL(38,4)) AS direct_billing,
  CAST(credit_limit - order_total AS DECIMAL(38,4)) AS order_headroom, CAST(billing_limit - direct_billing AS DECIMAL(38,4)) AS billing_headroom,
  coalesce(order_total >= credit_limit, false) AS order_blocked, coalesce(direct_billing >= billing_limit, false) AS billing_blocked
FROM x
