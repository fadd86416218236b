-- uses: current_versions

named AS (
  SELECT customer_id, trim(regexp_replace(lower(customer_name), '[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g')) AS name
  FROM customers
),
firsts AS (SELECT * FROM cl WHERE company IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id, company ORDER BY idx) = 1),
each AS (
  SELECT n.*,
    coalesce((SELECT sum(credit_limit) FROM firsts f WHERE f.customer_id = n.customer_id), 0) AS lim,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = n.customer_id AND docstatus = 1 AND outstanding_amount > 0), 0)
      + coalesce((SELECT sum(grand_total) FROM so WHERE so.customer_id = n.customer_id AND docstatus = 1 AND coalesce(per_delivered, 0) < 100), 0)
      + coalesce((SELECT sum(grand_total) FROM dn WHERE dn.customer_id = n.customer_id AND docstatus = 1 AND coalesce(per_billed, 0) < 100), 0)
      - coalesce((SELECT sum(unallocated_amount) FROM pe WHERE pe.party_id = n.customer_id AND docstatus = 1 AND party_type = 'Customer'
                  AND payment_type = 'Receive' AND unallocated_amount > 0), 0) AS exposure
  FROM named n WHERE name <> ''
)
SELECT name, list(customer_id ORDER BY customer_id) AS customer_ids, sum(lim) AS credit_limit, sum(exposure) AS exposure
FROM each GROUP BY name HAVING count(*) > 1
