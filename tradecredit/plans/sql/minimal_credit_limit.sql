-- uses: current_versions

w AS (SELECT party_id, company, max(coalesce(amount, 0)) AS largest_order FROM subs
      WHERE doc_type = 'Sales Order' AND party_id IS NOT NULL AND party_id <> '' AND company IS NOT NULL GROUP BY party_id, company),
x AS (
  SELECT w.*,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = w.party_id AND si.docstatus = 1 AND si.outstanding_amount > 0), 0)
      + coalesce((SELECT sum(grand_total) FROM so WHERE so.customer_id = w.party_id AND so.docstatus = 1 AND coalesce(so.per_delivered, 0) < 100), 0)
      + coalesce((SELECT sum(grand_total) FROM dn WHERE dn.customer_id = w.party_id AND dn.docstatus = 1 AND coalesce(dn.per_billed, 0) < 100), 0)
      - coalesce((SELECT sum(unallocated_amount) FROM pe WHERE pe.party_id = w.party_id AND pe.docstatus = 1 AND pe.party_type = 'Customer'
                  AND pe.payment_type = 'Receive' AND pe.unallocated_amount > 0), 0) AS exposure,
    coalesce((SELECT x.credit_limit FROM cl x WHERE x.customer_id = w.party_id AND x.company = w.company ORDER BY x.idx LIMIT 1), 0) AS current_limit
  FROM w
)
SELECT party_id, company, CAST(exposure AS DECIMAL(38,4)) AS exposure, CAST(largest_order AS DECIMAL(18,4)) AS largest_order,
  CAST(exposure + largest_order AS DECIMAL(38,4)) AS needed_limit, CAST(current_limit AS DECIMAL(18,4)) AS current_limit,
  CAST(exposure + largest_order - current_limit AS DECIMAL(38,4)) AS shortfall
FROM x
