-- uses: current_versions

firsts AS (SELECT * FROM cl WHERE company IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id, company ORDER BY idx) = 1),
waiting AS (
  SELECT *, coalesce(sum(CASE WHEN doc_type = 'Sales Invoice' THEN greatest(coalesce(amount, 0), 0) ELSE coalesce(amount, 0) END)
    OVER (PARTITION BY party_id ORDER BY submitted_at, doc_type, doc_id, event_id ROWS UNBOUNDED PRECEDING), 0) AS after
  FROM subs WHERE doc_type IN ('Sales Order', 'Delivery Note', 'Sales Invoice') AND party_id <> ''
),
needs AS (
  SELECT party_id, company, max(after) AS needed FROM waiting
  WHERE doc_type <> 'Sales Invoice' AND company IS NOT NULL GROUP BY ALL
)
SELECT party_id, company,
  needed + coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = party_id AND docstatus = 1 AND outstanding_amount > 0), 0)
    + coalesce((SELECT sum(grand_total) FROM so WHERE so.customer_id = party_id AND docstatus = 1 AND coalesce(per_delivered, 0) < 100), 0)
    + coalesce((SELECT sum(grand_total) FROM dn WHERE dn.customer_id = party_id AND docstatus = 1 AND coalesce(per_billed, 0) < 100), 0)
    - coalesce((SELECT sum(unallocated_amount) FROM pe WHERE pe.party_id = n.party_id AND docstatus = 1 AND party_type = 'Customer'
                AND payment_type = 'Receive' AND unallocated_amount > 0), 0) AS needed_limit,
  coalesce((SELECT credit_limit FROM firsts f WHERE f.customer_id = n.party_id AND f.company = n.company), 0) AS current_limit
FROM needs n
