-- Every submission event with the figures its gate reads, then the decision of each gate.
f1 AS (
  SELECT s.event_id, s.doc_type, s.doc_id, s.party_id, s.company, s.amount, s.user_id, s.submitted_at,
    coalesce(s.amount, 0) AS amt,
    EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = s.party_id) AS cust_known,
    EXISTS (SELECT 1 FROM suppliers p WHERE p.supplier_id = s.party_id) AS supp_known,
    coalesce((SELECT x.credit_limit FROM cl x WHERE x.customer_id = s.party_id AND x.company = s.company ORDER BY x.idx LIMIT 1), 0) AS climit,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = s.party_id AND si.docstatus = 1 AND si.outstanding_amount > 0), 0)
      + coalesce((SELECT sum(grand_total) FROM so WHERE so.customer_id = s.party_id AND so.docstatus = 1 AND coalesce(so.per_delivered, 0) < 100), 0)
      + coalesce((SELECT sum(grand_total) FROM dn WHERE dn.customer_id = s.party_id AND dn.docstatus = 1 AND coalesce(dn.per_billed, 0) < 100), 0)
      - coalesce((SELECT sum(unallocated_amount) FROM pe WHERE pe.party_id = s.party_id AND pe.docstatus = 1 AND pe.party_type = 'Customer'
                  AND pe.payment_type = 'Receive' AND pe.unallocated_amount > 0), 0) AS exposure,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = s.party_id AND si.docstatus = 1 AND si.outstanding_amount > 0
              AND si.due_date < DATE '2026-07-01'), 0) AS due_amt,
    (SELECT sum(coalesce(outstanding_amount, 0)) FROM si WHERE si.customer_id = s.party_id AND si.status = 'Overdue') AS st_amt,
    (SELECT count(*) FROM ol WHERE ol.customer_id = s.party_id) AS n_ol,
    (SELECT min(coalesce(ol.credit_limit, 0)) FROM ol WHERE ol.customer_id = s.party_id) AS min_ol,
    coalesce((SELECT bool_or(r.role = st.credit_controller) FROM user_roles r, account_settings st WHERE r.user_id = s.user_id), false) AS is_cc,
    coalesce((SELECT bool_or(r.role = st.overdue_controller) FROM user_roles r, account_settings st WHERE r.user_id = s.user_id), false) AS is_oc,
    (SELECT nullif(p.credit_limit, 0) FROM suppliers p WHERE p.supplier_id = s.party_id) AS p_climit,
    (SELECT nullif(p.billing_limit, 0) FROM suppliers p WHERE p.supplier_id = s.party_id) AS p_blimit,
    (SELECT sum(grand_total) FROM po WHERE po.supplier_id = s.party_id AND po.docstatus = 1) AS po_total,
    (SELECT sum(outstanding_amount * weight) FROM piw2 w WHERE w.supplier_id = s.party_id AND w.weight > 0) AS direct_billing
  FROM subs s
),
f2 AS (
  SELECT f1.*,
    (SELECT coalesce(ol.credit_limit, 0) FROM ol WHERE ol.customer_id = f1.party_id AND ol.company IS NOT DISTINCT FROM f1.company
       AND coalesce(ol.credit_limit, 0) <= f1.due_amt ORDER BY ol.idx LIMIT 1) AS breach_limit
  FROM f1
),
f3 AS (
  SELECT f2.*,
    CASE
      WHEN doc_type IN ('Sales Order', 'Delivery Note') THEN CASE
        WHEN party_id IS NULL OR party_id = '' THEN 'no_party'
        WHEN amt > climit - exposure THEN 'credit_limit'
        WHEN NOT cust_known THEN 'unknown_party'
        WHEN breach_limit IS NOT NULL THEN 'overdue_limit'
        ELSE 'within_limit' END
      WHEN doc_type = 'Sales Invoice' THEN CASE
        WHEN party_id IS NULL OR party_id = '' OR NOT cust_known THEN 'unknown_party'
        WHEN n_ol = 0 THEN 'no_limit'
        WHEN is_oc THEN 'bypass'
        WHEN st_amt IS NULL THEN 'no_history'
        WHEN st_amt >= min_ol THEN 'overdue_limit'
        ELSE 'within_limit' END
      WHEN doc_type = 'Purchase Order' THEN CASE
        WHEN party_id IS NULL OR party_id = '' OR NOT supp_known THEN 'unknown_party'
        WHEN p_climit IS NULL THEN 'no_limit'
        WHEN is_cc THEN 'bypass'
        WHEN po_total IS NULL THEN 'no_history'
        WHEN po_total >= p_climit THEN 'credit_limit'
        ELSE 'within_limit' END
      WHEN doc_type = 'Purchase Invoice' THEN CASE
        WHEN party_id IS NULL OR party_id = '' OR NOT supp_known THEN 'unknown_party'
        WHEN p_blimit IS NULL THEN 'no_limit'
        WHEN is_oc THEN 'bypass'
        WHEN direct_billing IS NULL THEN 'no_history'
        WHEN direct_billing >= p_blimit THEN 'billing_limit'
        ELSE 'within_limit' END
      ELSE 'not_gated' END AS reason
  FROM f2
),
f4 AS (
  SELECT f3.*,
    reason NOT IN ('credit_limit', 'overdue_limit', 'billing_limit', 'unknown_party') AS allowed,
    CAST(CASE
      WHEN reason = 'credit_limit' AND doc_type IN ('Sales Order', 'Delivery Note') THEN amt
      WHEN reason = 'overdue_limit' AND doc_type IN ('Sales Order', 'Delivery Note') THEN due_amt
      WHEN reason = 'overdue_limit' THEN st_amt
      WHEN reason = 'credit_limit' THEN po_total
      WHEN reason = 'billing_limit' THEN direct_billing END AS DECIMAL(38,4)) AS measured,
    CAST(CASE
      WHEN reason = 'credit_limit' AND doc_type IN ('Sales Order', 'Delivery Note') THEN climit - exposure
      WHEN reason = 'overdue_limit' AND doc_type IN ('Sales Order', 'Delivery Note') THEN breach_limit
      WHEN reason = 'overdue_limit' THEN min_ol
      WHEN reason = 'credit_limit' THEN p_climit
      WHEN reason = 'billing_limit' THEN p_blimit END AS DECIMAL(38,4)) AS threshold
  FROM f3
),
decisions AS (
  SELECT event_id, doc_type, doc_id, party_id, allowed, reason, measured, threshold,
    CASE reason
      WHEN 'unknown_party' THEN printf('%s cannot be submitted: the party is not a known master record.', doc_type)
      WHEN 'credit_limit' THEN printf('%s cannot be submitted: the credit limit is reached (exposure or amount %s against %s).',
                                      doc_type, format('{:,.2f}', coalesce(measured::DOUBLE, 0)), format('{:,.2f}', coalesce(threshold::DOUBLE, 0)))
      WHEN 'overdue_limit' THEN printf('%s cannot be submitted: overdue amount %s reaches the allowed overdue limit %s.',
                                      doc_type, format('{:,.2f}', coalesce(measured::DOUBLE, 0)), format('{:,.2f}', coalesce(threshold::DOUBLE, 0)))
      WHEN 'billing_limit' THEN printf('%s cannot be submitted: direct billing %s reaches the billing limit %s.',
                                      doc_type, format('{:,.2f}', coalesce(measured::DOUBLE, 0)), format('{:,.2f}', coalesce(threshold::DOUBLE, 0)))
    END AS message,
    company, amount, user_id, submitted_at
  FROM f4
)
