-- uses: current_versions, screening
w AS (
  SELECT event_id, doc_type, party_id, user_id,
    CASE doc_type
      WHEN 'Sales Invoice' THEN CASE WHEN st_amt IS NULL THEN 'no_history' WHEN st_amt >= min_ol THEN 'overdue_limit' ELSE 'within_limit' END
      WHEN 'Purchase Order' THEN CASE WHEN po_total IS NULL THEN 'no_history' WHEN po_total >= p_climit THEN 'credit_limit' ELSE 'within_limit' END
      ELSE CASE WHEN direct_billing IS NULL THEN 'no_history' WHEN direct_billing >= p_blimit THEN 'billing_limit' ELSE 'within_limit' END
    END AS would_reason,
    CASE doc_type WHEN 'Sales Invoice' THEN st_amt WHEN 'Purchase Order' THEN po_total ELSE direct_billing END AS m,
    CASE doc_type WHEN 'Sales Invoice' THEN min_ol WHEN 'Purchase Order' THEN p_climit ELSE p_blimit END AS t
  FROM f4 WHERE reason = 'bypass'
)
SELECT event_id, doc_type, party_id, user_id, would_reason,
  would_reason IN ('credit_limit', 'overdue_limit', 'billing_limit') AS would_block,
  CAST(CASE WHEN would_reason IN ('credit_limit', 'overdue_limit', 'billing_limit') THEN m END AS DECIMAL(38,4)) AS measured,
  CAST(CASE WHEN would_reason IN ('credit_limit', 'overdue_limit', 'billing_limit') THEN t END AS DECIMAL(38,4)) AS threshold
FROM w
