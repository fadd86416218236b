-- uses: current_versions

-- Every version with the moment the next one of its document replaced it.
vso AS (SELECT *, lead(modified) OVER (PARTITION BY doc_id ORDER BY modified) AS nxt FROM (SELECT DISTINCT * FROM sales_orders)),
vdn AS (SELECT *, lead(modified) OVER (PARTITION BY doc_id ORDER BY modified) AS nxt FROM (SELECT DISTINCT * FROM delivery_notes)),
vsi AS (SELECT *, lead(modified) OVER (PARTITION BY doc_id ORDER BY modified) AS nxt FROM (SELECT DISTINCT * FROM sales_invoices)),
vpe AS (SELECT *, lead(modified) OVER (PARTITION BY doc_id ORDER BY modified) AS nxt FROM (SELECT DISTINCT * FROM payment_entries)),
alldocs AS (
  SELECT 'Sales Order' AS doc_type, doc_id, customer_id AS party_id, company, grand_total AS amount, modified AS submitted_at FROM vso WHERE docstatus = 1
  UNION ALL SELECT 'Delivery Note', doc_id, customer_id, company, grand_total, modified FROM vdn WHERE docstatus = 1
  UNION ALL SELECT 'Sales Invoice', doc_id, customer_id, company, grand_total, modified FROM vsi WHERE docstatus = 1
),
docs AS (SELECT * FROM alldocs QUALIFY row_number() OVER (PARTITION BY doc_type, doc_id ORDER BY submitted_at) = 1),
f1 AS (
  SELECT d.*, c.customer_id IS NOT NULL AS known,
    coalesce((SELECT x.credit_limit FROM cl x WHERE x.customer_id = d.party_id AND x.company = d.company ORDER BY x.idx LIMIT 1), 0) AS climit,
    coalesce((SELECT sum(outstanding_amount) FROM vsi v WHERE v.customer_id = d.party_id AND v.modified < d.submitted_at AND coalesce(v.nxt >= d.submitted_at, true)
              AND docstatus = 1 AND outstanding_amount > 0), 0)
      + coalesce((SELECT sum(grand_total) FROM vso v WHERE v.customer_id = d.party_id AND v.modified < d.submitted_at AND coalesce(v.nxt >= d.submitted_at, true)
                  AND docstatus = 1 AND coalesce(per_delivered, 0) < 100), 0)
      + coalesce((SELECT sum(grand_total) FROM vdn v WHERE v.customer_id = d.party_id AND v.modified < d.submitted_at AND coalesce(v.nxt >= d.submitted_at, true)
                  AND docstatus = 1 AND coalesce(per_billed, 0) < 100), 0)
      - coalesce((SELECT sum(unallocated_amount) FROM vpe v WHERE v.party_id = d.party_id AND v.modified < d.submitted_at AND coalesce(v.nxt >= d.submitted_at, true)
                  AND docstatus = 1 AND party_type = 'Customer' AND payment_type = 'Receive' AND unallocated_amount > 0), 0) AS exposure,
    coalesce((SELECT sum(outstanding_amount) FROM vsi v WHERE v.customer_id = d.party_id AND v.modified < d.submitted_at AND coalesce(v.nxt >= d.submitted_at, true)
              AND docstatus = 1 AND outstanding_amount > 0 AND due_date < CAST(d.submitted_at AS DATE)), 0) AS due_amt,
    (SELECT sum(outstanding_amount) FROM vsi v WHERE v.customer_id = d.party_id AND v.modified < d.submitted_at AND coalesce(v.nxt >= d.submitted_at, true)
       AND status = 'Overdue') AS st_amt,
    (SELECT min(coalesce(ol.credit_limit, 0)) FROM ol WHERE ol.customer_id = d.party_id) AS min_ol
  FROM docs d LEFT JOIN customers c ON c.customer_id = d.party_id
),
f2 AS (
  SELECT *, (SELECT coalesce(ol.credit_limit, 0) FROM ol WHERE ol.customer_id = f1.party_id AND ol.company IS NOT DISTINCT FROM f1.company
       AND coalesce(ol.credit_limit, 0) <= f1.due_amt ORDER BY ol.idx LIMIT 1) AS breach
  FROM f1
),
f3 AS (
  SELECT *, CASE
      WHEN doc_type = 'Sales Invoice' THEN CASE
        WHEN party_id IS NULL OR party_id = '' OR NOT known THEN 'unknown_party'
        WHEN min_ol IS NULL THEN 'no_limit' WHEN st_amt IS NULL THEN 'no_history'
        WHEN st_amt >= min_ol THEN 'overdue_limit' ELSE 'within_limit' END
      WHEN party_id IS NULL OR party_id = '' THEN 'no_party'
      WHEN amount > climit - exposure THEN 'credit_limit'
      WHEN NOT known THEN 'unknown_party'
      WHEN breach IS NOT NULL THEN 'overdue_limit' ELSE 'within_limit' END AS reason
  FROM f2
)
SELECT doc_type, doc_id, party_id, company, amount, submitted_at, reason NOT IN ('credit_limit', 'overdue_limit', 'unknown_party') AS allowed, reason,
  CASE WHEN reason = 'credit_limit' THEN amount WHEN reason = 'overdue_limit' THEN CASE doc_type WHEN 'Sales Invoice' THEN st_amt ELSE due_amt END END AS measured,
  CASE WHEN reason = 'credit_limit' THEN climit - exposure WHEN reason = 'overdue_limit' THEN CASE doc_type WHEN 'Sales Invoice' THEN min_ol ELSE breach END END AS threshold
FROM f3
