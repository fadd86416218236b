-- Available credit with every document table taken as it stood at 2025-12-31T00:00:00Z.
WITH so AS (SELECT * FROM sales_orders WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
dn AS (SELECT * FROM delivery_notes WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
si AS (SELECT * FROM sales_invoices WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
pe AS (SELECT * FROM payment_entries WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
cl AS (SELECT customer_id, unnest(credit_limits, recursive := true) FROM customers),
pairs AS (SELECT DISTINCT customer_id, company FROM cl WHERE company IS NOT NULL),
lim AS (
  SELECT p.customer_id, p.company,
    coalesce((SELECT x.credit_limit FROM cl x WHERE x.customer_id = p.customer_id AND x.company = p.company ORDER BY x.idx LIMIT 1), 0) AS credit_limit,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = p.customer_id AND si.docstatus = 1 AND si.outstanding_amount > 0), 0) AS unpaid_invoices,
    coalesce((SELECT sum(grand_total) FROM so WHERE so.customer_id = p.customer_id AND so.docstatus = 1 AND coalesce(so.per_delivered, 0) < 100), 0) AS open_orders,
    coalesce((SELECT sum(grand_total) FROM dn WHERE dn.customer_id = p.customer_id AND dn.docstatus = 1 AND coalesce(dn.per_billed, 0) < 100), 0) AS unbilled_deliveries,
    coalesce((SELECT sum(unallocated_amount) FROM pe WHERE pe.party_id = p.customer_id AND pe.docstatus = 1 AND pe.party_type = 'Customer'
              AND pe.payment_type = 'Receive' AND pe.unallocated_amount > 0), 0) AS advances
  FROM pairs p
)
SELECT customer_id, company, CAST(credit_limit AS DECIMAL(18,4)) AS credit_limit,
  CAST(unpaid_invoices AS DECIMAL(38,4)) AS unpaid_invoices, CAST(open_orders AS DECIMAL(38,4)) AS open_orders,
  CAST(unbilled_deliveries AS DECIMAL(38,4)) AS unbilled_deliveries, CAST(advances AS DECIMAL(38,4)) AS advances,
  CAST(credit_limit - unpaid_invoices - open_orders - unbilled_deliveries + advances AS DECIMAL(38,4)) AS available_credit
FROM lim
