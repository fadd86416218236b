-- uses: current_versions

x AS (
  SELECT c.customer_id,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = c.customer_id AND si.docstatus = 1 AND si.outstanding_amount > 0), 0) AS unpaid_invoices,
    coalesce((SELECT sum(grand_total) FROM so WHERE so.customer_id = c.customer_id AND so.docstatus = 1 AND coalesce(so.per_delivered, 0) < 100), 0) AS open_orders,
    coalesce((SELECT sum(grand_total) FROM dn WHERE dn.customer_id = c.customer_id AND dn.docstatus = 1 AND coalesce(dn.per_billed, 0) < 100), 0) AS unbilled_deliveries,
    coalesce((SELECT sum(unallocated_amount) FROM pe WHERE pe.party_id = c.customer_id AND pe.docstatus = 1 AND pe.party_type = 'Customer'
              AND pe.payment_type = 'Receive' AND pe.unallocated_amount > 0), 0) AS advances,
    coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = c.customer_id AND si.docstatus = 1 AND si.outstanding_amount > 0
              AND si.due_date < DATE '2026-07-01'), 0) AS overdue_amount,
    coalesce((SELECT sum(coalesce(outstanding_amount, 0)) FROM si WHERE si.customer_id = c.customer_id AND si.status = 'Overdue'), 0) AS status_overdue,
    coalesce(len(c.credit_limits), 0) AS credit_limit_rows, coalesce(len(c.overdue_limits), 0) AS overdue_limit_rows
  FROM customers c
)
SELECT customer_id, CAST(unpaid_invoices AS DECIMAL(38,4)) AS unpaid_invoices, CAST(open_orders AS DECIMAL(38,4)) AS open_orders,
  CAST(unbilled_deliveries AS DECIMAL(38,4)) AS unbilled_deliveries, CAST(advances AS DECIMAL(38,4)) AS advances,
  CAST(unpaid_invoices + open_orders + unbilled_deliveries - advances AS DECIMAL(38,4)) AS net_exposure,
  CAST(overdue_amount AS DECIMAL(38,4)) AS overdue_amount, CAST(status_overdue AS DECIMAL(38,4)) AS status_overdue,
  CAST(credit_limit_rows AS INTEGER) AS credit_limit_rows, CAST(overdue_limit_rows AS INTEGER) AS overdue_limit_rows
FROM x
