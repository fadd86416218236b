(SELECT 'sales_orders' AS doc_table, doc_id, modified, docstatus, customer_id AS party_id, company, grand_total AS amount
  FROM sales_orders WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1) UNION ALL (SELECT 'delivery_notes' AS doc_table, doc_id, modified, docstatus, customer_id AS party_id, company, grand_total AS amount
  FROM delivery_notes WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1) UNION ALL (SELECT 'sales_invoices' AS doc_table, doc_id, modified, docstatus, customer_id AS party_id, company, grand_total AS amount
  FROM sales_invoices WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1) UNION ALL (SELECT 'payment_entries' AS doc_table, doc_id, modified, docstatus, party_id AS party_id, company, paid_amount AS amount
  FROM payment_entries WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1) UNION ALL (SELECT 'purchase_orders' AS doc_table, doc_id, modified, docstatus, supplier_id AS party_id, company, grand_total AS amount
  FROM purchase_orders WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1) UNION ALL (SELECT 'purchase_invoices' AS doc_table, doc_id, modified, docstatus, supplier_id AS party_id, company, grand_total AS amount
  FROM purchase_invoices WHERE modified <= TIMESTAMPTZ '2025-12-31 00:00:00+00' QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1)
