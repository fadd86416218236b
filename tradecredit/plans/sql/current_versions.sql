-- Current version of every document (latest modified per doc_id) and one row per submission event.
so AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
dn AS (SELECT * FROM delivery_notes QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
si AS (SELECT * FROM sales_invoices QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
pe AS (SELECT * FROM payment_entries QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
pi AS (SELECT * FROM purchase_invoices QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1),
subs AS (SELECT * FROM submissions QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1),
cl AS (SELECT customer_id, unnest(credit_limits, recursive := true) FROM customers),
ol AS (SELECT customer_id, unnest(overdue_limits, recursive := true) FROM customers),
piw AS (
  SELECT p.doc_id, p.supplier_id, p.outstanding_amount,
         (SELECT count(*) FROM purchase_invoice_items it WHERE it.doc_id = p.doc_id) AS lines,
         (SELECT count(*) FROM purchase_invoice_items it WHERE it.doc_id = p.doc_id AND it.purchase_order IS NULL) AS direct_lines
  FROM pi p WHERE p.docstatus = 1
),
piw2 AS (SELECT *, CASE WHEN lines > 0 THEN direct_lines ELSE 1 END AS weight FROM piw)
