WITH versions AS (
  SELECT 'sales_orders' AS doc_table, doc_id, modified, docstatus, customer_id AS party_id, company, grand_total AS amount FROM sales_orders
  UNION SELECT 'delivery_notes', doc_id, modified, docstatus, customer_id, company, grand_total FROM delivery_notes
  UNION SELECT 'sales_invoices', doc_id, modified, docstatus, customer_id, company, grand_total FROM sales_invoices
  UNION SELECT 'payment_entries', doc_id, modified, docstatus, party_id, company, paid_amount FROM payment_entries
  UNION SELECT 'purchase_orders', doc_id, modified, docstatus, supplier_id, company, grand_total FROM purchase_orders
  UNION SELECT 'purchase_invoices', doc_id, modified, docstatus, supplier_id, company, grand_total FROM purchase_invoices
)
SELECT doc_table, doc_id, modified AS valid_from,
  (SELECT min(l.modified) FROM versions l WHERE l.doc_table = v.doc_table AND l.doc_id = v.doc_id AND l.modified > v.modified) AS valid_to,
  docstatus, party_id, company, amount
FROM versions v
