-- Rows read, rows after merging exact copies, and rows written per table.
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS current_rows
UNION ALL SELECT 'suppliers' AS table_name, (SELECT count(*) FROM suppliers) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers)) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM suppliers)) AS current_rows
UNION ALL SELECT 'sales_orders' AS table_name, (SELECT count(*) FROM sales_orders) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_orders)) AS distinct_rows, (SELECT count(DISTINCT doc_id) FROM sales_orders) AS current_rows
UNION ALL SELECT 'delivery_notes' AS table_name, (SELECT count(*) FROM delivery_notes) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_notes)) AS distinct_rows, (SELECT count(DISTINCT doc_id) FROM delivery_notes) AS current_rows
UNION ALL SELECT 'sales_invoices' AS table_name, (SELECT count(*) FROM sales_invoices) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_invoices)) AS distinct_rows, (SELECT count(DISTINCT doc_id) FROM sales_invoices) AS current_rows
UNION ALL SELECT 'payment_entries' AS table_name, (SELECT count(*) FROM payment_entries) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_entries)) AS distinct_rows, (SELECT count(DISTINCT doc_id) FROM payment_entries) AS current_rows
UNION ALL SELECT 'purchase_orders' AS table_name, (SELECT count(*) FROM purchase_orders) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS distinct_rows, (SELECT count(DISTINCT doc_id) FROM purchase_orders) AS current_rows
UNION ALL SELECT 'purchase_invoices' AS table_name, (SELECT count(*) FROM purchase_invoices) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_invoices)) AS distinct_rows, (SELECT count(DISTINCT doc_id) FROM purchase_invoices) AS current_rows
UNION ALL SELECT 'purchase_invoice_items' AS table_name, (SELECT count(*) FROM purchase_invoice_items) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_invoice_items)) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT doc_id, idx FROM purchase_invoice_items)) AS current_rows
UNION ALL SELECT 'user_roles' AS table_name, (SELECT count(*) FROM user_roles) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_roles)) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM user_roles)) AS current_rows
UNION ALL SELECT 'account_settings' AS table_name, (SELECT count(*) FROM account_settings) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM account_settings)) AS distinct_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM account_settings)) AS current_rows
