-- Current version of every document of the six extracts, in one shape.
(SELECT 'sales_orders' AS doc_table, doc_id, customer_id AS party_id, CAST(NULL AS VARCHAR) AS party_type, company, docstatus,
        CAST(status AS VARCHAR) AS status, grand_total AS amount, CAST(NULL AS DECIMAL(18,4)) AS outstanding_amount,
        CAST(NULL AS DECIMAL(18,4)) AS unallocated_amount, CAST(NULL AS VARCHAR) AS payment_type, CAST(per_delivered AS DOUBLE) AS per_done,
        CAST(NULL AS DATE) AS due_date, modified
 FROM sales_orders QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1)
UNION ALL
(SELECT 'delivery_notes' AS doc_table, doc_id, customer_id AS party_id, CAST(NULL AS VARCHAR) AS party_type, company, docstatus,
        CAST(status AS VARCHAR) AS status, grand_total AS amount, CAST(NULL AS DECIMAL(18,4)) AS outstanding_amount,
        CAST(NULL AS DECIMAL(18,4)) AS unallocated_amount, CAST(NULL AS VARCHAR) AS payment_type, CAST(per_billed AS DOUBLE) AS per_done,
        CAST(NULL AS DATE) AS due_date, modified
 FROM delivery_notes QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1)
UNION ALL
(SELECT 'sales_invoices' AS doc_table, doc_id, customer_id AS party_id, CAST(NULL AS VARCHAR) AS party_type, company, docstatus,
        CAST(status AS VARCHAR) AS status, grand_total AS amount, CAST(outstanding_amount AS DECIMAL(18,4)) AS outstanding_amount,
        CAST(NULL AS DECIMAL(18,4)) AS unallocated_amount, CAST(NULL AS VARCHAR) AS payment_type, CAST(NULL AS DOUBLE) AS per_done,
        CAST(due_date AS DATE) AS due_date, modified
 FROM sales_invoices QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1)
UNION ALL
(SELECT 'payment_entries' AS doc_table, doc_id, party_id AS party_id, CAST(party_type AS VARCHAR) AS party_type, company, docstatus,
        CAST(NULL AS VARCHAR) AS status, paid_amount AS amount, CAST(NULL AS DECIMAL(18,4)) AS outstanding_amount,
        CAST(unallocated_amount AS DECIMAL(18,4)) AS unallocated_amount, CAST(payment_type AS VARCHAR) AS payment_type, CAST(NULL AS DOUBLE) AS per_done,
        CAST(NULL AS DATE) AS due_date, modified
 FROM payment_entries QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1)
UNION ALL
(SELECT 'purchase_orders' AS doc_table, doc_id, supplier_id AS party_id, CAST(NULL AS VARCHAR) AS party_type, company, docstatus,
        CAST(status AS VARCHAR) AS status, grand_total AS amount, CAST(NULL AS DECIMAL(18,4)) AS outstanding_amount,
        CAST(NULL AS DECIMAL(18,4)) AS unallocated_amount, CAST(NULL AS VARCHAR) AS payment_type, CAST(NULL AS DOUBLE) AS per_done,
        CAST(NULL AS DATE) AS due_date, modified
 FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1)
UNION ALL
(SELECT 'purchase_invoices' AS doc_table, doc_id, supplier_id AS party_id, CAST(NULL AS VARCHAR) AS party_type, company, docstatus,
        CAST(status AS VARCHAR) AS status, grand_total AS amount, CAST(outstanding_amount AS DECIMAL(18,4)) AS outstanding_amount,
        CAST(NULL AS DECIMAL(18,4)) AS unallocated_amount, CAST(NULL AS VARCHAR) AS payment_type, CAST(NULL AS DOUBLE) AS per_done,
        CAST(due_date AS DATE) AS due_date, modified
 FROM purchase_invoices QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY modified DESC) = 1)
