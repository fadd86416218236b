SELECT supplier_id, nullif(credit_limit, 0) AS credit_limit, nullif(billing_limit, 0) AS billing_limit FROM suppliers
