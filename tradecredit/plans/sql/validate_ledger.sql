-- uses: current_versions
d AS (
  SELECT 'sales_orders' AS doc_table, doc_id, customer_id AS party, 'customer' AS side, company, per_delivered AS pct,
         CAST(NULL AS INTEGER) AS is_return, CAST(NULL AS DECIMAL(18,4)) AS outstanding_amount, CAST(NULL AS DECIMAL(18,4)) AS grand_total FROM so
  UNION ALL SELECT 'delivery_notes', doc_id, customer_id, 'customer', company, per_billed, NULL, NULL, NULL FROM dn
  UNION ALL SELECT 'sales_invoices', doc_id, customer_id, 'customer', company, NULL, is_return, outstanding_amount, grand_total FROM si
  UNION ALL SELECT 'purchase_orders', doc_id, supplier_id, 'supplier', company, NULL, NULL, NULL, NULL FROM po
  UNION ALL SELECT 'purchase_invoices', doc_id, supplier_id, 'supplier', company, NULL, is_return, outstanding_amount, grand_total FROM pi
),
masters AS (SELECT customer_id AS id, 'customer' AS side FROM customers UNION ALL SELECT supplier_id, 'supplier' FROM suppliers),
p AS (
  SELECT doc_table, doc_id, list_filter([
    CASE WHEN is_return = 0 AND (outstanding_amount < 0 OR outstanding_amount > grand_total) THEN 'bad_outstanding' END,
    CASE WHEN pct < 0 OR pct > 100 THEN 'bad_percent' END,
    CASE WHEN company IS NULL THEN 'no_company' END,
    CASE WHEN party IS NULL OR party = '' OR NOT EXISTS (SELECT 1 FROM masters m WHERE m.side = d.side AND m.id = d.party) THEN 'unknown_party' END
  ], lambda x: x IS NOT NULL) AS problems
  FROM d
)
SELECT doc_table, doc_id, problems FROM p WHERE len(problems) > 0
