-- uses: current_versions
links AS (
  SELECT 'sales_orders' AS source, 'customer' AS side, customer_id AS link FROM so
  UNION ALL SELECT 'delivery_notes', 'customer', customer_id FROM dn
  UNION ALL SELECT 'sales_invoices', 'customer', customer_id FROM si
  UNION ALL SELECT 'purchase_orders', 'supplier', supplier_id FROM po
  UNION ALL SELECT 'purchase_invoices', 'supplier', supplier_id FROM pi
  UNION ALL SELECT 'submissions', CASE WHEN doc_type IN ('Sales Order', 'Delivery Note', 'Sales Invoice') THEN 'customer' ELSE 'supplier' END, party_id
    FROM subs WHERE doc_type IN ('Sales Order', 'Delivery Note', 'Sales Invoice', 'Purchase Order', 'Purchase Invoice')
),
ids AS (SELECT 'customer' AS side, customer_id AS id FROM customers UNION ALL SELECT 'supplier', supplier_id FROM suppliers),
c AS (
  SELECT source, CASE
    WHEN link IS NULL THEN 'null'
    WHEN link = '' THEN 'empty'
    WHEN EXISTS (SELECT 1 FROM ids WHERE ids.side = l.side AND ids.id = l.link) THEN NULL
    WHEN EXISTS (SELECT 1 FROM ids WHERE ids.side = l.side AND lower(trim(ids.id, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = lower(trim(l.link, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))) THEN 'near'
    ELSE 'unknown' END AS fault
  FROM links l
)
SELECT source, fault, count(*) AS links FROM c WHERE fault IS NOT NULL GROUP BY source, fault
