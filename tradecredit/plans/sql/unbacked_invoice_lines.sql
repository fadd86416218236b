-- uses: current_versions

judged AS (
  SELECT pi.doc_id, pi.supplier_id, pi.outstanding_amount, it.amount,
    CASE
      WHEN trim(it.purchase_order) = '' THEN 'empty'
      WHEN it.purchase_order NOT IN (SELECT doc_id FROM purchase_orders) THEN 'unknown_order'
      WHEN (SELECT docstatus FROM po WHERE po.doc_id = it.purchase_order) <> 1 THEN 'not_submitted'
      WHEN NOT EXISTS (SELECT 1 FROM po WHERE po.doc_id = it.purchase_order AND po.supplier_id = pi.supplier_id) THEN 'other_supplier'
    END AS fault
  FROM pi JOIN purchase_invoice_items it ON it.doc_id = pi.doc_id
  WHERE pi.docstatus = 1 AND it.purchase_order IS NOT NULL
)
SELECT doc_id, fault, any_value(supplier_id) AS supplier_id, any_value(outstanding_amount) AS outstanding_amount,
  count(*) AS lines, sum(amount) AS line_amount
FROM judged WHERE fault IS NOT NULL GROUP BY doc_id, fault
