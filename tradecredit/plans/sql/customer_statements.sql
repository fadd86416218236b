-- uses: current_versions

entries AS (
  SELECT 'sales_invoices' AS doc_table, doc_id, customer_id, company, posting_date, grand_total AS amount FROM si WHERE docstatus = 1 AND customer_id <> ''
  UNION ALL
  SELECT 'payment_entries', doc_id, party_id, company, posting_date, CASE payment_type WHEN 'Receive' THEN -paid_amount ELSE paid_amount END
  FROM pe WHERE docstatus = 1 AND party_type = 'Customer' AND payment_type IN ('Receive', 'Pay') AND party_id <> ''
)
SELECT doc_table, doc_id, customer_id, company, row_number() OVER w AS entry, posting_date, amount, sum(amount) OVER w AS balance
FROM entries WINDOW w AS (PARTITION BY customer_id, company ORDER BY posting_date, doc_table = 'payment_entries', doc_id ROWS UNBOUNDED PRECEDING)
