-- uses: current_versions

entered AS (
  SELECT *, trim(regexp_replace(lower(bill_no), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS bill
  FROM pi WHERE docstatus = 1 AND is_return = 0 AND supplier_id <> ''
)
SELECT supplier_id, bill, list(doc_id ORDER BY doc_id) AS doc_ids, count(DISTINCT grand_total) = 1 AS same_total,
  sum(grand_total) AS grand_total, sum(outstanding_amount) AS outstanding_amount
FROM entered WHERE bill <> '' GROUP BY supplier_id, bill HAVING count(*) > 1
