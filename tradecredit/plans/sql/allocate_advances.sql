-- uses: current_versions

r AS (
  SELECT party_id AS customer_id, doc_id, unallocated_amount AS worth,
    sum(unallocated_amount) OVER (PARTITION BY party_id ORDER BY posting_date NULLS LAST, doc_id) AS upto
  FROM pe WHERE docstatus = 1 AND party_type = 'Customer' AND payment_type = 'Receive' AND unallocated_amount > 0 AND party_id <> ''
),
i AS (
  SELECT customer_id, doc_id, outstanding_amount AS worth,
    sum(outstanding_amount) OVER (PARTITION BY customer_id ORDER BY due_date NULLS LAST, doc_id) AS upto
  FROM si WHERE docstatus = 1 AND outstanding_amount > 0 AND customer_id <> ''
)
SELECT r.customer_id, r.doc_id AS payment_id, i.doc_id AS invoice_id,
  least(r.upto, i.upto) - greatest(r.upto - r.worth, i.upto - i.worth) AS allocated
FROM r JOIN i ON r.customer_id = i.customer_id AND r.upto > i.upto - i.worth AND i.upto > r.upto - r.worth
