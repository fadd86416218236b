-- uses: current_versions

v AS (SELECT doc_id, modified, docstatus = 1 AND outstanding_amount <= 0 AS settled FROM sales_invoices),
paid AS (
  SELECT si.customer_id, si.due_date,
    (SELECT min(v.modified) FROM v WHERE v.doc_id = si.doc_id
       AND v.modified > coalesce((SELECT max(o.modified) FROM v o WHERE o.doc_id = si.doc_id AND NOT o.settled), TIMESTAMPTZ '1900-01-01 00:00:00+00')) AS paid_at
  FROM si WHERE docstatus = 1 AND outstanding_amount <= 0 AND is_return = 0 AND due_date IS NOT NULL AND customer_id IS NOT NULL
),
late AS (SELECT customer_id, date_diff('day', due_date, CAST(paid_at AS DATE)) AS days FROM paid)
SELECT customer_id, count(*) AS paid_invoices, count(*) FILTER (days > 0) AS late_invoices, avg(days) AS average_days_late, max(days) AS most_days_late
FROM late GROUP BY customer_id
