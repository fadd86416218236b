-- The overdue amount is summed anew at every instant at which it can change.
WITH saved AS (
    SELECT DISTINCT doc_id, customer_id, docstatus, due_date, outstanding_amount, modified FROM sales_invoices WHERE modified IS NOT NULL AND doc_id IS NOT NULL
), held AS (
    SELECT *, lead(modified) OVER (PARTITION BY doc_id ORDER BY modified) AS replaced FROM saved
), instants AS (
    SELECT customer_id, modified AS moment FROM held
    UNION SELECT customer_id, replaced FROM held
    UNION SELECT customer_id, (due_date + 1)::TIMESTAMPTZ FROM held
), amounts AS (
    SELECT i.customer_id, i.moment, coalesce(sum(h.outstanding_amount), 0) AS overdue
    FROM instants i LEFT JOIN held h ON h.customer_id = i.customer_id AND h.modified <= i.moment AND (h.replaced IS NULL OR h.replaced > i.moment)
        AND h.docstatus = 1 AND h.outstanding_amount > 0 AND h.due_date < i.moment::DATE
    WHERE i.moment < TIMESTAMPTZ '2026-10-01 00:00:00+00'
    GROUP BY ALL
), limits AS (
    SELECT customer_id, l.company AS company, min(coalesce(l.credit_limit, 0)) AS least
    FROM (SELECT customer_id, unnest(overdue_limits) AS l FROM customers) GROUP BY ALL HAVING least > 0
), judged AS (
    SELECT customer_id, company, moment, overdue, overdue >= least AS above,
        count(*) FILTER (WHERE overdue < least) OVER (PARTITION BY customer_id, company ORDER BY moment) AS pauses
    FROM amounts JOIN limits USING (customer_id)
), ended AS (
    SELECT *, min(moment) FILTER (WHERE NOT above) OVER (PARTITION BY customer_id, company ORDER BY moment ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended_at FROM judged
)
SELECT customer_id, company, min(moment) AS started_at, min(ended_at) AS ended_at, max(overdue)::DECIMAL(38, 4) AS highest_overdue
FROM ended WHERE above GROUP BY customer_id, company, pauses
