-- uses: current_versions

firsts AS (SELECT * FROM cl WHERE company IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id, company ORDER BY idx) = 1),
asked AS (
  SELECT * FROM subs WHERE doc_type = 'Sales Order' AND party_id <> '' AND company IS NOT NULL AND amount > 0
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY submitted_at, event_id) = 1
),
marked AS (
  SELECT *, coalesce(submitted_at - lag(submitted_at) OVER w < INTERVAL 72 HOUR, false) AS goes_on
  FROM asked WINDOW w AS (PARTITION BY party_id, company ORDER BY submitted_at, event_id)
),
numbered AS (
  SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY party_id, company ORDER BY submitted_at, event_id ROWS UNBOUNDED PRECEDING) AS run FROM marked
),
runs AS (
  SELECT party_id, company, min(submitted_at) AS started_at, max(submitted_at) AS ended_at, count(*) AS orders, sum(amount) AS total,
    max(amount) AS largest, coalesce(list(DISTINCT user_id ORDER BY user_id) FILTER (user_id IS NOT NULL), []) AS users
  FROM numbered GROUP BY party_id, company, run HAVING count(*) > 1
),
left_over AS (
  SELECT *, coalesce((SELECT credit_limit FROM firsts f WHERE f.customer_id = r.party_id AND f.company = r.company), 0)
    - coalesce((SELECT sum(outstanding_amount) FROM si WHERE si.customer_id = party_id AND docstatus = 1 AND outstanding_amount > 0), 0)
    - coalesce((SELECT sum(grand_total) FROM so WHERE so.customer_id = party_id AND docstatus = 1 AND coalesce(per_delivered, 0) < 100), 0)
    - coalesce((SELECT sum(grand_total) FROM dn WHERE dn.customer_id = party_id AND docstatus = 1 AND coalesce(per_billed, 0) < 100), 0)
    + coalesce((SELECT sum(unallocated_amount) FROM pe WHERE pe.party_id = r.party_id AND docstatus = 1 AND party_type = 'Customer'
                AND payment_type = 'Receive' AND unallocated_amount > 0), 0) AS available_credit
  FROM runs r
)
SELECT party_id, company, started_at, ended_at, orders, total, available_credit, users
FROM left_over WHERE largest <= available_credit AND total > available_credit
