-- uses: current_versions, payment_times

shares AS (
  SELECT g.customer_group, d.day, coalesce((
    SELECT arg_max(unpaid_share, days) FROM curve c WHERE c.customer_group IS NOT DISTINCT FROM g.customer_group AND c.days <= d.day), 1) AS share
  FROM (SELECT DISTINCT customer_group FROM timed) g, (SELECT unnest(range(0, 2000)) AS day) d
),
weekly AS (
  SELECT t.*, w.week, n.share AS now, a.share - b.share AS paid
  FROM timed t CROSS JOIN (SELECT unnest(range(0, 13)) AS week) w
  JOIN shares n ON n.customer_group IS NOT DISTINCT FROM t.customer_group AND n.day = t.age
  JOIN shares a ON a.customer_group IS NOT DISTINCT FROM t.customer_group AND a.day = t.age + 7 * w.week
  JOIN shares b ON b.customer_group IS NOT DISTINCT FROM t.customer_group AND b.day = t.age + 7 * w.week + 7
  WHERE t.outstanding_amount > 0
)
SELECT company, (DATE '2026-07-01' + (7 * week)::INTEGER) AS week_start,
  sum(CASE WHEN now > 0 THEN outstanding_amount::DOUBLE * paid / now ELSE 0 END) AS expected,
  coalesce(sum(outstanding_amount) FILTER (due_date BETWEEN DATE '2026-07-01' + (7 * week)::INTEGER AND DATE '2026-07-01' + (7 * week + 6)::INTEGER), 0) AS due
FROM weekly GROUP BY company, week
