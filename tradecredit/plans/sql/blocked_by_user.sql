-- uses: current_versions, screening
SELECT user_id, count(*) AS screened, count(*) FILTER (WHERE NOT allowed) AS blocked,
  count(*) FILTER (WHERE reason = 'bypass') AS bypassed
FROM decisions WHERE reason <> 'not_gated' GROUP BY user_id
