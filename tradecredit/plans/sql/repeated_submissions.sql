-- uses: current_versions, screening
SELECT doc_type, doc_id, count(*) AS attempts, min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted,
  count(*) FILTER (WHERE NOT allowed) AS blocked_attempts, arg_max(allowed, (submitted_at, event_id)) AS final_allowed
FROM decisions GROUP BY doc_type, doc_id HAVING count(*) >= 2
