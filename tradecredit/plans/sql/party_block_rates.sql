-- uses: current_versions, screening
SELECT party_id, count(*) AS screened, count(*) FILTER (WHERE NOT allowed) AS blocked,
  CAST(count(*) FILTER (WHERE NOT allowed) AS DOUBLE) / count(*) AS block_share
FROM decisions WHERE party_id IS NOT NULL AND party_id <> '' AND reason <> 'not_gated' GROUP BY party_id
