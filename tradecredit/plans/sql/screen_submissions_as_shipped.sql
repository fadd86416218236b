-- uses: current_versions, screening
SELECT event_id, doc_type, doc_id, party_id,
  CASE WHEN doc_type IN ('Purchase Order', 'Purchase Invoice') THEN allowed ELSE true END AS allowed,
  CASE WHEN doc_type IN ('Purchase Order', 'Purchase Invoice') THEN reason ELSE 'not_gated' END AS reason,
  CASE WHEN doc_type IN ('Purchase Order', 'Purchase Invoice') THEN measured END AS measured,
  CASE WHEN doc_type IN ('Purchase Order', 'Purchase Invoice') THEN threshold END AS threshold,
  CASE WHEN doc_type IN ('Purchase Order', 'Purchase Invoice') THEN message END AS message
FROM decisions
