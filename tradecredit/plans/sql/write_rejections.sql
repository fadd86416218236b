-- uses: current_versions, screening
SELECT event_id, doc_type, doc_id, party_id, reason, measured, threshold, message FROM decisions WHERE NOT allowed
