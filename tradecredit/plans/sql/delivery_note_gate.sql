-- uses: current_versions, screening
SELECT event_id, doc_type, doc_id, party_id, allowed, reason, measured, threshold, message FROM decisions WHERE doc_type = 'Delivery Note'
