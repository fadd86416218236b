-- uses: current_versions, screening
SELECT event_id, reason, format('{:,.2f}', coalesce(measured::DOUBLE, 0)) AS measured_text,
  format('{:,.2f}', coalesce(threshold::DOUBLE, 0)) AS threshold_text
FROM decisions WHERE NOT allowed AND measured IS NOT NULL
