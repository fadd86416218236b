-- uses: current_versions

SELECT doc_id, supplier_id, CAST(lines AS BIGINT) AS lines, CAST(direct_lines AS BIGINT) AS direct_lines, CAST(weight AS BIGINT) AS weight FROM piw2
