-- uses: current_versions

SELECT supplier_id, CAST(sum(outstanding_amount * weight) AS DECIMAL(38,4)) AS direct_billing, count(*) AS invoices
FROM piw2 WHERE weight > 0 AND supplier_id IS NOT NULL GROUP BY supplier_id
