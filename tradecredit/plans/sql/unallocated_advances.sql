-- uses: current_versions

SELECT party_id, CAST(sum(unallocated_amount) AS DECIMAL(38,4)) AS advances, count(*) AS entries
FROM pe WHERE party_id IS NOT NULL AND docstatus = 1 AND party_type = 'Customer' AND payment_type = 'Receive' AND unallocated_amount > 0 GROUP BY party_id
