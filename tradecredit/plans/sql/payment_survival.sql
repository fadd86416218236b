-- uses: current_versions, payment_times
SELECT customer_group, days::INTEGER AS days, at_risk, paid, unpaid_share FROM curve
