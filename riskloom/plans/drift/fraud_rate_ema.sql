-- uses: smoothed_rates
SELECT decision_id, replica_name, scored_at, round(rate, 9) AS fraud_rate FROM smoothed_rates
