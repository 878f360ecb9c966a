-- uses: smoothed_rates
SELECT replica_name, count(*) AS decisions, count(*) FILTER (is_fraud) AS flagged, max(scored_at) AS last_scored_at,
       round(last(rate ORDER BY scored_at, decision_id), 9) AS fraud_rate
FROM smoothed_rates
JOIN decisions USING (decision_id, replica_name, scored_at)
GROUP BY replica_name
