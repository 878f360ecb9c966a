-- uses: decisions, timed_results
SELECT decision_id, decisions.event_id, fraud_score, shadow_score, shadow_model_version,
       epoch_us(published_at) - epoch_us(scored_at) AS delay_us, delay_us IS NULL AS timed_out
FROM decisions
LEFT JOIN timed_results
       ON timed_results.event_id = decisions.event_id
      AND published_at BETWEEN scored_at AND scored_at + INTERVAL 100 MILLISECONDS
QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY published_at, shadow_score, shadow_model_version) = 1
