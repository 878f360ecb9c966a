-- uses: decisions
SELECT decision_id, event_id,
       round_even(coalesce(0.8 * fraud_score + 0.2 * online_model_score, fraud_score), 6) AS ensemble_score,
       ensemble_score >= 0.5 AS ensemble_is_fraud,
       ensemble_is_fraud <> is_fraud AS flag_changed
FROM decisions
