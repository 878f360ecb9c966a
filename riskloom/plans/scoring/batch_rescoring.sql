-- uses: decision_inputs as model_inputs, tree_probabilities
SELECT decision_id, event_id, fraud_score AS old_score, round(probability, 6) AS new_score,
       probability >= 0.5 AS new_is_fraud, tree_probabilities.model_version AS new_model_version,
       new_is_fraud <> is_fraud AS flag_changed
FROM decisions
JOIN tree_probabilities ON row_id = decision_id AND model_alias = 'production'
