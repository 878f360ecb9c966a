-- uses: request_inputs as model_inputs, tree_probabilities
SELECT request_id, received_at, coalesce(body ->> 'event_id', '') AS event_id, model_alias, model_version,
       round(probability, 6) AS fraud_score, probability >= 0.5 AS is_fraud
FROM accepted_requests
JOIN tree_probabilities ON row_id = request_id
