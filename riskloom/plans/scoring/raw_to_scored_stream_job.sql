-- uses: message_inputs as model_inputs, tree_probabilities
SELECT message_id, card_id, event_time, round(probability, 6) AS fraud_score, probability >= 0.5 AS is_fraud,
       model_version
FROM accepted_messages
JOIN tree_probabilities ON row_id = message_id AND model_alias = 'production'
