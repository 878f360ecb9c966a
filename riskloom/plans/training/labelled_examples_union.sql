-- uses: event_labels
SELECT origin, source_id, COLUMNS(* EXCLUDE (origin, source_id, is_fraud))::DOUBLE, is_fraud
FROM (
    SELECT 'prepared' AS origin, * RENAME (example_id AS source_id) FROM training_rows
    UNION ALL BY NAME
    SELECT 'served' AS origin, decision_id AS source_id, actual_label AS is_fraud,
           scored_transactions.* EXCLUDE (decision_id, event_id, scored_at, card_id, fraud_score, is_fraud,
               model_version, inference_latency_ms, online_model_score, chosen_threshold, replica_name)
    FROM scored_transactions
    JOIN event_labels USING (event_id)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY scored_at, decision_id) = 1
)
