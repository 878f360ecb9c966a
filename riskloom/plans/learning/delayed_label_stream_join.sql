SELECT DISTINCT decision_id, labelled_at, actual_label, event_id, fraud_score, is_fraud,
       epoch_us(labelled_at) - epoch_us(scored_at) AS delay_us
FROM scored_transactions
JOIN fraud_outcomes USING (event_id)
WHERE actual_label IS NOT NULL AND labelled_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOURS
