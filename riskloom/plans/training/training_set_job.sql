-- uses: payment_features, first_deliveries, event_labels
SELECT event_id, payment_features.*, actual_label AS is_fraud
FROM first_deliveries
JOIN event_labels USING (event_id)
JOIN payment_features USING (record_id)
