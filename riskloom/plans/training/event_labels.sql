SELECT event_id, first(actual_label ORDER BY labelled_at DESC, actual_label DESC) AS actual_label
FROM fraud_outcomes
WHERE actual_label IS NOT NULL
GROUP BY event_id
