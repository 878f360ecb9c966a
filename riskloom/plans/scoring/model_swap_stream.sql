-- uses: request_scores
SELECT request_id, model_version, fraud_score, is_fraud
FROM request_scores
WHERE model_alias = CASE timezone('UTC', received_at)::DATE WHEN DATE '2025-04-16' THEN 'staging' ELSE 'production' END
