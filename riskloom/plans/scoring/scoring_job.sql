-- uses: request_scores
SELECT request_id, CASE WHEN model_version IS NULL THEN 400 ELSE 200 END AS http_status,
       event_id, fraud_score, is_fraud, model_version
FROM scoring_requests
LEFT JOIN (SELECT * FROM request_scores WHERE model_alias = 'production') USING (request_id)
