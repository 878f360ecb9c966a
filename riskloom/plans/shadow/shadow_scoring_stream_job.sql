-- uses: request_scores
SELECT request_id, served.event_id, served.fraud_score, served.is_fraud, served.model_version,
       shadow.fraud_score AS shadow_score, shadow.is_fraud AS shadow_is_fraud,
       shadow.model_version AS shadow_model_version
FROM request_scores AS served
JOIN request_scores AS shadow USING (request_id)
WHERE served.model_alias = 'production' AND shadow.model_alias = 'staging'
