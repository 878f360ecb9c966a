-- uses: request_scores
SELECT request_id, (row_number() OVER (ORDER BY received_at, request_id))::INT AS queue_position,
       received_at AS enqueued_at, features, is_fraud::INT AS label
FROM (
    SELECT * FROM request_scores WHERE model_alias = 'production' ORDER BY received_at DESC, request_id DESC LIMIT 10000
)
JOIN request_feature_vectors USING (request_id)
