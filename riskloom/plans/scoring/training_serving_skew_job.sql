-- uses: served_and_offline_inputs as model_inputs, tree_probabilities, feature_names
WITH measured AS (
    SELECT row_id, features::DOUBLE[] || [round(probability, 6), (probability >= 0.5)::DOUBLE] AS measures
    FROM model_inputs JOIN tree_probabilities USING (row_id)
    WHERE model_alias = 'production'
), gaps AS (
    SELECT timezone('UTC', received_at)::DATE AS served_date, unnest(range(23)) AS feature_index,
           nullif(abs(unnest(served.measures) - unnest(offline.measures)), 0) AS gap
    FROM accepted_messages
    JOIN measured AS served ON served.row_id = 'served ' || message_id
    JOIN measured AS offline ON offline.row_id = 'live ' || message_id
)
SELECT served_date, coalesce(feature, ['fraud_score', 'is_fraud'][feature_index - 20]) AS measure,
       count(*) AS messages, count(gap) AS mismatches, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM gaps LEFT JOIN feature_names USING (feature_index)
GROUP BY ALL
