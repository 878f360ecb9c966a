-- uses: labelled_decisions
SELECT decision_id, actual_label,
       (list_position(distances, list_min(distances)) - 1)::INT AS arm,
       sin(angle) AS hour_sin, cos(angle) AS hour_cos, coalesce(merchant_category_encoded / 8, 1) AS category_norm,
       fraud_score,
       CASE WHEN actual_label = 1 THEN if(is_fraud, 1, -2) ELSE if(is_fraud, -0.5, 0.1) END::DOUBLE AS reward
FROM (
    SELECT *, 2 * pi() * hour(timezone('UTC', scored_at)) / 24 AS angle,
           [abs(coalesce(chosen_threshold, 0.5)::DECIMAL(18, 12) - (0.3 + 0.05 * step))
            FOR step IN range(9)] AS distances
    FROM labelled_decisions
)
