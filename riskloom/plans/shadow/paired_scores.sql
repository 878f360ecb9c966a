-- uses: first_results
SELECT {'version': shadow_model_version, 'is_candidate': unnest([true, false])} AS subject,
       unnest([shadow_score, fraud_score]) AS score, actual_label
FROM first_results
JOIN (
    SELECT event_id, first(fraud_score ORDER BY scored_at, decision_id) AS fraud_score
    FROM scored_transactions
    WHERE scored_at <= TIMESTAMPTZ '2025-04-15 00:00:00+00'
    GROUP BY event_id
) USING (event_id)
JOIN (
    SELECT event_id, first(actual_label ORDER BY labelled_at DESC, actual_label DESC) AS actual_label
    FROM fraud_outcomes
    WHERE actual_label IS NOT NULL AND labelled_at <= TIMESTAMPTZ '2025-04-15 00:00:00+00'
    GROUP BY event_id
) USING (event_id)
WHERE published_at <= TIMESTAMPTZ '2025-04-15 00:00:00+00'
