-- uses: decisions, first_results
SELECT model_version, coalesce(first_results.shadow_model_version, 'none') AS shadow_model_version,
       count(*) AS decisions,
       sum((fraud_score >= 0.5)::INT * (shadow_score >= 0.5)::INT)::BIGINT AS both_flagged,
       sum((fraud_score >= 0.5)::INT * (shadow_score < 0.5)::INT)::BIGINT AS primary_only,
       sum((fraud_score < 0.5)::INT * (shadow_score >= 0.5)::INT)::BIGINT AS shadow_only,
       avg(abs(fraud_score - shadow_score)) AS mean_abs_diff,
       max(abs(fraud_score - shadow_score)) AS max_abs_diff
FROM decisions
LEFT JOIN first_results USING (event_id)
GROUP BY model_version, first_results.shadow_model_version
