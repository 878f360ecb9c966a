-- uses: timed_results
SELECT *
FROM timed_results
QUALIFY row_number() OVER (PARTITION BY event_id, shadow_model_version ORDER BY published_at, shadow_score) = 1
