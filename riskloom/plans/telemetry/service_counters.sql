-- uses: calls, decisions
SELECT counter, series, count(*) AS total
FROM (
    SELECT 'requests' AS counter, if(failed, 'error/', 'ok/') || serving_path AS series FROM calls
    UNION ALL SELECT 'shadow_timeouts', 'all' FROM calls WHERE shadow_timed_out
    UNION ALL SELECT 'feedback_enqueued', 'all' FROM calls WHERE feedback_result = 'enqueued'
    UNION ALL SELECT 'feedback_dropped', feedback_result FROM calls WHERE feedback_result <> 'enqueued'
    UNION ALL SELECT 'fraud_predictions', model_version FROM decisions WHERE is_fraud
)
GROUP BY counter, series
