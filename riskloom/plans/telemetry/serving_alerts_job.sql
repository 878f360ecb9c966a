-- uses: windowed_calls
WITH true_minutes AS (
    SELECT 'InferenceLatencyHigh' AS alert_name, 'warning' AS severity, 2 AS hold_minutes,
           model_version || '/' || serving_path AS series, window_end
    FROM windowed_calls GROUP BY ALL HAVING 20 * count(*) FILTER (latency_ms > 50) > count(latency_ms)
    UNION ALL
    SELECT 'InferenceLatencyCritical', 'critical', 1, model_version || '/' || serving_path, window_end
    FROM windowed_calls GROUP BY ALL HAVING 20 * count(*) FILTER (latency_ms > 100) > count(latency_ms)
    UNION ALL
    SELECT 'ServingErrorRateHigh', 'critical', 2, 'all', window_end
    FROM windowed_calls GROUP BY ALL HAVING 100 * count(*) FILTER (failed) > count(*)
)
SELECT alert_name, series, min(window_end) AS pending_since, severity,
       pending_since + to_minutes(hold_minutes) AS fired_at, max(window_end) AS last_true_at
FROM (
    SELECT *, window_end - to_minutes(row_number() OVER (PARTITION BY alert_name, series ORDER BY window_end)) AS run
    FROM true_minutes
)
GROUP BY alert_name, series, severity, hold_minutes, run
HAVING fired_at <= last_true_at
