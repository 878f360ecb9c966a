-- uses: windowed_calls
WITH buckets AS (
    SELECT window_end, model_version, serving_path, high, count(*) AS samples,
           count(*) FILTER (latency_ms <= high) AS up_to,
           lag(high, 1, 0) OVER series AS low, lag(up_to, 1, 0) OVER series AS below
    FROM (
        SELECT *, unnest([1, 2, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 75, 100, 150, 200, 500, 1000]) AS high
        FROM windowed_calls
        WHERE latency_ms IS NOT NULL
    )
    GROUP BY window_end, model_version, serving_path, high
    WINDOW series AS (PARTITION BY window_end, model_version, serving_path ORDER BY high)
), interpolated AS (
    SELECT *, CASE WHEN below < q * samples AND q * samples <= up_to
                   THEN low + (high - low) * (q * samples - below) / (up_to - below) ELSE 1000 END AS estimate
    FROM (SELECT *, unnest([0.5, 0.95, 0.99]) AS q FROM buckets)
)
SELECT window_end, model_version, serving_path, samples, min(estimate) FILTER (q = 0.5) AS p50_ms,
       min(estimate) FILTER (q = 0.95) AS p95_ms, min(estimate) FILTER (q = 0.99) AS p99_ms
FROM interpolated
GROUP BY window_end, model_version, serving_path, samples
