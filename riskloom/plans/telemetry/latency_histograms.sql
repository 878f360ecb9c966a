-- uses: calls
SELECT metric, model_version, serving_path, le_ms, count(*) FILTER (timing <= le_ms) AS observations
FROM (
    SELECT *, unnest(bounds::DOUBLE[] || ['infinity'::DOUBLE]) AS le_ms
    FROM (
        SELECT 'latency_ms' AS metric, model_version, serving_path, latency_ms AS timing,
               [1, 2, 5, 10, 15, 20, 25, 30, 35, 40, 45, 50, 60, 75, 100, 150, 200, 500, 1000] AS bounds FROM calls
        UNION ALL SELECT 'parse_ms', 'all', serving_path, parse_ms, [0.1, 0.5, 1, 2, 5, 10, 20] FROM calls
        UNION ALL SELECT 'prep_ms', 'all', serving_path, prep_ms, [0.1, 0.5, 1, 2, 5, 10, 20] FROM calls
        UNION ALL SELECT 'build_ms', 'all', serving_path, build_ms, [0.1, 0.5, 1, 2, 5, 10] FROM calls
        UNION ALL SELECT 'lookup_ms', 'all', 'all', lookup_ms, [0.5, 1, 2, 5, 10, 20, 50] FROM calls
        UNION ALL SELECT 'pool_wait_ms', 'all', 'all', pool_wait_ms, [0.1, 0.5, 1, 5, 10, 20, 40] FROM calls
        UNION ALL SELECT 'model_run_ms', 'all', 'all', model_run_ms, [1, 2, 5, 10, 15, 20, 30, 50] FROM calls
    )
    WHERE timing IS NOT NULL
)
GROUP BY metric, model_version, serving_path, le_ms
