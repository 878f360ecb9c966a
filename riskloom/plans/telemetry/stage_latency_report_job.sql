-- uses: calls
-- One call without timings makes every stage appear even for an empty log.
WITH timings AS (
    SELECT unnest(['parse', 'lookup', 'prep', 'pool_wait', 'model_run', 'build', 'total']) AS stage, logged_at, log_id,
           unnest([parse_ms, lookup_ms, prep_ms, pool_wait_ms, model_run_ms, build_ms, latency_ms]) AS timing
    FROM (SELECT * FROM calls UNION ALL BY NAME SELECT NULL AS log_id)
), scoped AS (
    SELECT stage, unnest(['all', 'recent']) AS sample_scope, unnest([timing, if(age <= 5000, timing, NULL)]) AS timing
    FROM (
        SELECT *, row_number() OVER (PARTITION BY stage, timing IS NULL ORDER BY logged_at DESC, log_id DESC) AS age
        FROM timings
    )
)
SELECT stage, sample_scope, count(timing) AS samples, round_even(avg(timing), 2) AS mean_ms,
       round_even(quantile_cont(timing, 0.5), 2) AS p50_ms,
       round_even(quantile_cont(timing, 0.95), 2) AS p95_ms,
       round_even(quantile_cont(timing, 0.99), 2) AS p99_ms,
       round_even(max(timing), 2) AS max_ms
FROM scoped
GROUP BY stage, sample_scope
