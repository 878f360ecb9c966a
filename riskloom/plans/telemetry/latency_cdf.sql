-- uses: calls
SELECT log_id, coalesce(run_label, 'live') AS run_name, latency_ms,
       row_number() OVER (PARTITION BY run_name ORDER BY latency_ms, log_id) AS sorted_position,
       sorted_position / count(*) OVER (PARTITION BY run_name) AS cdf
FROM calls
WHERE NOT failed AND latency_ms IS NOT NULL
