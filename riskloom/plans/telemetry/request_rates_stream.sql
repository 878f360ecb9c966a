-- uses: windowed_calls
SELECT window_end, serving_path, count(*) AS requests, count(*) FILTER (failed) AS errors,
       requests / 300 AS requests_per_second, errors / requests AS error_ratio
FROM windowed_calls
GROUP BY window_end, serving_path
