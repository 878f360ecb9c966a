-- uses: latency_cdf
SELECT run_name, bin_no::INT AS bin_no, lo + bin_no * (hi - lo) / 100 AS lower_ms,
       lo + (bin_no + 1) * (hi - lo) / 100 AS upper_ms,
       count(*) FILTER (least(floor(100 * (latency_ms - lo) / (hi - lo)), 99) = bin_no) AS calls
FROM latency_cdf
JOIN (
    SELECT run_name, if(min(latency_ms) = max(latency_ms), 0.5, 0) AS padding,
           min(latency_ms) - padding AS lo, max(latency_ms) + padding AS hi, unnest(range(100)) AS bin_no
    FROM latency_cdf
    GROUP BY run_name
) USING (run_name)
GROUP BY run_name, bin_no, lo, hi
