-- uses: value_counts
-- The list holds the 0.95 quantiles of the chi-square distribution for 1 to 15 degrees of freedom.
SELECT checked_at, feature, n, m, count(*)::INT AS categories,
       CASE WHEN n > 0 AND m > 0 AND categories > 1
            THEN sum((reference_count - n * pooled) ^ 2 / (n * pooled)
                     + (current_count - m * pooled) ^ 2 / (m * pooled)) END AS chi_square,
       chi_square > [3.841459, 5.991465, 7.814728, 9.487729, 11.070498, 12.591587, 14.067140, 15.507313, 16.918978,
                     18.307038, 19.675138, 21.026070, 22.362032, 23.684791, 24.995790][categories - 1] AS drifted
FROM (SELECT *, (reference_count + current_count) / (n + m) AS pooled FROM value_counts)
GROUP BY checked_at, feature, n, m
