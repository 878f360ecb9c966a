-- uses: value_counts
SELECT checked_at, feature, n, m, max(gap) AS ks_statistic,
       1.358 * sqrt((n + m) / nullif(n * m, 0)) AS critical_value, ks_statistic > critical_value AS drifted
FROM (
    SELECT *, abs(sum(reference_count) OVER up_to / nullif(n, 0) - sum(current_count) OVER up_to / nullif(m, 0)) AS gap
    FROM value_counts
    WINDOW up_to AS (PARTITION BY checked_at, feature ORDER BY value)
)
GROUP BY checked_at, feature, n, m
