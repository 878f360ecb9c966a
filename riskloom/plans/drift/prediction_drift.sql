-- uses: decisions
WITH sides AS (
    SELECT fraud_score, scored_at >= TIMESTAMPTZ '2025-04-14 23:00:00+00' AS is_current,
           count(*) FILTER (NOT is_current) OVER () AS n, count(*) FILTER (is_current) OVER () AS m,
           abs(count(*) FILTER (NOT is_current) OVER (ORDER BY fraud_score) / n
               - count(*) FILTER (is_current) OVER (ORDER BY fraud_score) / m) AS gap,
           row_number() OVER (PARTITION BY is_current ORDER BY fraud_score) AS place
    FROM decisions
    WHERE scored_at < TIMESTAMPTZ '2025-04-15 00:00:00+00'
), edges AS (
    SELECT fraud_score AS edge FROM sides JOIN range(1, 10) AS deciles(k) ON NOT is_current AND place = ceil(k * n / 10)
), bins AS (
    SELECT n, m, (SELECT count(*) FROM edges WHERE edge < fraud_score) AS bin, max(gap) AS gap,
           greatest(count(*) FILTER (is_current) / m, 1e-4) AS c,
           greatest(count(*) FILTER (NOT is_current) / n, 1e-4) AS r
    FROM sides
    WHERE n > 0 AND m > 0
    GROUP BY n, m, bin
)
SELECT n AS reference_rows, m AS current_rows, max(gap) AS ks_statistic,
       ks_statistic > 1.358 * sqrt((n + m) / (n * m)) AS drifted, sum((c - r) * ln(c / r)) AS score_psi
FROM bins
GROUP BY n, m
