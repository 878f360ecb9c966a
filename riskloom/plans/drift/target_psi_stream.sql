-- uses: decisions
SELECT hour_start, decided AS decisions, flagged,
       (greatest(c, 1e-4) - greatest(r, 1e-4)) * ln(greatest(c, 1e-4) / greatest(r, 1e-4))
           + (greatest(1 - c, 1e-4) - greatest(1 - r, 1e-4))
           * ln(greatest(1 - c, 1e-4) / greatest(1 - r, 1e-4)) AS target_psi,
       target_psi > 0.25 AS drifted
FROM (
    SELECT time_bucket(INTERVAL 1 HOUR, scored_at) AS hour_start, count(*) AS decided,
           count(*) FILTER (is_fraud) AS flagged, flagged / decided AS c, (SELECT avg(is_fraud) FROM training_rows) AS r
    FROM decisions
    GROUP BY hour_start
)
