-- uses: decision_values
-- Per row of `checks`, feature and finite value: how often the reference and the check's window have it.
SELECT checked_at, feature, value, sum(r) AS reference_count, sum(c) AS current_count,
       sum(reference_count) OVER (PARTITION BY checked_at, feature) AS n,
       sum(current_count) OVER (PARTITION BY checked_at, feature) AS m
FROM (
    SELECT unnest((SELECT list(checked_at) FROM checks)) AS checked_at, feature, value, count(*) AS r, 0 AS c
    FROM (SELECT COLUMNS(* EXCLUDE (example_id, is_fraud))::DOUBLE FROM training_rows)
         UNPIVOT (value FOR feature IN (COLUMNS(*)))
    GROUP BY feature, value
    UNION ALL
    SELECT checked_at, feature, value, 0, 1
    FROM decision_values
    JOIN checks ON scored_at >= checked_at - INTERVAL 1 HOUR AND scored_at < checked_at
)
WHERE isfinite(value)
GROUP BY checked_at, feature, value
