-- uses: last_check as checks, check_verdicts
SELECT current_rows, drift_share, target_psi, drifted_features,
       (SELECT coalesce(list(issue ORDER BY issue), [])
        FROM (
            SELECT 100 * (count(*) - count(value)) / count(*) AS missing_percent,
                   printf('%s: %.1f%% missing', feature, round_even(missing_percent, 1)) AS issue
            FROM decision_values
            JOIN checks ON scored_at >= checked_at - INTERVAL 1 HOUR AND scored_at < checked_at
            GROUP BY feature
        )
        WHERE missing_percent > 1) AS data_quality_issues,
       should_retrain, retrain_reason
FROM check_verdicts
