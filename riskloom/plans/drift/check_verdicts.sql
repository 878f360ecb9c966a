-- uses: ks_results, chi_square_results, feature_names
WITH traffic AS (
    SELECT checked_at, count(*) AS current_rows, avg(is_fraud::INT) AS c, (SELECT avg(is_fraud) FROM training_rows) AS r
    FROM decisions
    JOIN checks ON scored_at >= checked_at - INTERVAL 1 HOUR AND scored_at < checked_at
    GROUP BY checked_at
), drifting AS (
    SELECT checked_at, list(feature ORDER BY feature) AS features
    FROM feature_names
    JOIN ks_results USING (feature)
    JOIN chi_square_results USING (checked_at, feature)
    WHERE CASE WHEN is_categorical THEN chi_square_results.drifted ELSE ks_results.drifted END
    GROUP BY checked_at
)
SELECT checked_at, current_rows,
       coalesce(features, []) AS drifted_features,
       len(drifted_features) / 21 AS drift_share,
       (greatest(c, 1e-4) - greatest(r, 1e-4)) * ln(greatest(c, 1e-4) / greatest(r, 1e-4))
           + (greatest(1 - c, 1e-4) - greatest(1 - r, 1e-4))
           * ln(greatest(1 - c, 1e-4) / greatest(1 - r, 1e-4)) AS target_psi,
       list_sort(list_intersect(features, ['amount', 'card_risk_score', 'tx_count_1h'])) AS critical,
       CASE WHEN drift_share > 0.3 THEN printf('feature_drift:%.3f>0.3', drift_share)
            WHEN target_psi > 0.25 THEN printf('target_psi:%.3f>0.25', target_psi)
            WHEN len(critical) >= 2 THEN 'critical_features_drifted:' || list_aggregate(critical, 'string_agg', ',')
            ELSE 'ok' END AS retrain_reason,
       retrain_reason <> 'ok' AS should_retrain
FROM traffic
LEFT JOIN drifting USING (checked_at)
