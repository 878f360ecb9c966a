-- uses: last_check as checks, ks_results, feature_names
SELECT feature, coalesce(n, 0)::BIGINT AS reference_values, coalesce(m, 0)::BIGINT AS current_values,
       ks_statistic, critical_value, coalesce(drifted, false) AS drifted
FROM feature_names
LEFT JOIN ks_results USING (feature)
WHERE NOT is_categorical
