-- uses: last_check as checks, chi_square_results, feature_names
SELECT feature, coalesce(n, 0)::BIGINT AS reference_values, coalesce(m, 0)::BIGINT AS current_values,
       coalesce(categories, 0) AS categories, chi_square, coalesce(drifted, false) AS drifted
FROM feature_names
LEFT JOIN chi_square_results USING (feature)
WHERE is_categorical
