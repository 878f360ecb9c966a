-- uses: numeric_drift, categorical_drift, feature_quality_report
SELECT tests.*, quality.decisions, quality.missing, quality.missing_share
FROM (SELECT * FROM numeric_drift UNION ALL BY NAME SELECT * FROM categorical_drift) AS tests
LEFT JOIN feature_quality_report AS quality
       ON quality.feature = tests.feature AND hour_start = TIMESTAMPTZ '2025-04-14 23:00:00+00'
