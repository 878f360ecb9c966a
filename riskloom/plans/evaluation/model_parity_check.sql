-- uses: example_inputs as model_inputs, tree_probabilities
SELECT model_alias, allowed_diff, count(*) AS rows_compared, max(gap) AS max_diff, avg(gap) AS mean_diff,
       count(*) FILTER (gap > allowed_diff) AS rows_over, rows_over = 0 AS passed
FROM (
    SELECT converted.model_alias, abs(converted.probability - original.probability) AS gap
    FROM tree_probabilities AS converted
    JOIN tree_probabilities AS original ON converted.row_id = original.row_id AND original.model_alias = 'production'
)
JOIN (VALUES ('exported', 1e-4), ('quantized', 2e-2)) AS limits(model_alias, allowed_diff) USING (model_alias)
GROUP BY model_alias, allowed_diff
