-- uses: example_inputs as model_inputs, tree_probabilities
SELECT model_alias AS subject, model_version, round(probability, 6) AS score, is_fraud AS actual_label
FROM training_rows
JOIN tree_probabilities ON row_id = example_id
