-- Every model's fraud probability for each (row_id, features) of `model_inputs`, by walking its trees.
WITH RECURSIVE tree_nodes AS (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS place, unnest(nodes, recursive := true) FROM model_trees
), walk AS (
    SELECT row_id, features, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS place FROM model_inputs
    UNION ALL
    SELECT row_id, features, tree_id,
           CASE WHEN coalesce(isnan(features[feature_index + 1]), true) THEN missing_pos
                WHEN features[feature_index + 1] < split_at THEN yes_pos
                ELSE no_pos END
    FROM walk JOIN tree_nodes USING (tree_id, place)
    WHERE feature_index IS NOT NULL
)
SELECT row_id, model_alias, model_version, 1 / (1 + exp(-sum(leaf_value))) AS probability
FROM walk
JOIN tree_nodes USING (tree_id, place)
JOIN model_trees USING (tree_id)
GROUP BY row_id, model_alias, model_version
