-- uses: feature_names
SELECT *, (row_number() OVER (PARTITION BY model_alias ORDER BY importance DESC, feature))::INT AS importance_rank,
       importance_rank <= 5 AS top_five
FROM (
    SELECT model_alias, feature, count(gain) AS splits,
           coalesce(avg(gain) / sum(avg(gain)) OVER (PARTITION BY model_alias), 0) AS importance
    FROM (SELECT DISTINCT model_alias, unnest(range(21)) AS feature_index FROM model_trees)
    JOIN feature_names USING (feature_index)
    LEFT JOIN (SELECT model_alias, unnest(nodes, recursive := true) FROM model_trees) USING (model_alias, feature_index)
    GROUP BY model_alias, feature
)
