-- uses: bandit_rewards
SELECT arm::INT AS arm, matrix_row::INT AS matrix_row, (30 + 5 * arm) / 100 AS threshold, count(x) AS updates,
       (matrix_row = 0)::INT + coalesce(sum(x[matrix_row + 1] * x[1]), 0) AS a_0,
       (matrix_row = 1)::INT + coalesce(sum(x[matrix_row + 1] * x[2]), 0) AS a_1,
       (matrix_row = 2)::INT + coalesce(sum(x[matrix_row + 1] * x[3]), 0) AS a_2,
       (matrix_row = 3)::INT + coalesce(sum(x[matrix_row + 1] * x[4]), 0) AS a_3,
       coalesce(sum(x[matrix_row + 1] * reward), 0) AS b
FROM (SELECT arm, unnest(range(4)) AS matrix_row FROM range(9) AS arms(arm))
LEFT JOIN (SELECT arm, reward, [hour_sin, hour_cos, category_norm, fraud_score] AS x FROM bandit_rewards) USING (arm)
GROUP BY arm, matrix_row
