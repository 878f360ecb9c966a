-- uses: decision_values
SELECT time_bucket(INTERVAL 1 HOUR, scored_at) AS hour_start, feature, count(*) AS decisions,
       count(*) - count(value) AS missing, missing / count(*) AS missing_share, missing_share > 0.01 AS flagged,
       min(value) AS min_value, avg(value) AS mean_value, max(value) AS max_value
FROM decision_values
GROUP BY hour_start, feature
