-- uses: calls
SELECT *, time_bucket(INTERVAL 1 MINUTE, logged_at) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end FROM calls
