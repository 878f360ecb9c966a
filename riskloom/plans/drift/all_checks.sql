SELECT DISTINCT time_bucket(INTERVAL 15 MINUTES, scored_at) + to_minutes(unnest([15, 30, 45, 60])) AS checked_at
FROM scored_transactions
